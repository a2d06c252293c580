"""Ordered per-key scans that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  One user, order or source may hold a third of all rows, so each scan
here runs in two levels instead:

1. Rows are cut into *buckets*: a column that never decreases along the scan
   order, such as ``floor(seq / width)`` or ``floor(ts_ms / width)``.  The scan
   runs inside each ``(key, bucket)`` slice, which bounds the rows of one task.
2. A small per-bucket summary (a count, a maximum, the last ``k`` rows, the
   first matching row) is carried across buckets with a second, much smaller
   window over ``(key, bucket)`` and joined back on ``(key, bucket)``.

The join back is on the same columns the first window is partitioned by, so
the large side is not shuffled again.  An empty ``keys`` list gives a global
scan; then only the bucket summary, one row per bucket, meets in one task.

Callers pass ``order`` columns that are unique within a key, so every result is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_B = "_bucket"

SEQ_BUCKET = 1 << 20          # arrival positions per bucket
TIME_BUCKET_MS = 60_000       # event-time milliseconds per bucket

# Session settings that override the bucket widths, e.g. narrower buckets on a
# cluster where one key holds a large share of a very large input.
SEQ_BUCKET_CONF = "eventflow.scan.seqBucketWidth"
TIME_BUCKET_CONF = "eventflow.scan.timeBucketMs"


def _width(conf: str, default: int, given: int | None) -> int:
    if given is not None:
        return given
    spark = SparkSession.getActiveSession()
    value = spark.conf.get(conf, None) if spark is not None else None
    return int(value) if value else default


def seq_bucket(col: str | Column, width: int | None = None) -> Column:
    """Bucket for scans in arrival order: ``floor(seq / width)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(_width(SEQ_BUCKET_CONF, SEQ_BUCKET, width)))


def millis_bucket(col: str | Column, width_ms: int | None = None) -> Column:
    """Bucket for scans in event-time order over epoch milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(_width(TIME_BUCKET_CONF, TIME_BUCKET_MS, width_ms)))


def time_bucket(col: str | Column, width_ms: int | None = None) -> Column:
    """Bucket for scans in event-time order over a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_millis(c) / F.lit(_width(TIME_BUCKET_CONF, TIME_BUCKET_MS, width_ms)))


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of a bucket summary on ``keys + bucket``.

    Plain equality keeps the join on the columns the first-level window is
    partitioned by, so the large side stays where it is.  Keys must therefore
    be non-null; callers drop or route rows with null keys first.
    """
    return rows.join(summary, list(keys) + [_B], "left")


def _local(keys: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*_cols(keys), F.col(_B)).orderBy(*order)


def _across(keys: Sequence[str], descending: bool = False) -> Window:
    o = F.col(_B).desc() if descending else F.col(_B).asc()
    return Window.partitionBy(*_cols(keys)).orderBy(o)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column, name: str, where: Column | None = None,
                  total: str | None = None) -> DataFrame:
    """Inclusive running count per key in scan order.

    With ``where``, only rows where it holds are counted (the running total is
    still reported on every row).  With ``total``, the key's final count is
    added under that name.
    """
    inc = F.lit(1) if where is None else F.when(where, 1).otherwise(0)
    return running_sum(df, keys, order, bucket, inc, name, total)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column, value: Column, name: str,
                total: str | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per key in scan order.

    With ``total``, the key's final sum is added too; it comes from the bucket
    summary, so it costs no join on the key alone.
    """
    b = df.withColumn(_B, bucket).withColumn("_v", value.cast("long"))
    w = _local(keys, _order_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_loc", F.sum("_v").over(w))
    totals = local.groupBy(*_cols(keys), F.col(_B)).agg(F.sum("_v").alias("_bt"))
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    extra = []
    if total:
        whole = Window.partitionBy(*_cols(keys))
        extra.append(F.sum("_bt").over(whole).alias(total))
    offsets = totals.select(*_cols(keys), F.col(_B),
                            F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
                            *extra)
    out = _join_back(local, offsets, keys)
    return out.withColumn(name, F.col("_off") + F.col("_loc")).drop(_B, "_v", "_loc", "_off")


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               bucket: Column, value: Column, name: str, inclusive: bool = False) -> DataFrame:
    """Greatest ``value`` over the rows before each row in scan order.

    Strictly before by default (null for the first row of a key); with
    ``inclusive`` the row itself counts too.  With ``keys=[]`` this is a global
    prefix maximum, e.g. the watermark a row meets when rows arrive in ``seq``
    order.  ``value`` may be a struct, which then compares field by field.
    """
    b = df.withColumn(_B, bucket).withColumn("_v", value)
    end = Window.currentRow if inclusive else -1
    w = _local(keys, _order_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    local = b.withColumn("_loc", F.max("_v").over(w))
    maxima = local.groupBy(*_cols(keys), F.col(_B)).agg(F.max("_v").alias("_bm"))
    before = _across(keys).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(*_cols(keys), F.col(_B), F.max("_bm").over(before).alias("_carry"))
    out = _join_back(local, carried, keys)
    return out.withColumn(name, F.greatest(F.col("_carry"), F.col("_loc"))) \
              .drop(_B, "_v", "_loc", "_carry")


def previous_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  bucket: Column, values: Sequence[str], k: int, name: str) -> DataFrame:
    """Array of the up to ``k`` previous rows of the key, oldest first.

    Each element is a struct of ``values``.  Rows near the start of a bucket
    take their predecessors from the tails of earlier buckets; since every
    bucket in the summary holds at least one row, the ``k`` buckets before
    suffice.
    """
    b = df.withColumn(_B, bucket)
    order_c = _order_cols(order)
    item = F.struct(*[F.col(v) for v in values])
    w = _local(keys, order_c)
    local = (b.withColumn("_lp", F.collect_list(item).over(w.rowsBetween(-k, -1)))
              .withColumn("_rn", F.row_number().over(w)))
    # last k rows of every bucket, oldest first
    keyed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                     item.alias("_item"))
    rev = Window.partitionBy(*_cols(keys), F.col(_B)).orderBy(*[c.desc() for c in order_c])
    tails = (local.withColumn("_rd", F.row_number().over(rev)).where(F.col("_rd") <= k)
              .groupBy(*_cols(keys), F.col(_B))
              .agg(F.transform(F.array_sort(F.collect_list(keyed)), lambda s: s["_item"]).alias("_tail")))
    prior = _across(keys).rowsBetween(-k, -1)
    carried = tails.select(*_cols(keys), F.col(_B),
                           F.flatten(F.collect_list("_tail").over(prior)).alias("_carry"))
    out = _join_back(local, carried, keys)
    full = F.when(F.col("_rn") > k, F.col("_lp")).otherwise(
        F.concat(F.coalesce(F.col("_carry"), F.filter("_lp", lambda _: F.lit(False))),
                 F.col("_lp")))
    return out.withColumn(name, F.slice(full, F.greatest(F.size(full) - k + 1, F.lit(1)), k)) \
              .drop(_B, "_lp", "_rn", "_carry")


def next_match(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               bucket: Column, match: Column, values: Sequence[str], name: str) -> DataFrame:
    """Struct of ``values`` from the first later row of the key where ``match`` holds.

    Null when no later row matches.  Runs as a descending running frame, which
    Spark evaluates in one pass.
    """
    b = df.withColumn(_B, bucket).withColumn("_m", match)
    order_c = _order_cols(order)
    keyed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                     F.struct(*[F.col(v) for v in values]).alias("_item"))
    cand = F.when(F.col("_m"), keyed)
    w = Window.partitionBy(*_cols(keys), F.col(_B)).orderBy(*[c.desc() for c in order_c]) \
              .rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_loc", F.last(cand, ignorenulls=True).over(w))
    firsts = local.groupBy(*_cols(keys), F.col(_B)).agg(F.min(cand).alias("_bf"))
    later = _across(keys, descending=True).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*_cols(keys), F.col(_B),
                            F.last("_bf", ignorenulls=True).over(later).alias("_carry"))
    out = _join_back(local, carried, keys)
    return out.withColumn(name, F.coalesce(F.col("_loc"), F.col("_carry"))["_item"]) \
              .drop(_B, "_m", "_loc", "_carry")


def first_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column, values: Sequence[str], name: str) -> DataFrame:
    """Struct of ``values`` from the key's first row in scan order, on every row.

    The first row of each ``(key, bucket)`` is found by a partial aggregate,
    the first of those per key over the small bucket summary, and the result is
    joined back on ``(key, bucket)``.
    """
    b = df.withColumn(_B, bucket)
    keyed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                     F.struct(*[F.col(v) for v in values]).alias("_item"))
    firsts = b.groupBy(*_cols(keys), F.col(_B)).agg(F.min(keyed).alias("_bf"))
    whole = Window.partitionBy(*_cols(keys))
    carried = firsts.select(*_cols(keys), F.col(_B), F.min("_bf").over(whole)["_item"].alias(name))
    return _join_back(b, carried, keys).drop(_B)
