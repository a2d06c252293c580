"""Per-key running results in arrival order, for streams.

Each micro-batch is computed with the scans that serve tables (``operators.ordered``), which
spread a key with very many rows over tasks.  What later rows need of earlier ones, such as a
total or the last rows, is kept as a few rows per key in a keyed table and precedes the key's
new rows in the next micro-batch.

Streams must come in arrival order and hold each position once, as ``read_in_order`` gives them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.sinks.tables import merge_keyed, read_keyed
from eventflow.streaming.gate import _batches, _exists, _rename
from eventflow.streaming.runner import run_available

_KEPT = "_kept"
_SLOT = "_slot"


class _Continued:
    """``foreachBatch`` function writing each batch's results below ``<root>/out``.

    A batch counts once its results are in place.  Its rows to keep are put in place before
    and merged after that; merging them again changes nothing, so a replay repeats no result.
    """

    def __init__(self, root: str, key: str, results: Callable[[DataFrame], DataFrame],
                 keep: Callable[[DataFrame, DataFrame], DataFrame]):
        self.root, self.key, self.results, self.keep = root, key, results, keep

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done, keep = f"{self.root}/out/batch={batch_id}", f"{self.root}/keep/batch={batch_id}"
        if not _exists(spark, done):
            rows = batch.withColumn(_KEPT, F.lit(False))
            kept = read_keyed(spark, f"{self.root}/kept")
            if kept is not None:
                touched = rows.select(self.key).distinct()
                kept = kept.drop(_SLOT).join(touched, self.key, "left_semi")
                rows = rows.unionByName(kept.withColumn(_KEPT, F.lit(True)))
            staged = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
            results = self.results(rows)
            results.write.parquet(f"{staged}/out")
            written = spark.read.schema(results.schema).parquet(f"{staged}/out")
            self.keep(rows, written).drop(_KEPT).write.parquet(f"{staged}/keep")
            _rename(spark, f"{staged}/keep", keep)
            _rename(spark, f"{staged}/out", done)
        keeping = spark.read.parquet(keep)
        merge_keyed(spark, keeping, f"{self.root}/kept", [c for c in (self.key, _SLOT) if c in keeping.columns])


def keyed_results(rows: DataFrame, root: str, key: str, results: Callable[[DataFrame], DataFrame],
                  keep: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Continue per-key results over the rows available now; returns all results so far.

    ``results`` takes a micro-batch's rows together with those kept of the same keys, marked by
    ``_kept``, and returns the results of the new ones.  ``keep`` takes the same rows and the
    results, and returns what to keep: rows like the stream's, one per key, or several numbered
    by ``_slot``.  Rows without a key are left out.  Progress is kept below ``root``.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(key).isNotNull())
    run_available(rows.writeStream.foreachBatch(_Continued(root, key, results, keep))
                  .option("checkpointLocation", f"{root}/progress"))
    schema = results(spark.createDataFrame([], rows.schema).withColumn(_KEPT, F.lit(False))).schema
    if not _batches(spark, f"{root}/out"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/out").select(*schema.names)


def stream_running_count(rows: DataFrame, root: str, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Running count per key after every row (``order``, ``key``, ``name``)."""
    def results(every: DataFrame) -> DataFrame:
        counted = ordered.running_sum(every, [key], order, ordered.seq_bucket(order[0]), F.col("_n"), name)
        return counted.where(~F.col(_KEPT)).select(*order, key, name)

    def keep(every: DataFrame, _) -> DataFrame:
        return every.groupBy(key).agg(*[F.max(c).alias(c) for c in order], F.sum("_n").alias("_n"))

    counting = rows.select(*order, key, F.lit(1).cast("long").alias("_n"))
    return keyed_results(counting, root, key, results, keep)


def stream_first_value(rows: DataFrame, root: str, key: str, order: str, value: str, ts: str) -> DataFrame:
    """Per row: the key's first ``value`` (in ``order``) with the row's own ``ts``."""
    def results(every: DataFrame) -> DataFrame:
        first = ordered.first_values(every, [key], [order], ordered.seq_bucket(order), [value], "_first")
        return first.where(~F.col(_KEPT)).select(order, key, F.col("_first")[value].alias(value), ts)

    def keep(every: DataFrame, _) -> DataFrame:
        return every.groupBy(key).agg(F.min(F.struct(order, value, ts)).alias("_row")).select(key, "_row.*")

    return keyed_results(rows.select(order, key, value, ts), root, key, results, keep)


def with_previous(rows: DataFrame, root: str, key: str, order: str, values: Sequence[str], k: int,
                  result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``result`` of rows that carry ``values`` of the key's ``k`` previous rows, oldest first, as ``_prev``."""
    def results(every: DataFrame) -> DataFrame:
        found = ordered.previous_rows(every, [key], [order], ordered.seq_bucket(order), values, k, "_prev")
        return result(found.where(~F.col(_KEPT)))

    def keep(every: DataFrame, _) -> DataFrame:
        newest = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(order)))
        return every.withColumn(_SLOT, newest).where(F.col(_SLOT) <= k)

    return keyed_results(rows, root, key, results, keep)


def stream_history(rows: DataFrame, root: str, key: str, order: str, value: str, max_items: int) -> DataFrame:
    """Per row: the key's last ``max_items`` values up to and including it, oldest first."""
    history = F.concat(F.transform("_prev", lambda x: x[value]), F.array(value))
    if max_items == 1:
        history = F.array(value)
    return with_previous(rows.select(order, key, value), root, key, order, [value], max(max_items - 1, 1),
                         lambda found: found.select(order, key, history.alias("history")))


def stream_previous(rows: DataFrame, root: str, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """Per row: the same key's previous row's ``values`` as ``prev_<value>``."""
    before = F.get("_prev", F.lit(0))
    return with_previous(rows, root, key, order, values, 1,
                         lambda found: found.select(*rows.columns, *[before[v].alias(f"prev_{v}") for v in values]))


def stream_fail_alerts(rows: DataFrame, root: str, key: str, order: str) -> DataFrame:
    """State machine per key: alert on the third and every further consecutive 'fail'."""
    def alerts(found: DataFrame) -> DataFrame:
        fails = F.filter(F.concat("_prev", F.array(F.struct("event_type"))), lambda x: x["event_type"] == "fail")
        return found.where(F.size(fails) == 3).select(key, order, "ts_ms")

    return with_previous(rows.select(order, key, "event_type", "ts_ms"), root, key, order, ["event_type"], 2, alerts)


def stream_count_groups(rows: DataFrame, root: str, key: str, order: Sequence[str], n: int) -> DataFrame:
    """Complete groups of ``n`` consecutive rows per key, emitted when the ``n``-th row arrives.

    Output: ``key``, ``group_no`` (from 0), first and last ``order[0]`` of the group, and
    ``total`` (= n).  A group that is still open is kept as one row until it completes.
    """
    line = order[0]
    first, last = f"first_{line}", f"last_{line}"

    def results(every: DataFrame) -> DataFrame:
        counted = ordered.running_sum(every, [key], order, ordered.seq_bucket(line), F.col("_n"), "_no")
        # A kept row whose group was complete only carries the count on.
        counted = counted.where(~F.col(_KEPT) | (F.col("_no") % n != 0))
        return (counted.groupBy(key, F.floor((F.col("_no") - 1) / n).alias("group_no"))
                .agg(F.min("_first").alias(first), F.max(line).alias(last), F.max("_no").alias("_no")))

    def keep(every: DataFrame, groups: DataFrame) -> DataFrame:
        newest = F.max(F.struct("_no", first, last)).alias("_row")
        return groups.groupBy(key).agg(newest).select(
            key, F.col("_row")[last].alias(line), *[F.lit(0).cast(every.schema[c].dataType).alias(c) for c in order[1:]],
            F.col("_row")["_no"].alias("_n"), F.col("_row")[first].alias("_first"))

    counting = rows.select(*order, key, F.lit(1).cast("long").alias("_n"), F.col(line).alias("_first"))
    groups = keyed_results(counting, root, key, results, keep).where(F.col("_no") % n == 0)
    return groups.select(key, "group_no", first, last, F.lit(n).cast("long").alias("total"))
