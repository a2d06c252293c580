"""Event-time and arrival-time windows: tumbling, sliding, session and count.

All windows are ``[start, start + size)``, aligned to the epoch, and a window
without rows emits nothing.  Sliding windows are computed from per-slide
*panes*: rows are first counted per pane (a partial aggregate that shrinks the
data before any shuffle), and only the pane counts are fanned out to the
``size / slide`` windows covering them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.timefn import add_ms, floor_ts
from eventflow.operators import ordered


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_window(df: DataFrame, ts: str | Column, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of ``ts``."""
    start = floor_ts(ts, size_ms)
    return df.withColumn("window_start", start) \
             .withColumn("window_end", add_ms("window_start", size_ms))


def distinct_with_null(c: str | Column) -> Column:
    """Distinct values of ``c`` where a null counts as one more value."""
    col = _col(c)
    return (F.count_distinct(col)
            + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("long")


def pv_uv(df: DataFrame, ts: str, size_ms: int, url: str = "url", user: str = "user_name",
          by: Sequence[str] = (), every_row: bool = False) -> DataFrame:
    """Page views and unique visitors per tumbling window (and ``by`` columns).

    Two definitions are in use.  The reporting one (default) counts rows with a
    URL as views and distinct non-null users as visitors.  With
    ``every_row=True`` every row is a view and a null user is one more visitor.
    Spark plans the distinct count as a two-level aggregate, so the users of a
    busy window are spread over many tasks.
    """
    w = with_window(df, ts, size_ms)
    if every_row:
        aggs = [F.count(F.lit(1)).alias("pv"), distinct_with_null(user).alias("uv")]
    else:
        aggs = [F.count(url).alias("pv"), F.count_distinct(user).alias("uv")]
    return w.groupBy("window_start", "window_end", *by).agg(*aggs)


def pane_counts(df: DataFrame, keys: Sequence[str], ts: str | Column, slide_ms: int,
                value: Column | None = None) -> DataFrame:
    """Count (or sum ``value``) per key and epoch-aligned pane of ``slide_ms``."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return (df.withColumn("_pane", floor_ts(ts, slide_ms))
              .groupBy("_pane", *keys).agg(agg.cast("long").alias("_n")))


def sliding_sums(df: DataFrame, keys: Sequence[str], ts: str | Column, size_ms: int,
                 slide_ms: int, name: str = "total", value: Column | None = None) -> DataFrame:
    """Count (or sum) per key and sliding window ``size_ms`` every ``slide_ms``.

    ``size_ms`` must be a multiple of ``slide_ms``; every row then falls in
    exactly ``size_ms / slide_ms`` windows.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per = size_ms // slide_ms
    panes = pane_counts(df, keys, ts, slide_ms, value)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)),
                         lambda j: F.timestamp_micros(F.unix_micros("_pane") - j * F.lit(slide_ms * 1000)))
    fanned = panes.withColumn("window_start", F.explode(starts))
    return (fanned.groupBy("window_start", *keys).agg(F.sum("_n").alias(name))
                  .withColumn("window_end", add_ms("window_start", size_ms)))


def top_n(df: DataFrame, group: Sequence[str], item: str, score: str, n: int) -> DataFrame:
    """Rows ranked 1..n per group by ``score`` descending, then ``item`` ascending.

    Spark turns ``rank <= n`` over a window into a partial per-task limit
    before the shuffle, so only ``n`` rows per group and task move.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                 gap_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Number the sessions of each key: a new one starts after a gap > ``gap_ms``.

    A gap of exactly ``gap_ms`` stays in the session.  Adds ``session_no``
    (1-based within the key); ``order`` must start with ``ts``.

    One pass over the rows, in ``(key, time bucket)`` slices, finds the session
    starts inside each slice.  A small per-bucket summary (first and last time,
    number of inner starts) decides whether each bucket's first row starts a
    session and how many sessions came before; it is joined back on
    ``(key, bucket)``, so a key with a huge number of events is spread over
    many tasks.
    """
    b = df.withColumn("_bucket", ordered.time_bucket(ts, bucket_ms))
    us = F.unix_micros(ts)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(o) for o in order])
    gap = F.lit(gap_ms * 1000)
    local = (b.withColumn("_us", us)
              .withColumn("_prev", F.lag("_us").over(w))
              .withColumn("_inner", F.when(F.col("_us") - F.col("_prev") > gap, 1).otherwise(0))
              .withColumn("_run", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    summary = local.groupBy(*keys, "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_inner").alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    starts = summary.withColumn(
        "_head", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1).otherwise(0))
    offsets = starts.select(
        *keys, "_bucket", "_head",
        F.coalesce(F.sum(F.col("_n") + F.col("_head")).over(
            across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = local.join(offsets, [*keys, "_bucket"])
    return out.withColumn("session_no", F.col("_off") + F.col("_head") + F.col("_run")).drop(
        "_bucket", "_us", "_prev", "_inner", "_run", "_head", "_off")


def count_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 n: int) -> DataFrame:
    """Number the rows of each key in ``order`` and cut them into groups of ``n``.

    Adds ``row_no`` (1-based) and ``group_no`` (0-based) and keeps only rows of
    complete groups; the last, incomplete group of a key is withheld.
    """
    numbered = ordered.running_count(df, keys, order, bucket, "row_no", total="_rows")
    grouped = numbered.withColumn("group_no", F.floor((F.col("row_no") - 1) / n).cast("long"))
    return grouped.where((F.col("group_no") + 1) * n <= F.col("_rows")).drop("_rows")
