"""Watermarked window aggregations, window joins and top-N on streams.

Inputs are streams of accepted rows from an ``ArrivalGate``: exact lateness has
been applied already, so Spark's own, coarser per-batch watermark never drops
one of them.  The gate's end-of-input marker (``_marker``) flows through every
watermark and aggregate but is not counted; its window lies far beyond the data
and is never emitted.  Filters are kept after the aggregates, because Spark
pushes a filter below the watermark, which would hide the marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ms(n: int) -> str:
    return f"{n} milliseconds"


def stream_pv_uv(rows: DataFrame, ts: str, size_ms: int, delay_ms: int, url: str = "url",
                 user: str = "user_name", every_row: bool = False) -> DataFrame:
    """Page views and visitors per tumbling window, emitted once when the window closes.

    Distinct visitors are counted in two chained aggregations: per window and
    user first, then per window, which spreads a busy window's users over
    tasks and keeps the state exact.
    """
    real = ~F.col("_marker")
    w = rows.withWatermark(ts, _ms(delay_ms))
    per_user = (w.groupBy(F.window(ts, _ms(size_ms)).alias("window"), F.col(user).alias("_u"))
                 .agg(F.count(F.when(real & F.col(url).isNotNull(), 1)).alias("_views"),
                      F.count(F.when(real, 1)).alias("_rows")))
    counted = per_user.withColumn("_real", F.col("_rows") > 0)
    per_window = counted.groupBy("window").agg(
        F.sum("_rows" if every_row else "_views").alias("pv"),
        F.count(F.when(F.col("_real") & (F.lit(every_row) | F.col("_u").isNotNull()), 1)).alias("uv"),
        F.max("_real").alias("_any"))
    return per_window.select(F.col("window")["start"].alias("window_start"),
                             F.col("window")["end"].alias("window_end"),
                             F.col("pv").cast("long"), F.col("uv").cast("long"), "_any")


def stream_window_join(left: DataFrame, right: DataFrame, ts: str, size_ms: int, delay_ms: int,
                       keys: list[str]) -> DataFrame:
    """Inner join of two streams on ``keys`` and the same tumbling window of ``ts``.

    Pairs are emitted as soon as both rows have arrived; state of a window is
    dropped once the watermark passes it.
    """
    lw = left.withWatermark(ts, _ms(delay_ms)).withColumn("window", F.window(ts, _ms(size_ms)))
    rw = right.withWatermark(ts, _ms(delay_ms)).withColumn("window", F.window(ts, _ms(size_ms)))
    return lw.join(rw, [*keys, "window"])


def stream_sliding_top_n(pairs: DataFrame, item: str, size_ms: int, n: int) -> DataFrame:
    """Top ``n`` items per sliding window from (row, window) pairs.

    ``pairs`` has ``window_start``, ``window_end``, ``item`` and ``_marker``.
    The watermark is taken on ``window_end`` less one window length, which is
    never ahead of the greatest event time seen, so no counted pair is dropped
    and a window is emitted once no earlier-arriving row can reach it.
    """
    real = ~F.col("_marker")
    w = pairs.withWatermark("window_end", _ms(size_ms))
    counts = w.groupBy("window_start", "window_end", item).agg(
        F.count(F.when(real, 1)).alias("_n"))
    ranked = counts.groupBy("window_start", "window_end").agg(
        F.slice(F.sort_array(F.collect_list(
            F.when(F.col(item).isNotNull() & (F.col("_n") > 0),
                   F.struct((-F.col("_n")).alias("_neg"), F.col(item).alias("item"))))), 1, n).alias("_top"))
    return ranked.select("window_start", "window_end",
                         F.posexplode("_top").alias("_pos", "_e")).select(
        "window_start", "window_end", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e")["item"].alias(item), (-F.col("_e")["_neg"]).cast("long").alias("pv"))
