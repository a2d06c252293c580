"""Correcting a published report once late data is in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.lateness import flag_late
from eventflow.plans.clicks import MINUTE, clicks
from eventflow.session import job_dir
from eventflow.sinks.tables import merge_keyed


def minute_report_correction(spark: SparkSession, base_dir: str, report: str | None = None,
                             delay_ms: int = 5_000) -> DataFrame:
    """Minutes whose published views or visitors differ from a recount with all clicks.

    Published values leave out clicks that came after their minute had closed.  Both reports
    come from one pass over the clicks.  The corrected values are merged into ``report``, a
    keyed table with a row per minute; without one, a new table is published first.
    """
    flagged = flag_late(clicks(spark, base_dir, "user_name", "url", "ts"), "seq", "ts", MINUTE, delay_ms)
    on_time = ~F.col("late")
    by_user = flagged.groupBy("window_start", "window_end", "user_name").agg(
        F.count("url").alias("pv"), F.count(F.when(on_time, F.col("url"))).alias("published_pv"),
        F.count_if(on_time).alias("on_time"))
    counts = by_user.groupBy("window_start", "window_end").agg(
        F.sum("pv").alias("pv"), F.count("user_name").alias("uv"), F.sum("published_pv").alias("published_pv"),
        F.count(F.when(F.col("on_time") > 0, F.col("user_name"))).alias("published_uv"), F.sum("on_time").alias("on_time"))
    work = job_dir(spark, "minute_report")
    counts.write.parquet(f"{work}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{work}/counts")

    was_published = F.col("on_time") > 0
    keys = ["window_start", "window_end"]
    if report is None:
        report = f"{work}/report"
        merge_keyed(spark, counts.where(was_published).select(
            *keys, F.col("published_pv").alias("pv"), F.col("published_uv").alias("uv")), report, ["window_start"])
    wrong = counts.where(~was_published | (F.col("pv") != F.col("published_pv")) | (F.col("uv") != F.col("published_uv")))
    merge_keyed(spark, wrong.select(*keys, "pv", "uv"), report, ["window_start"])
    return wrong.select(*keys, *[F.when(was_published, F.col(c)).alias(c) for c in ("published_pv", "published_uv")],
                        "pv", "uv")


MINUTE_REPORT_CORRECTION_SQL = """WITH c AS (SELECT DISTINCT ON (seq) * FROM click_log),
m AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 60000000 AS ws,
             max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c),
f AS (SELECT *, coalesce(ws + 60000000 <= seen - 5000000, false) AS late FROM m),
r AS (SELECT ws, count(url) AS pv, count(DISTINCT user_name) AS uv,
             CASE WHEN bool_or(NOT late) THEN count(url) FILTER (NOT late) END AS ppv,
             CASE WHEN bool_or(NOT late) THEN count(DISTINCT user_name) FILTER (NOT late) END AS puv FROM f GROUP BY ws)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, ppv AS published_pv,
       puv AS published_uv, pv, uv FROM r WHERE ppv IS DISTINCT FROM pv OR puv IS DISTINCT FROM uv"""
