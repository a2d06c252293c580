"""The captured ``log_info`` table over time: all versions of its rows, and gaps in its feed.

Changes of an id are taken in the order of ``seq``, wherever and whenever they were delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import ordered
from eventflow.operators.changelog import ROW_FIELDS
from eventflow.plans.cdc import CHANGES_SQL, changes

_VALUES = ROW_FIELDS[1:]


def _by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes with their ``id`` and the id's previous change, if any, as ``prev``."""
    ch = changes(spark, base_dir).select(
        "seq", "op", "ts_ms", "before", "after", F.coalesce(F.col("after")["id"], F.col("before")["id"]).alias("id"))
    prev = ordered.previous_rows(ch.where("id is not null"), ["id"], ["seq"], ordered.seq_bucket("seq"),
                                 ["seq", "op", "after"], 1, "_prev")
    return prev.withColumn("prev", F.get("_prev", F.lit(0))).drop("_prev")


def cdc_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every row with the time span in which it held.

    A change with an after image begins a version, which the id's next change ends.  The
    before image of an id's first change is a version whose beginning is unknown.  Versions
    that nothing has ended are the table's current content.
    """
    ch = _by_id(spark, base_dir)
    timed = ordered.next_match(ch, ["id"], ["seq"], ordered.seq_bucket("seq"), F.lit(True), ["ts_ms"], "next")
    versions = F.filter(F.array(
        F.struct(F.col("seq"), F.col("ts_ms").alias("from_ms"), F.col("next")["ts_ms"].alias("to_ms"),
                 F.when(F.col("op") != "d", F.col("after")).alias("img")),
        F.struct(F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("from_ms"),
                 F.col("ts_ms").alias("to_ms"), F.when(F.col("prev").isNull(), F.col("before")).alias("img"))),
        lambda v: v["img"].isNotNull())
    v = F.col("v")
    return timed.select("id", F.explode(versions).alias("v")).select(
        "id", v["seq"].alias("seq"), F.timestamp_millis(v["from_ms"]).alias("valid_from"),
        F.timestamp_millis(v["to_ms"]).alias("valid_to"), *[v["img"][f].alias(f) for f in _VALUES])


def cdc_continuity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes whose before image is not what the id's previous change left.

    Each marks a place where the feed lost or misordered changes.  An id's first change and
    snapshot reads are taken as they are.
    """
    ch = _by_id(spark, base_dir)

    def content(image: Column) -> Column:
        return F.when(image.isNotNull(), F.struct(*[image[f].alias(f) for f in _VALUES]))

    left = F.when(F.col("prev")["op"] != "d", content(F.col("prev")["after"]))
    broken = F.col("prev").isNotNull() & ~F.col("op").eqNullSafe("r") & ~content(F.col("before")).eqNullSafe(left)
    return ch.where(broken).select("seq", "id", "op", F.col("prev")["seq"].alias("previous_seq"))


def _image(side: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{side}') = 'OBJECT' THEN {{'user_account': js->>'$.{side}.user_account', "
            f"'login_time': strptime(js->>'$.{side}.login_time', '%Y-%m-%dT%H:%M:%SZ'), "
            f"'click_url': js->>'$.{side}.click_url'}} END")


_ORDERED = f"""{CHANGES_SQL},
i AS (SELECT seq, op, coalesce(CAST(js->>'$.after.id' AS BIGINT), CAST(js->>'$.before.id' AS BIGINT)) AS id,
             CAST(js->>'$.ts_ms' AS BIGINT) AS ts_ms, {_image("before")} AS b, {_image("after")} AS a FROM d),
o AS (SELECT *, lag(seq) OVER w AS previous_seq, lag(op) OVER w AS po, lag(a) OVER w AS pa, lead(ts_ms) OVER w AS nx
      FROM i WINDOW w AS (PARTITION BY id ORDER BY seq))"""

CDC_ROW_HISTORY_SQL = f"""{_ORDERED}
SELECT id, seq, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(nx * 1000) AS valid_to,
       a.user_account, a.login_time, a.click_url FROM o WHERE a IS NOT NULL AND op <> 'd'
UNION ALL
SELECT id, NULL, NULL, make_timestamp(ts_ms * 1000), b.user_account, b.login_time, b.click_url
FROM o WHERE previous_seq IS NULL AND b IS NOT NULL"""

CDC_CONTINUITY_CHECK_SQL = f"""{_ORDERED},
c AS (SELECT *, CASE WHEN po <> 'd' THEN pa END AS l FROM o WHERE previous_seq IS NOT NULL AND op <> 'r')
SELECT seq, id, op, previous_seq FROM c
WHERE (b IS NULL) <> (l IS NULL) OR (b IS NOT NULL AND (b.user_account IS DISTINCT FROM l.user_account
  OR b.login_time IS DISTINCT FROM l.login_time OR b.click_url IS DISTINCT FROM l.click_url))"""
