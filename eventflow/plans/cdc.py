"""Change-data-capture jobs over the captured ``log_info`` table.

``row_changes`` holds the change envelopes as read from the change topic,
with their topic coordinates.  Jobs parse them once, keep changes of
``webapp.log_info``, count a repeated ``seq`` once and quarantine values that
do not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.timefn import floor_millis, use_utc
from eventflow.operators import changelog
from eventflow.operators.windows import pv_uv
from eventflow.session import job_dir
from eventflow.sinks.tables import merge_keyed, read_keyed
from eventflow.sinks.topics import publish, read_topic, subscribe
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming.cdc_report import run_cdc_report
from eventflow.streaming.gate import _exists
from eventflow.streaming.runner import run, to_parquet

DB, TABLE = "webapp", "log_info"
COPY_TOPIC = "ods.log_info_copy"
SOURCE_TOPIC = "cdc.webapp.log_info"


def changes(spark: SparkSession, base_dir: str, start_seq: int | None = None) -> DataFrame:
    use_utc(spark)
    return changelog.select_changes(read_table(spark, base_dir, "row_changes"), DB, TABLE, start_seq)


def change_feed_select(spark: SparkSession, base_dir: str, start_seq: int | None = None) -> DataFrame:
    """Typed before/after rows of log_info changes from a start position."""
    return changes(spark, base_dir, start_seq).select("seq", "op", "before", "after")


def changelog_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row images with weight -1 (retraction) or +1 (insert)."""
    return changelog.decode(changes(spark, base_dir))


def changelog_encode(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """Changes re-published as envelopes spread round robin over partitions by seq."""
    return changelog.encode(changes(spark, base_dir), partitions)


def table_updates(ch: DataFrame) -> DataFrame:
    """Newest change per id as a keyed update with a ``deleted`` flag."""
    img = F.coalesce(F.col("after"), F.col("before"))
    newest = (ch.select(img["id"].alias("id"), "seq", "op", "after")
                .groupBy("id").agg(F.max_by(F.struct("op", "after"), "seq").alias("n")))
    a = F.col("n")["after"]
    deleted = (F.col("n")["op"] == F.lit("d")) | a.isNull()
    return newest.select("id", *[a[f].alias(f) for f in changelog.ROW_FIELDS[1:]],
                         deleted.alias("deleted"))


def cdc_table_snapshot(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Current log_info content, merged into a table keyed by id (insert, replace, delete)."""
    table = target or job_dir(spark, "log_info_snapshot")
    merge_keyed(spark, table_updates(changes(spark, base_dir)), table, ["id"], delete="deleted")
    return read_keyed(spark, table)


def cdc_change_counts_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured log_info changes per minute of the change time and operation."""
    ch = changes(spark, base_dir)
    return (ch.groupBy(floor_millis("ts_ms", 60_000).alias("minute_start"), "op")
              .agg(F.count(F.lit(1)).alias("changes")))


def cdc_after_image_copy(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """After images flattened to login time text, account and URL; deletes skipped."""
    return changelog.after_image_rows(changes(spark, base_dir), zone)


def cdc_pv_uv_report(spark: SparkSession, base_dir: str, root: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Per-minute views and visitors of the current log_info content, kept by a three-stage stream.

    Changes go to a raw change topic, from there into the current table (newest
    change per id), and the minutes they touch are recomputed into a report
    table upserted by window start (see ``streaming.cdc_report``).  Running
    again with the same ``root`` continues each stage from its saved progress.
    """
    use_utc(spark)
    root = root or job_dir(spark, "cdc_report")
    raw = read_table_stream(spark, base_dir, "row_changes", max_files)
    parsed = changelog.parse_envelopes(raw)
    keep = (F.col("parsed") & (F.col("source_db") == F.lit(DB)) & (F.col("source_table") == F.lit(TABLE)))
    return run_cdc_report(spark, parsed.where(keep).select("seq", "op", "before", "after"), root)


def current_minute_report(ch: DataFrame) -> DataFrame:
    """Batch form: per-minute views and visitors of the newest image per id."""
    current = changelog.latest_images(ch)
    report = pv_uv(current, "login_time", 60_000, url="click_url", user="user_account")
    return report.select("window_start", "window_end", "pv", "uv")


def topic_publish(spark: SparkSession, base_dir: str, topic: str = COPY_TOPIC,
                  root: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Publish every change record to a topic, keyed '<partition>:<offset>'; read back once each."""
    use_utc(spark)
    raw = read_table(spark, base_dir, "row_changes")
    records = raw.select(F.concat_ws(":", "kafka_partition", "kafka_offset").alias("key"), "value",
                         F.col("kafka_partition").alias("partition"))
    root = root or job_dir(spark, "topics")
    publish(records, topic, root, options)
    return read_topic(spark, topic, root, options).select("topic", "key", "value").distinct()


def topic_records(spark: SparkSession, base_dir: str, topic: str, options: dict[str, str] | None = None,
                  starting: str = "earliest") -> DataFrame:
    """Stream of a topic's records: topic, kafka_partition, kafka_offset, value and, if known, seq.

    With Kafka ``options`` the topic is subscribed directly, from ``starting`` on; otherwise
    files of ``row_changes`` hold its captured records, all of them.  New partitions are
    picked up either way.
    """
    if options:
        return subscribe(spark, topic, options, starting).select(
            "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "value",
            F.get_json_object("value", "$.seq").cast("long").alias("seq"))
    return (read_table_stream(spark, base_dir, "row_changes").where(F.col("topic") == F.lit(topic))
            .select("topic", "kafka_partition", "kafka_offset", "value", "seq"))


def keep_topic_copy(spark: SparkSession, base_dir: str, root: str, topic: str = SOURCE_TOPIC,
                    options: dict[str, str] | None = None, every_ms: int | None = None) -> StreamingQuery | None:
    """Copy a topic's records from the earliest offset to the folder ``<root>/out``.

    The sink commits each micro-batch once and the source's position is saved with it, so
    after a stop the copy resumes from ``root`` without loss or repeats.  With ``every_ms``
    the copy keeps running, saves its progress at that interval and returns the running query.
    """
    records = topic_records(spark, base_dir, topic, options).drop("seq")
    return run(to_parquet(records, f"{root}/out", f"{root}/progress"), every_ms)


def topic_copy(spark: SparkSession, base_dir: str, topic: str = SOURCE_TOPIC,
               options: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Every record of the change topic, copied from the earliest offset, once each."""
    use_utc(spark)
    root = root or job_dir(spark, "topic_copy")
    keep_topic_copy(spark, base_dir, root, topic, options)
    return spark.read.parquet(f"{root}/out")


def keep_change_feed(spark: SparkSession, base_dir: str, root: str, topic: str = SOURCE_TOPIC,
                     options: dict[str, str] | None = None, every_ms: int | None = None) -> StreamingQuery | None:
    """Write the log_info changes that come after the first start to the folder ``<root>/out``.

    The first start notes the latest offset of every partition below ``root``; records up to
    there are passed over, also after a stop.  Partitions that appear later are read whole.
    Rows carry ``label``: ``change``, or ``quarantine`` for values that do not parse.  A change
    that the topic repeats under a new offset is repeated here, with the same ``seq``.
    """
    use_utc(spark)
    records = topic_records(spark, base_dir, topic, options, starting="latest")
    if not options:
        records = _after_first_start(spark, base_dir, f"{root}/start", topic, records)
    parsed = changelog.parse_envelopes(records)
    ours = (F.col("source_db") == F.lit(DB)) & (F.col("source_table") == F.lit(TABLE))
    labelled = parsed.where(~F.col("parsed") | ours).select(
        "kafka_partition", "kafka_offset", "seq", "op", "before", "after",
        F.when(~F.col("parsed"), F.col("value")).alias("unreadable"),
        F.when(F.col("parsed"), "change").otherwise("quarantine").alias("label"))
    return run(to_parquet(labelled, f"{root}/out", f"{root}/progress").partitionBy("label"), every_ms)


def _after_first_start(spark: SparkSession, base_dir: str, start: str, topic: str, records: DataFrame) -> DataFrame:
    if not _exists(spark, f"{start}/_SUCCESS"):
        latest = (read_table(spark, base_dir, "row_changes").where(F.col("topic") == F.lit(topic))
                  .groupBy("kafka_partition").agg(F.max("kafka_offset").alias("passed")))
        latest.coalesce(1).write.mode("append").parquet(start)
    # A first start that failed before its end may have left positions too: the earlier ones hold.
    passed = (spark.read.schema("kafka_partition INT, passed BIGINT").parquet(start)
              .groupBy("kafka_partition").agg(F.min("passed").alias("passed")))
    return (records.join(F.broadcast(passed), "kafka_partition", "left")    # one row per topic partition
            .where(F.col("passed").isNull() | (F.col("kafka_offset") > F.col("passed"))).drop("passed"))


def stream_change_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The log_info changes that have come since the feed first started with ``root``."""
    root = root or job_dir(spark, "change_feed")
    keep_change_feed(spark, base_dir, root)
    image = "STRUCT<id: BIGINT, user_account: STRING, login_time: TIMESTAMP, click_url: STRING>"
    columns = f"kafka_partition INT, kafka_offset BIGINT, seq BIGINT, op STRING, before {image}, after {image}"
    if not _exists(spark, f"{root}/out"):
        return spark.createDataFrame([], columns)
    return (spark.read.schema(f"{columns}, label STRING").parquet(f"{root}/out")
            .where("label = 'change'").drop("label"))


CHANGES_SQL = """WITH j AS (
  SELECT seq, value FROM row_changes
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_extract_string(value, '$.source.db') = 'webapp'
    AND json_extract_string(value, '$.source.table') = 'log_info'),
d AS (SELECT DISTINCT ON (seq) seq, json_extract_string(value, '$.op') AS op, CAST(value AS JSON) AS js FROM j)"""


def _image_sql(side: str, weight: int) -> str:
    return (f"SELECT seq, CAST({weight} AS INTEGER) AS weight, CAST(js->>'$.{side}.id' AS BIGINT) AS id, "
            f"js->>'$.{side}.user_account' AS user_account, "
            f"strptime(js->>'$.{side}.login_time', '%Y-%m-%dT%H:%M:%SZ') AS login_time, "
            f"js->>'$.{side}.click_url' AS click_url FROM d WHERE json_type(js, '$.{side}') = 'OBJECT'")


CHANGELOG_DECODE_SQL = f"""{CHANGES_SQL}
{_image_sql("before", -1)}
UNION ALL
{_image_sql("after", 1)}"""

CDC_CHANGE_COUNTS_MINUTE_SQL = f"""{CHANGES_SQL}
SELECT make_timestamp((CAST(js->>'$.ts_ms' AS BIGINT) - CAST(js->>'$.ts_ms' AS BIGINT) % 60000) * 1000) AS minute_start,
       op, count(*) AS changes FROM d GROUP BY ALL"""

CDC_AFTER_IMAGE_COPY_SQL = f"""{CHANGES_SQL}
SELECT seq, strftime(strptime(js->>'$.after.login_time', '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%d %H:%M:%S') AS login_time,
       js->>'$.after.user_account' AS user_account, js->>'$.after.click_url' AS click_url
FROM d WHERE json_type(js, '$.after') = 'OBJECT'"""

_LATEST = f"""{CHANGES_SQL},
k AS (SELECT coalesce(CAST(js->>'$.after.id' AS BIGINT), CAST(js->>'$.before.id' AS BIGINT)) AS id, seq, op, js FROM d),
n AS (SELECT DISTINCT ON (id) * FROM k ORDER BY id, seq DESC),
cur AS (SELECT id, js->>'$.after.user_account' AS user_account,
               strptime(js->>'$.after.login_time', '%Y-%m-%dT%H:%M:%SZ') AS login_time,
               js->>'$.after.click_url' AS click_url
        FROM n WHERE op <> 'd' AND json_type(js, '$.after') = 'OBJECT')"""

CDC_TABLE_SNAPSHOT_SQL = f"""{_LATEST}
SELECT id, user_account, login_time, click_url FROM cur"""

CDC_PV_UV_REPORT_SQL = f"""{_LATEST}
SELECT make_timestamp(epoch_us(login_time) - epoch_us(login_time) % 60000000) AS window_start,
       make_timestamp(epoch_us(login_time) - epoch_us(login_time) % 60000000 + 60000000) AS window_end,
       count(click_url) AS pv, count(DISTINCT user_account) AS uv
FROM cur GROUP BY ALL"""

TOPIC_PUBLISH_SQL = """SELECT DISTINCT 'ods.log_info_copy' AS topic,
       CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR) AS key, value
FROM row_changes"""

TOPIC_COPY_SQL = """SELECT topic, kafka_partition, kafka_offset, value FROM row_changes
WHERE topic = 'cdc.webapp.log_info'"""
