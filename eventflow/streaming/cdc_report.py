"""Three-stage change-feed report: feed -> raw change topic -> current table and
touched minutes -> per-minute report table upserted by window start.

Stage 1 copies the captured changes of one table to a raw topic as envelopes,
spread round robin over partitions by ``seq`` (exactly-once file sink).

Stage 2 reads the topic as a stream and, per micro-batch, applies the newest
change of every id to the current table, keeping the change's ``seq`` (and a
tombstone for deletes) so an older change that arrives later never overwrites a
newer one.  It records which minutes the changed rows left or entered.

Stage 3 reads the touched minutes as a stream and recomputes only those minutes
from the current table, merging them into the report keyed by
``window_start`` (minutes left empty are removed).

Each stage has its own checkpoint; stages 2 and 3 write their outputs under
the micro-batch number and skip a batch whose output exists, so a restart at
any point neither loses nor repeats a change.  The report always equals the
per-minute views and visitors of the table's current content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefn import floor_ts
from eventflow.operators import changelog
from eventflow.sinks.tables import merge_keyed, read_keyed
from eventflow.streaming.gate import _batches, _exists, _rename
from eventflow.streaming.runner import run_available, to_parquet

TABLE_SCHEMA = ("id BIGINT, seq BIGINT, op STRING, user_account STRING, login_time TIMESTAMP, "
                "click_url STRING")
MINUTE_MS = 60_000


def publish_changes(changes: DataFrame, topic: str, checkpoint: str, partitions: int = 4) -> None:
    """Stage 1: typed changes to a raw topic folder as envelopes, partition = seq mod n."""
    env = changelog.encode(changes, partitions).withColumnRenamed("kafka_partition", "partition")
    run_available(to_parquet(env, topic, checkpoint).partitionBy("partition"))


class ApplyChanges:
    """Stage 2 ``foreachBatch``: newest change per id into the current table."""

    def __init__(self, root: str):
        self.table = f"{root}/table"
        self.touched = f"{root}/touched"

    def _current(self, spark: SparkSession, below: int) -> DataFrame | None:
        versions = [b for b in _batches(spark, self.table) if b < below]
        if not versions:
            return None
        return spark.read.schema(TABLE_SCHEMA).parquet(f"{self.table}/batch={versions[-1]}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _exists(spark, f"{self.table}/batch={batch_id}"):
            return
        parsed = changelog.parse_envelopes(batch).where("parsed")
        img = F.coalesce(F.col("after"), F.col("before"))
        a = F.col("after")
        rows = parsed.select(img["id"].alias("id"), "seq",
                             "op", a["user_account"].alias("user_account"),
                             a["login_time"].alias("login_time"), a["click_url"].alias("click_url"))
        newest = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "seq").alias("n")).select("n.*")
        current = self._current(spark, batch_id)
        if current is None:
            merged, changed_old = newest, None
        else:
            both = current.unionByName(newest)
            merged = both.groupBy("id").agg(F.max_by(F.struct(*both.columns), "seq").alias("n")).select("n.*")
            changed_old = current.join(newest.select("id", F.col("seq").alias("_new_seq")), "id") \
                                 .where(F.col("_new_seq") > F.col("seq"))
        staged = f"{self.table}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
        merged.write.parquet(staged)
        alive = F.col("op") != F.lit("d")
        minutes = newest.where(alive).select(floor_ts("login_time", MINUTE_MS).alias("window_start"))
        if changed_old is not None:
            minutes = minutes.unionByName(changed_old.where(alive).select(
                floor_ts("login_time", MINUTE_MS).alias("window_start")))
        touched_staged = f"{self.touched}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
        minutes.where(F.col("window_start").isNotNull()).distinct().withColumn(
            "table_batch", F.lit(batch_id)).write.parquet(touched_staged)
        _rename(spark, touched_staged, f"{self.touched}/batch={batch_id}")
        _rename(spark, staged, f"{self.table}/batch={batch_id}")


class RefreshMinutes:
    """Stage 3 ``foreachBatch``: recompute touched minutes, merge into the report."""

    def __init__(self, table: str, report: str):
        self.table, self.report = table, report

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = _batches(spark, self.table)
        if not versions:
            return
        current = spark.read.schema(TABLE_SCHEMA).parquet(f"{self.table}/batch={versions[-1]}")
        alive = current.where(F.col("op") != F.lit("d")).withColumn(
            "window_start", floor_ts("login_time", MINUTE_MS))
        touched = batch.select("window_start").distinct()
        fresh = (alive.join(touched, "window_start", "left_semi")
                      .groupBy("window_start")
                      .agg(F.count("click_url").alias("pv"), F.count_distinct("user_account").alias("uv")))
        updates = (touched.join(fresh, "window_start", "left")
                          .select("window_start",
                                  F.timestamp_micros(F.unix_micros("window_start") + F.lit(MINUTE_MS * 1000))
                                  .alias("window_end"),
                                  F.coalesce("pv", F.lit(0)).cast("long").alias("pv"),
                                  F.coalesce("uv", F.lit(0)).cast("long").alias("uv"),
                                  F.col("pv").isNull().alias("_gone")))
        merge_keyed(spark, updates, self.report, ["window_start"], delete="_gone")


def run_cdc_report(spark: SparkSession, changes: DataFrame, root: str, partitions: int = 4) -> DataFrame:
    """Run the three stages on a stream of typed changes; returns the report content."""
    topic = f"{root}/raw_topic"
    publish_changes(changes, topic, f"{root}/stage1", partitions)
    envelopes = spark.readStream.schema("seq BIGINT, value STRING, partition INT").parquet(topic)
    apply = ApplyChanges(f"{root}/stage2")
    run_available(envelopes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/stage2_progress"))
    touched = spark.readStream.schema("window_start TIMESTAMP, table_batch INT, batch INT").parquet(apply.touched)
    refresh = RefreshMinutes(apply.table, f"{root}/report")
    run_available(touched.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{root}/stage3_progress"))
    report = read_keyed(spark, f"{root}/report")
    if report is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, window_end TIMESTAMP, pv BIGINT, uv BIGINT")
    return report.select("window_start", "window_end", "pv", "uv")
