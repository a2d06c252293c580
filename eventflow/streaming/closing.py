"""Totals per window of arrival time on a stream, written once a window has closed.

Each micro-batch is added up like a table, so a first run over years of rows holds no more in
memory than a task's share.  Only the windows still open at its end are carried on, as totals
per slide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.windows import pane_counts, sliding_sums
from eventflow.streaming.gate import MARKER_BATCH, _batches, _exists, _rename
from eventflow.streaming.runner import run_available

#: Epoch microseconds up to which windows are written.
UNTIL = "until BIGINT"
_START = -2**63


class ClosingWindows:
    """``foreachBatch`` function writing the windows that have closed below ``<root>/out``.

    ``items`` takes the stream's rows and returns those to count.  A window closes when a row
    of its end or later arrives; rows that come after that are left out.  The open windows and
    the time reached are the state of each batch, and a replayed batch that is complete is
    skipped.
    """

    def __init__(self, root: str, items: Callable[[DataFrame], DataFrame], key: str, ts: str,
                 size_ms: int, slide_ms: int, name: str):
        self.root, self.items, self.key, self.ts = root.rstrip("/"), items, key, ts
        self.size_ms, self.slide_ms, self.name = size_ms, slide_ms, name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _exists(spark, f"{self.root}/state/batch={batch_id}"):
            return
        rows = self._counted(batch)
        until, newest = _START, batch.agg(F.max(F.unix_micros(self.ts))).first()[0]
        earlier = [b for b in _batches(spark, f"{self.root}/state") if b < batch_id]
        if earlier:
            until, still_open = self._state(spark, earlier[-1], rows.schema)
            rows = rows.unionByName(still_open)
        reached = until if newest is None else max(until, newest)
        staged = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        end = F.unix_micros("window_end")
        self.windows(rows).where((end > until) & (end <= reached)).write.parquet(f"{staged}/out")
        # A slide's last window starts with it.
        last_end = F.unix_micros(self.ts) - F.pmod(F.unix_micros(self.ts), F.lit(self.slide_ms * 1000)) \
            + F.lit(self.size_ms * 1000)
        (pane_counts(rows.where(last_end > reached), [self.key], self.ts, self.slide_ms, F.col("_n"))
         .withColumnRenamed("_pane", self.ts).write.parquet(f"{staged}/state/open"))
        spark.createDataFrame([(reached,)], UNTIL).write.parquet(f"{staged}/state/until")
        _rename(spark, f"{staged}/out", f"{self.root}/out/batch={batch_id}")
        _rename(spark, f"{staged}/state", f"{self.root}/state/batch={batch_id}")

    def finish(self, spark: SparkSession, schema) -> None:
        """Write the windows still open after the last batch, as the input is complete."""
        done = _batches(spark, f"{self.root}/state")
        if not done or _exists(spark, f"{self.root}/finished/batch={done[-1]}"):
            return
        until, still_open = self._state(spark, done[-1], self._counted(spark.createDataFrame([], schema)).schema)
        staged = f"{self.root}/_staging/finish-{uuid.uuid4().hex[:8]}"
        self.windows(still_open).where(F.unix_micros("window_end") > until).write.parquet(f"{staged}/out")
        last = spark.read.parquet(f"{staged}/out").agg(F.max(F.unix_micros("window_end"))).first()[0]
        spark.createDataFrame([(until if last is None else last,)], UNTIL).write.parquet(f"{staged}/until")
        _rename(spark, f"{staged}/out", f"{self.root}/out/batch={MARKER_BATCH - done[-1]}")
        _rename(spark, f"{staged}/until", f"{self.root}/finished/batch={done[-1]}")

    def windows(self, rows: DataFrame) -> DataFrame:
        return sliding_sums(rows, [self.key], self.ts, self.size_ms, self.slide_ms, self.name, F.col("_n")).select(
            "window_start", "window_end", self.key, self.name)

    def _counted(self, rows: DataFrame) -> DataFrame:
        return self.items(rows).select(self.ts, self.key, F.lit(1).cast("long").alias("_n"))

    def _state(self, spark: SparkSession, batch_id: int, schema) -> tuple[int, DataFrame]:
        """Time up to which windows are written, and the counts of those still open."""
        state, finished = f"{self.root}/state/batch={batch_id}", f"{self.root}/finished/batch={batch_id}"
        if _exists(spark, finished):
            return spark.read.schema(UNTIL).parquet(finished).first()[0], spark.createDataFrame([], schema)
        return (spark.read.schema(UNTIL).parquet(f"{state}/until").first()[0],
                spark.read.schema(schema).parquet(f"{state}/open"))


def stream_window_sums(rows: DataFrame, root: str, items: Callable[[DataFrame], DataFrame], key: str, ts: str,
                       size_ms: int, slide_ms: int, name: str, finish: bool) -> DataFrame:
    """Items per ``key`` and window over the rows available now; returns all closed windows so far.

    Progress is kept below ``root``.  With ``finish`` the input is complete and every window closes.
    """
    spark = rows.sparkSession
    closing = ClosingWindows(root, items, key, ts, size_ms, slide_ms, name)
    run_available(rows.writeStream.foreachBatch(closing).option("checkpointLocation", f"{root}/progress"))
    if finish:
        closing.finish(spark, rows.schema)
    schema = closing.windows(closing._counted(spark.createDataFrame([], rows.schema))).schema
    if not _batches(spark, f"{root}/out"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/out").select(*schema.names)
