"""Restore arrival order before a stream's logic runs.

Files of a table are read in any order and may cover overlapping ranges of arrival
positions.  Per-key running state needs the rows in order, and recognises a redelivery by
its position.  This stage releases rows only up to the first position still missing and
keeps the rest for later micro-batches, so the stream behind it sees every row once and
in order, however the table was cut into files.  A position that stays missing for a
stated wait is given up, and so are all missing ones when the input is declared complete;
then the rows held back are released.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.operators import ordered
from eventflow.sources.tables import read_table_stream
from eventflow.streaming.gate import MARKER_BATCH, _batches, _exists, _rename
from eventflow.streaming.runner import run_available

#: Seconds after which a missing position no longer holds back the rows behind it.
WAIT_S = 600


#: The last position released, and since when (epoch seconds) the next one is missing.
RELEASED = "released BIGINT, since DOUBLE"


class InOrder:
    """``foreachBatch`` function writing the rows that are next in ``order`` below ``<root>/rows``.

    The rows held back and the last position released are the state of each batch.  A
    replayed batch that is complete is skipped.
    """

    def __init__(self, root: str, order: str, first: int = 1, wait_s: float = WAIT_S):
        self.root, self.order, self.first, self.wait_s = root.rstrip("/"), order, first, wait_s

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _exists(spark, f"{self.root}/state/batch={batch_id}"):
            return
        released, since, pool = None, None, batch
        earlier = [b for b in _batches(spark, f"{self.root}/state") if b < batch_id]
        if earlier:
            state = f"{self.root}/state/batch={earlier[-1]}"
            finished = f"{self.root}/finished/batch={earlier[-1]}"
            released, since = spark.read.schema(RELEASED).parquet(
                finished if _exists(spark, finished) else f"{state}/released").first()
            pool = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{state}/held"))
            pool = pool.where(F.col(self.order) > released)
        pool = pool.dropDuplicates([self.order]).persist()
        low, high, count = pool.agg(F.min(self.order), F.max(self.order), F.count("*")).first()
        if released is None:
            released = min(self.first, self.first if low is None else low) - 1
        end = self._last_before_gap(pool, released, high, count)
        if not count or end == high:
            since = None
        elif since is None or end > released:
            since = time.time()
        elif time.time() - since >= self.wait_s:
            end, since = high, None

        staged = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        pool.where(F.col(self.order) <= end).write.parquet(f"{staged}/rows")
        pool.where(F.col(self.order) > end).write.parquet(f"{staged}/state/held")
        spark.createDataFrame([(end, since)], RELEASED).write.parquet(f"{staged}/state/released")
        pool.unpersist()
        _rename(spark, f"{staged}/rows", f"{self.root}/rows/batch={batch_id}")
        _rename(spark, f"{staged}/state", f"{self.root}/state/batch={batch_id}")

    def finish(self, spark: SparkSession, schema: StructType) -> None:
        """Release the rows held back after the last batch; what is missing before them is given up."""
        done = _batches(spark, f"{self.root}/state")
        if not done or _exists(spark, f"{self.root}/finished/batch={done[-1]}"):
            return
        held = spark.read.schema(schema).parquet(f"{self.root}/state/batch={done[-1]}/held")
        end = held.agg(F.max(self.order)).first()[0]
        if end is None:
            return
        staged = f"{self.root}/_staging/finish-{uuid.uuid4().hex[:8]}"
        held.write.parquet(f"{staged}/rows")
        spark.createDataFrame([(end, None)], RELEASED).write.parquet(f"{staged}/released")
        _rename(spark, f"{staged}/rows", f"{self.root}/rows/batch={MARKER_BATCH - done[-1]}")
        _rename(spark, f"{staged}/released", f"{self.root}/finished/batch={done[-1]}")

    def _last_before_gap(self, pool: DataFrame, released: int, high: int | None, count: int) -> int:
        if not count or high - released == count:
            return high if count else released
        numbered = ordered.running_count(pool.select(self.order), [], [self.order],
                                         ordered.seq_bucket(self.order), "_no")
        end = numbered.where(F.col(self.order) - released == F.col("_no")).agg(F.max(self.order)).first()[0]
        return released if end is None else end


def read_in_order(spark: SparkSession, base_dir: str, table: str, root: str,
                  max_files: int | None = None, order: str = "seq",
                  finish: bool = True, wait_s: float = WAIT_S) -> DataFrame:
    """Stream of one raw table in arrival order, each position once.

    Runs the ordering stage over the files available now, with its progress below
    ``root``, and returns what it has released as a stream.  Without ``finish`` rows after a
    missing position wait until ``wait_s`` seconds have passed; with it they are released.
    """
    source = read_table_stream(spark, base_dir, table, max_files)
    stage = InOrder(f"{root}/in_order", order, wait_s=wait_s)
    run_available(source.writeStream.foreachBatch(stage)
                  .option("checkpointLocation", f"{root}/in_order_progress"))
    if finish:
        stage.finish(spark, source.schema)
    return spark.readStream.schema(source.schema.add("batch", "integer")).parquet(f"{stage.root}/rows").drop("batch")
