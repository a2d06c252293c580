"""Arrival-order lateness for streams, exact per row.

Spark moves a stream's watermark once per micro-batch, so rows inside one batch
never see each other.  The gate applies the per-row rule instead: a row meets
the greatest event time of every row that arrived before it (by an arrival
column such as ``seq``), across and within micro-batches.  It runs in
``foreachBatch``: the within-batch prefix maximum is the bucketed global scan,
and the only state carried between batches is one number, the greatest event
time so far.

Redelivered rows repeat an arrival position already seen: the gate drops rows
whose position is not above the greatest one of earlier batches, and repeats
inside a batch, so the carried state stays two numbers.

Each batch's rows are written to a staging folder and then renamed into place,
so downstream file streams see a batch completely or not at all (rename is
atomic on HDFS and local disks).  A replayed batch whose output already exists
is skipped, so a restart neither loses nor repeats rows.

``finish`` ends a bounded input the way a bounded source does: it appends one
marker row far ahead in event time, which moves every downstream watermark past
all open windows and timers.  Downstream jobs let the marker through their
watermark and do not count it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from eventflow.operators import ordered

MARKER_BATCH = 2**31 - 1


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jvm = _fs(spark, src)
    p = jvm.org.apache.hadoop.fs.Path
    if fs.exists(p(src)) and not fs.exists(p(dst)):
        fs.mkdirs(p(dst).getParent())
        if not fs.rename(p(src), p(dst)):
            raise IOError(f"could not move {src} to {dst}")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    fs, jvm = _fs(spark, folder)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName()[6:]) for st in fs.listStatus(root)
                  if st.getPath().getName().startswith("batch="))


def _greatest(*values):
    return max((v for v in values if v is not None), default=None)


class ArrivalGate:
    """``foreachBatch`` function flagging rows late by the event time seen before them.

    ``late(ts, seen)`` decides lateness from the row's event time and the
    greatest earlier event time (null for the very first row).  Accepted rows
    go to ``<root>/accepted``, late rows to ``<root>/late``, both as
    ``batch=<id>`` folders; ``seen`` is kept as column ``max_before``.  With ``once`` the
    stream holds each position once, as ``read_in_order`` gives it, so no repeats are sought.
    ``split`` names a column of few values that get folders of their own, so that a stream
    filtered by it reads only its own rows.
    """

    def __init__(self, root: str, order: str, ts: str, late: Callable[[Column, Column], Column],
                 width: int | None = None, once: bool = False, split: str | None = None):
        self.root, self.once, self.split = root.rstrip("/"), once, [split] if split else []
        self.order, self.ts, self.late, self.width = order, ts, late, width

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected(self) -> str:
        return f"{self.root}/late"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    def _state_row(self, spark: SparkSession, batch_id: int):
        earlier = [b for b in _batches(spark, self.state) if b < batch_id]
        if not earlier:
            return None
        return spark.read.parquet(f"{self.state}/batch={earlier[-1]}").first()

    def seen_before(self, spark: SparkSession, batch_id: int):
        """Greatest event time seen by the batches before ``batch_id`` (None if none)."""
        row = self._state_row(spark, batch_id)
        return None if row is None else row["seen"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{self.state}/batch={batch_id}"
        if _exists(spark, done):
            return
        state = self._state_row(spark, batch_id)
        prior = None if state is None else state["seen"]
        last_order = None if state is None else state["last_order"]
        staged = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        # redeliveries: positions already seen, in earlier batches or in this one
        if not self.once:
            batch = batch.dropDuplicates([self.order])
        if last_order is not None:
            batch = batch.where(F.col(self.order) > F.lit(last_order))
        # the scan reads the batch in two branches; taking the new state first reads the source once for all
        batch = batch.persist()
        newest, newest_order = batch.agg(F.max(self.ts), F.max(self.order)).first()
        top, top_order = _greatest(prior, newest), _greatest(last_order, newest_order)
        if not _exists(spark, f"{self.accepted}/batch={batch_id}"):
            seen = ordered.max_before(batch, [], [self.order], ordered.seq_bucket(self.order, self.width),
                                      F.col(self.ts), "max_before")
            if prior is not None:
                seen = seen.withColumn("max_before", F.greatest("max_before", F.lit(prior)))
            flagged = seen.withColumn("late", F.coalesce(self.late(F.col(self.ts), F.col("max_before")),
                                                         F.lit(False)))
            flagged = flagged.withColumn("_marker", F.lit(False))
            flagged.write.partitionBy("late", *self.split).parquet(f"{staged}/rows")
            _rename(spark, f"{staged}/rows/late=true", f"{self.rejected}/batch={batch_id}")
            _rename(spark, f"{staged}/rows/late=false", f"{self.accepted}/batch={batch_id}")
        batch.unpersist()
        if top is not None:
            spark.createDataFrame([(top, top_order)], self._state_schema(batch)) \
                 .write.parquet(f"{staged}/state")
            _rename(spark, f"{staged}/state", done)

    def _state_schema(self, batch: DataFrame) -> StructType:
        return (StructType().add("seen", batch.schema[self.ts].dataType)
                .add("last_order", batch.schema[self.order].dataType))

    def accepted_schema(self, input_schema: StructType) -> StructType:
        """Schema of accepted rows as a file stream reads them back."""
        s = StructType([StructField(f.name, f.dataType, True) for f in input_schema.fields])
        s = s.add("max_before", input_schema[self.ts].dataType).add("_marker", BooleanType())
        return s.add("batch", IntegerType())

    def finish(self, spark: SparkSession, input_schema: StructType, marker_ts) -> None:
        """Append the end-of-input marker with event time ``marker_ts``."""
        path = f"{self.accepted}/batch={MARKER_BATCH}"
        if _exists(spark, path):
            return
        schema = StructType([f for f in self.accepted_schema(input_schema).fields if f.name != "batch"])
        values = {f.name: None for f in schema.fields}
        values[self.ts] = marker_ts
        values["_marker"] = True
        staged = f"{self.root}/_staging/marker-{uuid.uuid4().hex[:8]}"
        marker = spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
        marker.write.partitionBy(*self.split).parquet(staged)
        _rename(spark, staged, path)

    def stream_accepted(self, spark: SparkSession, input_schema: StructType) -> DataFrame:
        """Accepted rows (and the marker, if any) as a file stream."""
        return spark.readStream.schema(self.accepted_schema(input_schema)).parquet(self.accepted)

    def read_late(self, spark: SparkSession, input_schema: StructType) -> DataFrame | None:
        if not _batches(spark, self.rejected):
            return None
        return spark.read.schema(self.accepted_schema(input_schema)).parquet(self.rejected)


def window_closed(size_ms: int, delay_ms: int) -> Callable[[Column, Column], Column]:
    """Late when the row's tumbling window ended at or before ``seen - delay``."""
    def rule(ts: Column, seen: Column) -> Column:
        us = F.unix_micros(ts)
        end = us - F.pmod(us, F.lit(size_ms * 1000)) + F.lit(size_ms * 1000)
        return seen.isNotNull() & (end <= F.unix_micros(seen) - F.lit(delay_ms * 1000))
    return rule


def behind(delay_ms: int) -> Callable[[Column, Column], Column]:
    """Late when the row's own event time is more than ``delay_ms`` behind ``seen``."""
    def rule(ts: Column, seen: Column) -> Column:
        return seen.isNotNull() & (F.unix_micros(ts) < F.unix_micros(seen) - F.lit(delay_ms * 1000))
    return rule


def never() -> Callable[[Column, Column], Column]:
    """Accept every row (the gate then only tracks event time)."""
    return lambda ts, seen: F.lit(False)
