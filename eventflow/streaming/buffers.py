"""Release rows of a stream in complete groups of ``n`` per shard.

A shard may carry a large share of all rows (there may be only a handful of
shards), so rows are not gathered per shard.  Each micro-batch is numbered per
shard with the bucketed running count, offset by the rows the shard released
before; complete groups are written out and the remainder (fewer than ``n``
rows per shard) is kept as state for the next batch.  State lives in files
named by batch number and each output is renamed into place, so a restart
re-runs an unfinished batch exactly once and the withheld rows survive it.
A redelivered row is recognised by its arrival position: it is not greater
than the last one the shard has seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventflow.operators import ordered
from eventflow.streaming.gate import _batches, _exists, _rename


class GroupRelease:
    """``foreachBatch`` function releasing complete groups of ``n`` rows per shard.

    With ``once`` the stream holds each position once, as ``read_in_order`` gives it, so no
    repeats are sought inside a batch.
    """

    def __init__(self, root: str, shard: str, order: str, n: int, schema: StructType, once: bool = False):
        self.root, self.once = root.rstrip("/"), once
        self.shard, self.order, self.n, self.schema = shard, order, n, schema

    @property
    def released(self) -> str:
        return f"{self.root}/released"

    def _state(self, spark, batch_id: int):
        earlier = [b for b in _batches(spark, f"{self.root}/counts") if b < batch_id]
        if not earlier:
            return None, None
        b = earlier[-1]
        counts = spark.read.parquet(f"{self.root}/counts/batch={b}")
        pending = spark.read.schema(self.schema).parquet(f"{self.root}/pending/batch={b}")
        return counts, pending

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _exists(spark, f"{self.root}/counts/batch={batch_id}"):
            return
        counts, pending = self._state(spark, batch_id)
        fresh = batch.select(*self.schema.fieldNames())
        if not self.once:
            fresh = fresh.dropDuplicates([self.order])
        rows = fresh = fresh.persist()
        fresh.count()  # else the two branches of the numbering read the source at the same time, before it is kept
        if counts is not None:
            seen = counts.select(self.shard, "last_seen")
            rows = (rows.join(seen, self.shard, "left")
                        .where(F.col("last_seen").isNull() | (F.col(self.order) > F.col("last_seen")))
                        .drop("last_seen"))
            rows = pending.unionByName(rows)
            before = counts.select(self.shard, "released")
        else:
            before = None
        numbered = ordered.running_count(rows, [self.shard], [self.order],
                                         ordered.seq_bucket(self.order), "_no", total="_in_batch")
        if before is not None:
            numbered = numbered.join(before, self.shard, "left")
        else:
            numbered = numbered.withColumn("released", F.lit(0).cast("long"))
        done = F.coalesce(F.col("released"), F.lit(0))
        numbered = (numbered.withColumn("_row", done + F.col("_no"))
                            .withColumn("_full", F.floor((done + F.col("_in_batch")) / self.n) * self.n))
        staged = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        out = numbered.where(F.col("_row") <= F.col("_full")).select(
            *self.schema.fieldNames(), F.floor((F.col("_row") - 1) / self.n).cast("long").alias("group_no"))
        out.write.parquet(f"{staged}/released")
        new_counts = numbered.groupBy(self.shard).agg(
            F.max("_full").cast("long").alias("released"), F.max(self.order).alias("last_seen"),
            F.min(F.when(F.col("_row") > F.col("_full"), F.col(self.order))).alias("held_from"))
        if counts is not None:
            new_counts = (counts.join(new_counts.select(self.shard), self.shard, "left_anti")
                                .unionByName(new_counts, allowMissingColumns=True))
        new_counts.write.parquet(f"{staged}/counts")
        # The counts have found where each shard's remainder begins, so whole rows aren't numbered again for it.
        held_from = spark.read.parquet(f"{staged}/counts").select(self.shard, "held_from")
        keep = rows.join(held_from, self.shard).where(F.col(self.order) >= F.col("held_from"))
        keep.select(*self.schema.fieldNames()).write.parquet(f"{staged}/pending")
        fresh.unpersist()
        _rename(spark, f"{staged}/released", f"{self.released}/batch={batch_id}")
        _rename(spark, f"{staged}/pending", f"{self.root}/pending/batch={batch_id}")
        _rename(spark, f"{staged}/counts", f"{self.root}/counts/batch={batch_id}")


def released_groups(spark, release: GroupRelease, columns: Sequence[str]) -> DataFrame:
    """All rows released so far, with their group numbers."""
    if not _batches(spark, release.released):
        return spark.createDataFrame([], StructType(list(release.schema.fields)).add("group_no", LongType()))
    return spark.read.parquet(release.released).select(*columns)
