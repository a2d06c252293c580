"""Shards of near equal size from sampled splitters.

Records are ordered by a key of their content.  A sample drawn in proportion to
size gives quantile boundaries, which cut the key space into many small ranges;
what a range really holds is then measured, ranges above the intended size are
subdivided by a second key, and consecutive ranges fill the shards.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch

#: Ranges per shard; a shard's size is off by about one range at most.
RANGES = 128
#: Sample rows wanted for each range.
SAMPLE = 16


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into one of ``shards`` shards.

    Size is the text's UTF-8 bytes plus 1, and shards get nearly equal sizes
    unless a single row is larger than a range.  Equal texts have equal keys and
    stay neighbours: a group of copies is cut only where a shard is full.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the
    shard, gapless from 0).

    A null text has size 1 and the checksum of an empty one.  Null ids and repeated
    rows are placed like any other row.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keys = scratch.save(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id", text).alias("second")), "keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    wanted = max(1, total // (shards * RANGES))

    cell = Window.partitionBy("range", "part").orderBy("key", "second", "doc_id")
    placed = _with_ranges(keys, wanted, shards * RANGES)
    ranges = placed.groupBy("range").agg(F.ceil(F.sum("size") / (2 * wanted)).alias("parts"))
    placed = scratch.save(placed.join(ranges, "range").withColumn(
        "part", F.pmod("second", F.col("parts"))), "placed")
    offsets = _cell_offsets(placed, shards, total)
    return (placed.withColumn("row", F.row_number().over(cell) - 1).join(offsets, ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row")).alias("slot")))


def _with_ranges(keys: DataFrame, wanted: int, ranges: int) -> DataFrame:
    """Add ``range``: where the key lies between the splitters of a sample.

    A row is drawn with a chance in proportion to its size, by its own hash, so
    every run draws the same sample.  Only the splitters come to the driver.
    """
    lot = F.pmod(F.xxhash64("second", F.lit("lot")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    quantiles = [k / ranges for k in range(1, ranges)]
    splitters = keys.where(lot < F.col("size") * SAMPLE / wanted).agg(
        F.percentile_approx(F.col("key").cast("double"), quantiles, 10 * ranges)).first()[0]
    infinity = float("inf")
    bounds = [-infinity, *sorted(set(splitters or [0.0])), infinity]
    return Bucketizer(splits=bounds, inputCol="at", outputCol="range").transform(
        keys.withColumn("at", F.col("key").cast("double"))).drop("at")


def _cell_offsets(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Shard and first slot of every part of a range: a few parts per range, whatever the input."""
    ahead = Window.partitionBy().orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("cell_size").over(ahead), F.lit(0)) + F.col("cell_size") / 2
    return (placed.groupBy("range", "part").agg(F.sum("size").alias("cell_size"), F.count("*").alias("cell_rows"))
            .withColumn("shard", F.least(F.floor(middle * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
            .select("range", "part", "shard",
                    F.coalesce(F.sum("cell_rows").over(in_shard), F.lit(0)).alias("first")))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the rows of ``docs`` below ``path``, one folder ``shard=N`` per shard.

    Rows are found again by ``doc_id``, which must be unique here.  Columns of ``docs``
    named ``shard`` or ``slot`` give way to the new ones.
    """
    placed = assign_shards(docs, shards).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    docs = docs.drop("shard", "slot")
    (docs.join(placed, docs["doc_id"].eqNullSafe(placed["placed_id"])).drop("placed_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def eight_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of near equal bytes."""
    return assign_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
