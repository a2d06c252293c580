"""Mix sources to target weights by weighted fair queueing.

Every source serves its documents in shuffled order.  A document's virtual finish
time is the source's running word count up to it, divided by the source's
target, so all sources reach their targets together at time 1: sorting by that
time interleaves them in the asked proportion, and cutting there spends exactly
the total budget.  A source with a target above its size starts over, up to
``MAX_REPEATS`` passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch
from eventflow.llm.words import WORD

#: Most passes over one source.
MAX_REPEATS = 3
#: Slices of each source's shuffled order; running sums go slice by slice, so a
#: source with most of the rows is spread over as many tasks.
SLICES = 1024


def service_plan(docs: DataFrame, weight: str, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``weight`` is a SQL expression, evaluated per source over ``source`` and ``place`` (from 0 in code
    point order, null last).  The mix is as large as the corpus in words; targets
    stop at ``max_repeats`` times a source's size and the excess goes to the other
    sources by weight.  Returns per row of ``docs``: ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``finish`` (virtual time of the
    first copy) and ``copies``.

    Null and wordless texts have size 0 and are never taken, null sources form one
    source, repeated rows count as often as they occur.  The order depends on
    ``doc_id`` alone, so reruns agree.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    order = F.xxhash64("doc_id")
    sizes = scratch.save(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("at"), F.pmod(order, F.lit(SLICES)).alias("slice")), "sizes")
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("s"), F.col("slice").alias("k"),
        F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("before"))
    targets = _targets(sizes, weight, max_repeats)

    within = Window.partitionBy("source", "slice").orderBy("at", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = (sizes.withColumn("served", F.sum("size").over(within))
              .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
              .drop("s", "k")
              .join(targets, F.col("source").eqNullSafe(F.col("s"))))
    end = F.col("before") + F.col("served")
    # A pass takes the document if at least half of it fits below the target.
    passes = F.floor((F.col("target") - end + F.col("size") / 2) / F.col("source_size")) + 1
    return served.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, end / F.col("target")).alias("finish"),
        F.when(F.col("size") > 0, F.greatest(F.least(passes, F.lit(max_repeats)), F.lit(0)))
        .otherwise(0).cast("long").alias("copies"))


def _targets(sizes: DataFrame, weight: str, max_repeats: int) -> DataFrame:
    """``(s, source_size, target)``: the total shared by weight under the cap.

    Sources fill up in the order of cap over weight.  The common level per unit of
    weight rises as long as the next source is full below it and falls afterwards,
    so its maximum is the level of all sources that are not full.
    """
    by_name = Window.orderBy(F.col("s").asc_nulls_last())
    sources = (sizes.groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumns({"source": F.col("s"), "cap": F.lit(max_repeats) * F.col("source_size")})
               .withColumn("weight", F.expr(weight).cast("double")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still_open = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    return (sources.withColumn("level", (total - filled) / still_open)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("s", "source_size", F.least(
                F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mixed(docs: DataFrame, weight: str, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: rows of ``docs`` in the order of their virtual finish times.

    A document taken more than once comes once per pass.  Rows that repeat a
    ``doc_id`` are served together.  Columns stay as they are.
    """
    plan = (service_plan(docs, weight, max_repeats).where("copies > 0")
            .groupBy(F.col("doc_id").alias("taken_id"))
            .agg(F.min("finish").alias("taken_at"), F.max("copies").alias("taken_copies"),
                 F.first(F.col("source_size") / F.col("target")).alias("taken_pass")))
    # Rows travel as one struct, so columns of any name come back as they were.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    return (rows.join(plan, F.col("id").eqNullSafe(F.col("taken_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("taken_copies") - 1)))
            .withColumn("taken_at", F.col("taken_at") + F.col("copy") * F.col("taken_pass"))
            .repartitionByRange("taken_at", "id").sortWithinPartitions("taken_at", "id")
            .select("row.*"))


#: Weights 1, 2 and 3 in turn, over the sources in code point order.
WEIGHTS_IN_TURN = "place % 3 + 1"


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix takes of each document, sources weighted 1, 2, 3 in turn."""
    plan = service_plan(spark.read.parquet(f"{base_dir}/documents.parquet"), WEIGHTS_IN_TURN)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))
