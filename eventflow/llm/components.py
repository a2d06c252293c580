"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Each round hangs the larger
    neighbours of every node on its smallest neighbour, then does the same with
    the smaller ones, which at least halves the depth of the remaining trees.
    Minima are combined before the shuffle; the join that follows meets all links of
    a node under one key, which Spark's handling of skewed joins splits.  Nulls, self links and repeated links are ignored; no links give an
    empty table.
    """
    pairs = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    state, step = None, 0
    while True:
        pairs = scratch.save(pairs, f"{name}-{step}")
        if step:
            scratch.drop(f"{name}-{step - 1}")
        before, state = state, pairs.agg(
            F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == before or state[0] == 0:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())
        pairs, step = _hang_smaller(_hang_larger(pairs)), step + 1


def _hang_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        pairs.select("lo", "hi"))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(low, "u").where("v > u")
            .select(F.col("v").alias("hi"), F.least("u", "low").alias("lo")).distinct())


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("hi").agg(F.min("lo").alias("low"))
    joined = pairs.join(low, "hi")
    return (joined.select("hi", F.col("low").alias("lo"))
            .union(joined.where("lo <> low").select("lo", "low")).distinct())
