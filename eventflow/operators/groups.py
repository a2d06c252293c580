"""Groups of rows' members that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import job_dir


def linked_groups(links: DataFrame, member: str, via: str) -> DataFrame:
    """Group members that share a ``via`` value, directly or over any chain of other members.

    Returns ``(member, group_id, members)`` for members of groups of two or more; ``group_id``
    is the least member.  Rows with a null in either column link nothing; repeats don't matter.

    In every round each group joins the neighbour, or itself, that comes first in an order drawn
    anew for the round.  That removes a share of the groups still linked, so long chains take few
    rounds.  Each round is written to the shared folder.
    """
    spark = links.sparkSession
    root = job_dir(spark, "linked-groups")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    shared = links.select(F.col(member).alias("a"), F.col(via).alias("via")).dropna().distinct()
    first = shared.groupBy("via").agg(F.min("a").alias("b"))
    pairs = save(shared.join(first, "via").where("a <> b").select("a", "b").distinct(), "pairs-0")
    groups = save(pairs.select("a").union(pairs.select("b")).distinct().select("a", F.col("a").alias("g")), "groups-0")
    turn = 0
    while not pairs.isEmpty():
        turn += 1
        near = pairs.union(pairs.select("b", "a"))
        near = near.union(near.select("a", "a"))
        drawn = F.struct(F.xxhash64("b", F.lit(turn)), "b")
        moves = save(near.groupBy("a").agg(F.min(drawn)["b"].alias("to")), f"moves-{turn}")
        to_a, to_b = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        pairs = save(pairs.join(to_a, "a").join(to_b, "b").where("to_a <> to_b")
                     .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                     f"pairs-{turn}")
        groups = save(groups.join(moves.toDF("g", "to"), "g", "left").select("a", F.coalesce("to", "g").alias("g")),
                      f"groups-{turn}")
    sizes = groups.groupBy("g").agg(F.min("a").alias("group_id"), F.count("*").alias("members"))
    return groups.join(sizes, "g").select(F.col("a").alias(member), "group_id", "members")
