"""Event patterns per key: strict runs, followed-by with a time limit, and
one-to-one reconciliation of two sides.

Each pattern is replayed over the key's events in a given order with the
bucketed scans of ``ordered``, so a key with a huge number of events does not
land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators import ordered


def strict_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                step: Column, n: int, values: Sequence[str], name: str = "match") -> DataFrame:
    """Rows that complete ``n`` adjacent events all satisfying ``step``.

    Matches overlap: a run of ``k`` such events yields ``k - n + 1`` matches.
    The result keeps the last event's columns and adds ``name``: an array of
    the ``n`` events' ``values`` structs, oldest first.
    """
    with_step = df.withColumn("_step", F.coalesce(step, F.lit(False)))
    prev = ordered.previous_rows(with_step, keys, order, bucket, [*values, "_step"], n - 1, "_prev")
    complete = (F.col("_step") & (F.size("_prev") == n - 1)
                & F.forall("_prev", lambda e: e["_step"]))
    cur = F.struct(*[F.col(v) for v in values])
    items = F.concat(F.transform("_prev", lambda e: F.struct(*[e[v].alias(v) for v in values])),
                     F.array(cur))
    return prev.where(complete).select(*[c for c in prev.columns if c not in ("_prev", "_step")], items.alias(name))


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                is_start: Column, is_end: Column, ts: str, within: int,
                values: Sequence[str]) -> DataFrame:
    """Each start event with the first later end event of its key.

    Events that are neither are ignored.  Adds ``next_end`` (struct of
    ``values``, null if none follows) and ``matched``: the end exists and comes
    strictly less than ``within`` (in ``ts`` units) after the start.  One end can
    complete several open starts.
    """
    events = df.where(is_start | is_end).withColumn("_start", is_start)
    nxt = ordered.next_match(events, keys, order, bucket, is_end, values, "next_end")
    starts = nxt.where(F.col("_start")).drop("_start")
    gap = F.col("next_end")[ts] - F.col(ts)
    return starts.withColumn("matched", F.coalesce(gap < F.lit(within), F.lit(False)))


def pair_records(both: DataFrame, key: str, ts: str, seq: str, carry: list[str] = (),
                 bucket_width: int | None = None) -> DataFrame:
    """Pair alternating records per key; one row per pair or unpaired record.

    ``both`` has ``key``, ``ts``, ``seq`` and ``_side`` (0 left, 1 right).
    Records are replayed in ``(ts, side, seq)`` order and cut into maximal runs
    of alternating sides, paired 1-2, 3-4, ... within a run.  Output columns:
    ``key``, ``_n`` (1 or 2), ``left_seq``, ``right_seq``, ``left_ts_ms``,
    ``right_ts_ms``, ``_followed`` (a later record of the key exists) and the
    maximum of every ``carry`` column over the group.
    """
    order = [ts, "_side", seq]
    bucket = ordered.millis_bucket(ts, bucket_width)
    prev = ordered.previous_rows(both, [key], order, bucket, ["_side"], 1, "_p")
    flagged = prev.withColumn(
        "_new", F.when(F.size("_p") == 0, 1)
                 .when(F.get(F.col("_p"), 0)["_side"] == F.col("_side"), 1).otherwise(0)).drop("_p")
    idx = ordered.running_count(flagged, [key], order, bucket, "_idx", total="_total")
    starts = ordered.max_before(idx, [key], order, bucket,
                                F.when(F.col("_new") == 1, F.col("_idx")), "_run_start", inclusive=True)
    paired = starts.withColumn("_pair", F.floor((F.col("_idx") - F.col("_run_start")) / 2))
    is_l, is_r = F.col("_side") == 0, F.col("_side") == 1
    return paired.groupBy(key, "_run_start", "_pair").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(is_l, F.col(seq))).alias("left_seq"),
        F.max(F.when(is_r, F.col(seq))).alias("right_seq"),
        F.max(F.when(is_l, F.col(ts))).alias("left_ts_ms"),
        F.max(F.when(is_r, F.col(ts))).alias("right_ts_ms"),
        F.max(F.col("_idx") < F.col("_total")).alias("_followed"),
        *[F.max(c).alias(c) for c in carry])


def reconcile(left: DataFrame, right: DataFrame, key: str, ts: str, seq: str,
              tolerance: int, bucket_width: int | None = None) -> DataFrame:
    """Pair records of two sides one to one per key.

    Records of a key are replayed in ``(ts, left before right, seq)`` order.  A
    waiting record pairs with the next record of the other side; a record of
    the same side replaces it.  Equivalently, the sequence is cut into maximal
    runs of alternating sides and paired 1-2, 3-4, ... within each run.  A
    run's unpaired last record is ``superseded`` when any record of the key
    follows it, else ``left_only`` or ``right_only``.  A pair is ``late`` when
    its times differ by more than ``tolerance``.
    """
    both = (left.select(key, ts, seq, F.lit(0).alias("_side"))
                .unionByName(right.select(key, ts, seq, F.lit(1).alias("_side"))))
    groups = pair_records(both, key, ts, seq, bucket_width=bucket_width)
    return groups.select(key, status_of(), "left_seq", "right_seq", "left_ts_ms", "right_ts_ms",
                         late_of(tolerance))


def status_of():
    return (F.when(F.col("_n") == 2, "matched")
             .when(F.col("_followed"), "superseded")
             .when(F.col("left_seq").isNotNull(), "left_only")
             .otherwise("right_only")).alias("status")


def late_of(tolerance: int):
    return ((F.col("_n") == 2)
            & (F.abs(F.col("right_ts_ms") - F.col("left_ts_ms")) > tolerance)).alias("late")
