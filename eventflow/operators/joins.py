"""Joins beyond plain equi-joins: as-of lookups against versioned tables.

An as-of join attaches to every row the version of a second input in force at
the row's time: the version with the greatest ``(valid_from, tie)`` at or
before it.  When the version table is small (its row count is checked, not
assumed) it is broadcast and matched by validity range.  Otherwise both inputs
are merged into one time-ordered scan that carries the latest version forward,
which stays distributed however large either side is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators import ordered

BROADCAST_ROWS = 100_000


def as_of_join(rows: DataFrame, ts: str, versions: DataFrame, valid_from: str, tie: str,
               payload: Sequence[str], name: str, keys: Sequence[str] = (),
               max_broadcast_rows: int = BROADCAST_ROWS,
               bucket_ms: int | None = None) -> DataFrame:
    """Add ``name``: struct of ``payload`` of the version in force at ``rows[ts]``.

    Null when no version has started yet.  ``keys`` restricts versions to rows
    with equal keys.
    """
    fields = [valid_from, tie, *payload]
    if versions.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return _as_of_broadcast(rows, ts, versions, valid_from, tie, payload, name, keys)
    return _as_of_scan(rows, ts, versions, fields, name, keys, bucket_ms)


def _as_of_broadcast(rows, ts, versions, valid_from, tie, payload, name, keys):
    order = Window.partitionBy(*keys).orderBy(F.col(valid_from), F.col(tie))
    ranges = versions.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(valid_from).alias("_from"),
        F.lead(valid_from).over(order).alias("_to"),
        F.struct(*[F.col(p) for p in [valid_from, tie, *payload]]).alias(name))
    r = F.broadcast(ranges)
    cond = [rows[ts] >= r["_from"], r["_to"].isNull() | (rows[ts] < r["_to"])]
    cond += [rows[k] == r[f"_k_{k}"] for k in keys]
    joined = rows.join(r, cond, "left")
    return joined.drop("_from", "_to", *[f"_k_{k}" for k in keys])


def _as_of_scan(rows, ts, versions, fields, name, keys, bucket_ms):
    ver = F.struct(*[F.col(f) for f in fields])
    tagged_versions = versions.select(
        *keys, F.col(fields[0]).alias(ts), F.lit(0).alias("_kind"), ver.alias("_ver"))
    for c in rows.columns:
        if c not in tagged_versions.columns:
            tagged_versions = tagged_versions.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    tagged_rows = rows.withColumn("_kind", F.lit(1)) \
                      .withColumn("_ver", F.lit(None).cast(tagged_versions.schema["_ver"].dataType))
    merged = tagged_rows.unionByName(tagged_versions)
    # versions sort before rows of the same time, so a version applies from its own start
    scanned = ordered.max_before(merged, list(keys), [ts, "_kind"],
                                 ordered.time_bucket(ts, bucket_ms), F.col("_ver"), "_cur",
                                 inclusive=True)
    out = scanned.where(F.col("_kind") == 1)
    return out.withColumn(name, F.col("_cur")).drop("_kind", "_ver", "_cur")
