"""Keyed tables kept as Parquet files, merged by key.

A table is cut into parts by a hash of its key.  A merge writes only the changed rows, below
``v=<merge>/part=<part>/whole=0``, and touches no other file.  Readers take the newest row of
each key.  Once a part has gathered ``COMPACT_AFTER`` such changes, the next merge that
touches it writes its whole content anew (``whole=1``), and older files of that part are no
longer read.  A merge counts once its ``_SUCCESS`` marker exists, so readers see it completely
or not at all; merging the same rows twice leaves the content unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a new table; choose more for content of many gigabytes.
PARTS = 16
#: Changes of a part after which it is written as a whole.
COMPACT_AFTER = 8

_OWN = ("_merge", "_deleted")


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []


def _merges(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete merges, newest first."""
    found = [int(name[2:]) for name in _children(spark, table) if name.startswith("v=")]
    return [n for n in sorted(found, reverse=True) if "_SUCCESS" in _children(spark, f"{table}/v={n}")]


def live_folders(spark: SparkSession, table: str) -> dict[int, list[str]]:
    """Folders that hold each part's content: its changes since it was last written as a whole."""
    folders, closed = defaultdict(list), set()
    for n in _merges(spark, table):
        for part in _children(spark, f"{table}/v={n}"):
            if part.startswith("part=") and part not in closed:
                for whole in _children(spark, f"{table}/v={n}/{part}"):
                    folders[int(part[5:])].append(f"{table}/v={n}/{part}/{whole}")
                    if whole == "whole=1":
                        closed.add(part)
    return dict(folders)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last merged row of every key, deletions included."""
    values = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_merge").alias("_row"))
            .select(*keys, "_row.*").select(*rows.columns))


def _content(spark: SparkSession, folders: dict[int, list[str]], schema, keys: Sequence[str]) -> DataFrame:
    paths = [path for part in folders.values() for path in part]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    if any(len(part) > 1 for part in folders.values()):
        rows = _newest(rows, keys)
    return rows.where("not _deleted")


def _description(spark: SparkSession, table: str):
    """Schema, keys and number of parts of a table, None if it does not exist."""
    if "_SUCCESS" not in _children(spark, f"{table}/schema"):
        return None
    schema = spark.read.parquet(f"{table}/schema").schema
    return schema, [f.name for f in schema if f.metadata.get("key")], schema["_merge"].metadata["parts"]


def read_keyed(spark: SparkSession, table: str) -> DataFrame | None:
    """Current content of a table, or None if nothing was ever merged into it."""
    table = table.rstrip("/")
    known = _description(spark, table)
    if known is None:
        return None
    schema, keys, _ = known
    return _content(spark, live_folders(spark, table), schema, keys).drop(*_OWN)


def merge_keyed(spark: SparkSession, updates: DataFrame, table: str, keys: Sequence[str],
                delete: str | None = None, parts: int = PARTS) -> str:
    """Merge ``updates`` into ``table`` by ``keys``; returns the folder of the merge.

    Rows where the boolean column ``delete`` is true remove their key; other rows insert or
    replace.  ``updates`` must hold one row per key.  ``parts`` counts for a new table only.
    """
    table, keys = table.rstrip("/"), list(keys)
    n = max(_merges(spark, table), default=0) + 1
    deleted = F.coalesce(F.col(delete), F.lit(False)) if delete else F.lit(False)
    known = _description(spark, table)
    if known:
        parts = known[2]
    columns = [c for c in updates.columns if c != delete]
    rows = updates.select(
        *[F.col(c).alias(c, metadata={"key": True}) if c in keys else F.col(c) for c in columns],
        F.lit(n).alias("_merge", metadata={"parts": parts}), deleted.alias("_deleted"))
    if not known:
        rows.limit(0).write.mode("overwrite").parquet(f"{table}/schema")
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("part")

    full = {k: v for k, v in live_folders(spark, table).items() if len(v) > COMPACT_AFTER} if known else {}
    if full:
        rows = rows.select("*", part).persist()
        touched = {row["part"] for row in rows.where(F.col("part").isin(*full)).select("part").distinct().collect()}
        full = {k: v for k, v in full.items() if k in touched}
        old = _content(spark, full, known[0], keys)
        anew = F.col("part").isin(*full)
        whole = _newest(old.unionByName(rows.where(anew).drop("part")), keys).where("not _deleted")
        out = rows.where(~anew).withColumn("whole", F.lit(0)).unionByName(whole.select("*", part, F.lit(1).alias("whole")))
    else:
        out = rows.select("*", part, F.lit(0 if known else 1).alias("whole"))
    path = f"{table}/v={n}"
    out.hint("rebalance", "part").write.mode("overwrite").partitionBy("part", "whole").parquet(path)
    if full:
        rows.unpersist()
    return path


def append_rows(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table folder."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table)
