"""File outputs: labelled outputs, one output per route, and single text files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_labelled(df: DataFrame, root: str, label: str) -> None:
    """Append rows to the output ``<root>/label=<label>`` (a labelled side output)."""
    df.withColumn("label", F.lit(label)).write.mode("append").partitionBy("label").parquet(root)


def write_routes(df: DataFrame, root: str, route: str = "route") -> None:
    """Write every route to its own output folder ``<root>/<route>=<value>`` in one pass."""
    df.write.mode("append").partitionBy(route).parquet(root)


def write_single_text(df: DataFrame, path: str, columns: Sequence[str], sep: str = " ") -> None:
    """Write rows as one text file at ``path``: columns joined by ``sep``, no header.

    The rows are computed in parallel and moved to one task only for the final
    write; a null or empty value is written as an empty field.
    """
    spark = df.sparkSession
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    staging = f"{path}._staging-{uuid.uuid4().hex[:8]}"
    df.select(line.alias("value")).repartition(1).write.text(staging)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [st.getPath() for st in fs.listStatus(hpath(staging)) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise IOError(f"expected one part file in {staging}, found {len(parts)}")
    if fs.exists(hpath(path)):
        raise FileExistsError(path)
    fs.rename(parts[0], hpath(path))
    fs.delete(hpath(staging), True)
