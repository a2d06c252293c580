"""Intermediate tables of one run in the shared folder.

Every operator here that needs a result twice, or a fresh lineage, writes it as
Parquet below ``spark.checkpoint.dir`` and reads it back, so a lost executor
costs only the tasks that were running on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import job_dir


class Scratch:
    """Tables of one run; only tables written by this object can be dropped."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = job_dir(spark, name)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back from the shared folder."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that ``save`` wrote and nothing reads any more."""
        if name in self._written:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
