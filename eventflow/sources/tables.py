"""Readers for the raw event tables, each with its declared schema.

Every table is a Parquet dataset named ``<table>.parquet`` below a base folder.
The readers pass the schema explicitly, so nothing is inferred from the data and
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "click_log": "seq BIGINT, user_name STRING, url STRING, ts TIMESTAMP, "
                 "ingest_ts TIMESTAMP, channel STRING",
    "login_log": "seq BIGINT, user_id STRING, ip_address STRING, event_type STRING, ts_ms BIGINT",
    "order_log": "seq BIGINT, user_id STRING, order_id STRING, event_type STRING, ts_ms BIGINT",
    "app_payments": "seq BIGINT, order_id STRING, channel STRING, ts_ms BIGINT",
    "provider_payments": "seq BIGINT, order_id STRING, channel STRING, status STRING, ts_ms BIGINT",
    "user_actions": "seq BIGINT, user_id STRING, action STRING, ts TIMESTAMP",
    "action_rules": "rule_id BIGINT, action1 STRING, action2 STRING, effective_ts TIMESTAMP",
    "row_changes": "seq BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                   "kafka_ts TIMESTAMP, value STRING",
    "text_lines": "line_id BIGINT, file_name STRING, value STRING",
    "timed_words": "line_id BIGINT, ingest_ts TIMESTAMP, value STRING",
    "socket_lines": "line_id BIGINT, port INT, ingest_ts TIMESTAMP, value STRING",
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(base_dir, table))


def read_table_stream(spark: SparkSession, base_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table.

    The file source watches ``base_dir`` and admits only files named after the
    table, so new files of the table that land in the folder (or below a
    ``<table>.parquet`` folder) are picked up as they arrive.
    """
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def once_per(df: DataFrame, key: str = "seq") -> DataFrame:
    """Keep one row per ``key``.

    Redelivered rows repeat their key with identical content, so any survivor
    is right.  The hash shuffle on a unique-ish key is evenly spread and does not
    suffer from hot users or URLs.
    """
    return df.dropDuplicates([key])


def port_lines(socket_lines: DataFrame, port: int) -> DataFrame:
    """Lines that arrived on one socket port."""
    return socket_lines.where(F.col("port") == F.lit(port)).drop("port")
