"""Message topics: Kafka when brokers are configured, else a folder per topic.

A record is ``(topic, partition, offset, key, value, timestamp)`` as in Kafka's
row schema.  With ``kafka.bootstrap.servers`` in ``options`` the Kafka source
and sink are used (the connector package must be on the cluster).  Without
brokers a topic is a Parquet folder partitioned by partition number, which the
file source can consume as a stream; this keeps the record handling testable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                "key STRING, value STRING")


def _is_kafka(options: dict[str, str] | None) -> bool:
    return bool(options and options.get("kafka.bootstrap.servers"))


def topic_folder(root: str, topic: str) -> str:
    return os.path.join(root, topic)


def publish(df: DataFrame, topic: str, root: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write records (columns ``value`` and optional ``key``, ``partition``).

    Delivery is at least once: a retried task may write a record again, and
    readers that need each record once drop identical repeats.
    """
    cols = df.columns
    key = F.col("key").cast("string") if "key" in cols else F.lit(None).cast("string")
    part = F.col("partition").cast("int") if "partition" in cols else F.lit(None).cast("int")
    if _is_kafka(options):
        out = df.select(key.alias("key"), F.col("value").cast("string").alias("value"),
                        *([part.alias("partition")] if "partition" in cols else []))
        out.write.format("kafka").options(**options).option("topic", topic).save()
        return
    if root is None:
        raise ValueError("a topic folder root is needed without Kafka brokers")
    out = df.select(F.lit(topic).alias("topic"), F.coalesce(part, F.lit(0)).alias("partition"),
                    key.alias("key"), F.col("value").cast("string").alias("value"),
                    F.current_timestamp().alias("timestamp"))
    out.write.mode("append").partitionBy("partition").parquet(topic_folder(root, topic))


def read_topic(spark: SparkSession, topic: str, root: str | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of all records of a topic."""
    if _is_kafka(options):
        return (spark.read.format("kafka").options(**options).option("subscribe", topic)
                .option("startingOffsets", "earliest").load()
                .select("topic", "partition", "offset", "timestamp",
                        F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value")))
    return spark.read.parquet(topic_folder(root, topic))


def subscribe(spark: SparkSession, topic: str, options: dict[str, str],
              starting: str = "earliest") -> DataFrame:
    """Streaming read of a Kafka topic (or a ``subscribePattern`` in ``options``)."""
    reader = spark.readStream.format("kafka").options(**options)
    if "subscribePattern" not in options:
        reader = reader.option("subscribe", topic)
    return (reader.option("startingOffsets", starting).load()
            .select("topic", "partition", "offset", "timestamp",
                    F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))
