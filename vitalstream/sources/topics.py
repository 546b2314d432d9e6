"""Topic sinks: append value-only records to a topic.

Two back ends share one call shape:

* a **topic store** folder, where each topic is a Parquet table with the
  record columns (``topic, partition, offset, timestamp, key, value``) and one
  sub-folder per written batch. Re-writing a batch id replaces that batch, so
  a replayed batch never appends a record twice;
* **Kafka**, through Spark's Kafka sink, when ``bootstrap_servers`` is given
  (needs the spark-sql-kafka package; not available offline).

The store is what jobs use offline and in tests; it reads back with the same
columns a Kafka consumer sees.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Partitions of a topic in the store, as a topic would be created with.
DEFAULT_PARTITIONS = 5
STORE_SCHEMA = "partition int, offset long, timestamp timestamp, key binary, value binary, topic string, batch string"


def stable_batch_id(*parts: object) -> str:
    """A batch id that is the same whenever the same input is written."""
    return hashlib.sha1("\x1f".join(str(p) for p in parts).encode()).hexdigest()[:16]


def _record_columns(df: DataFrame, topic: Column, partitions: int) -> DataFrame:
    value = F.col("value").cast("binary")
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(
        topic.alias("topic"),
        F.pmod(F.xxhash64(value), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        key.alias("key"),
        value.alias("value"),
    )


def write_topic_batch(
    df: DataFrame,
    store: str,
    topic: str | Column,
    batch_id: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Write ``df``'s ``value`` (and optional ``key``) as one batch of records.

    ``topic`` is a topic name or a column naming each row's topic. The batch
    replaces any earlier write of the same ``batch_id`` to the same topics.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    records = _record_columns(df, topic_col, partitions).withColumn("batch", F.lit(batch_id))
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch")
        .parquet(store)
    )


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None, **options) -> None:
    """Append ``value`` (and optional ``key``/``topic``) records to Kafka."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def read_topic(spark: SparkSession, store: str, topic: str | None = None) -> DataFrame:
    """Records of the store (of one topic when named), with record columns."""
    df = spark.read.schema(STORE_SCHEMA).parquet(store)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.select("topic", "partition", "offset", "timestamp", "key", "value")


def topic_text(records: DataFrame) -> DataFrame:
    """Records as (topic, value text)."""
    return records.select("topic", F.col("value").cast("string").alias("value"))
