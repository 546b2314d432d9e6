"""Topic records as tables and streams.

A topic record has the columns a Kafka consumer sees:
``topic, partition, offset, timestamp, value``. Offline the records of a topic
live in Parquet with the same columns; online the same columns come from
Spark's Kafka source. Everything downstream only relies on these columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.session import table_path

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

POSITION = ["topic", "partition", "offset"]

# Whole records that one task compares, at most about.
RECORDS_PER_TASK = 100_000
# Tasks per core for long work, so that a core that is done early takes over from the others.
TASKS_PER_CORE = 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, folder: str, name: str = "ecg_records") -> DataFrame:
    """Records of a topic store table, as a batch DataFrame."""
    return spread_small_input(read_table(spark, folder, name).select(*[f.name for f in RECORD_SCHEMA.fields]))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields far fewer splits than the session has cores.

    Parquet splits by row group, so a small table in one row group is read
    by one task and its JSON decoding would run on one core. Such an input
    is round-robin repartitioned to the default parallelism; a large input
    (many files and row groups) already has enough splits and is returned
    unchanged, so no extra shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def even_tasks(spark: SparkSession) -> int:
    """Number of tasks over which long work is dealt out."""
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def spread_evenly(records: DataFrame) -> DataFrame:
    """Deal records out by position, whatever files they come from.

    A scan cannot split a row group. With a few large ones most cores would
    wait for those that decode them, however many splits the scan names.
    """
    return records.repartition(even_tasks(records.sparkSession), *POSITION)


def stream_records(
    spark: SparkSession,
    folder: str,
    name: str = "ecg_records",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a topic store table as a stream.

    Every Parquet file that lands under ``folder`` and matches the table's
    name is a new slice of the topic; the file source checkpoints which files
    were read, the way a Kafka reader checkpoints offsets.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the storage that Spark reads; raises if nothing is there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not storage.exists(target):
        raise FileNotFoundError(f"no topic table at {path}")
    return storage.getFileStatus(target).isDirectory()


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: str | list[str], **options) -> DataFrame:
    """Records straight from Kafka (needs the spark-sql-kafka package).

    Reads from the earliest offset by default; the streaming checkpoint then
    keeps the read positions across restarts.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic_pattern: str = ".*_room") -> DataFrame:
    """All records that Kafka holds now in the topics matching ``topic_pattern``,
    from the earliest offset (needs the spark-sql-kafka package)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per record position.

    Re-read copies of a position are identical records, and every column
    passed here is the record itself or computed from it, so copies are
    identical rows: ``distinct()`` keeps one of each. It plans a hash
    aggregate keyed by the columns (map-side partial de-duplication), where
    dropping duplicates on the position alone would carry the other columns
    in sort-based ``first()`` buffers.
    """
    return records.distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    """``distinct_positions`` of whole records, whose values take much memory.

    Records go to tasks by position before copies are dropped, so no task holds the
    values of its part of the scan to compare them, and more records mean more tasks.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, records.count() // RECORDS_PER_TASK)
    return distinct_positions(records.repartition(tasks, *POSITION))


def on_topics(records: DataFrame, topics: str | tuple[str, ...] | list[str]) -> DataFrame:
    """Records of the named topics only (exact names), pushed down to the scan."""
    if isinstance(topics, str):
        topics = [topics]
    topics = list(topics)
    cond: Column = F.col("topic") == topics[0] if len(topics) == 1 else F.col("topic").isin(topics)
    return records.where(cond)


def topic_source(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic as text: invalid UTF-8 sequences become U+FFFD."""
    return distinct_records(on_topics(records, topic)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


def raw_record_scan(records: DataFrame) -> DataFrame:
    """Every record position once, undecoded, nulls kept."""
    return distinct_records(records)
