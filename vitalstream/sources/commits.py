"""Make the files of one write visible together.

Files are written to a folder that nobody reads and then moved to their place
with one rename. Like Spark's own checkpoints this relies on a file system that
renames folders whole (HDFS, local disks, hierarchical object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    """A path in the storage that Spark reads, and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, storage = _path(spark, path)
    return storage.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    target, storage = _path(spark, path)
    storage.mkdirs(target)


def publish(spark: SparkSession, unpublished: str, path: str) -> None:
    """Move the folder ``unpublished`` to ``path``, where nothing may lie yet."""
    source, storage = _path(spark, unpublished)
    target, _ = _path(spark, path)
    storage.mkdirs(target.getParent())
    if storage.exists(target) or not storage.rename(source, target):
        raise FileExistsError(f"{path} cannot be published: it exists or its storage refused the move")


def write_once(rows: DataFrame, work_dir: str, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``rows`` to ``path`` unless an earlier attempt has; readers see all files or none.

    Returns what the folder holds. Unfinished attempts stay under ``work_dir/unpublished``.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        unpublished = f"{work_dir}/unpublished/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(unpublished)
        publish(spark, unpublished, path)
    return spark.read.schema(rows.schema).parquet(path)
