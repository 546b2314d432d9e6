"""Files of the lake: which times they hold, and whether they are sound."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.functions.time import utc_wall_time
from vitalstream.session import ship_python_code
from vitalstream.sources.objects import filesystem

#: Bytes of a file that are in memory at once while its digest is taken.
CHUNK = 8 << 20


def write_by_time(rows: DataFrame, location: str, per_file: int = 1_000_000) -> None:
    """Write archived rows so that each file holds a short span of time.

    Rows are dealt by their time; a busy moment is spread over several files, as
    the monitor and patient take part in the order.
    """
    order = ["timestamp", "patient_id", "monitor_id"]
    files = max(1, -(-rows.count() // per_file))
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(location)


def file_times(spark: SparkSession, location: str) -> DataFrame:
    """Per file of the lake: rows, and its smallest and largest readable time (UTC), if any."""
    time = utc_wall_time(F.col("timestamp"))
    rows = spark.read.parquet(location).select(F.col("_metadata.file_path").alias("path"), time.alias("time"))
    return rows.groupBy("path").agg(F.count("*").alias("rows"), F.min("time").alias("first"), F.max("time").alias("last"))


def rows_between(spark: SparkSession, location: str, times: DataFrame, start: str, until: str) -> DataFrame:
    """Rows with a time in [start, until) UTC; only files that ``times`` shows to hold some are opened."""
    begin, end = (utc_wall_time(F.lit(x)) for x in (start, until))
    # One path for each file of the asked span reaches the driver, as a scan needs it.
    paths = [r.path for r in times.where((F.col("first") < end) & (F.col("last") >= begin)).select("path").collect()]
    lake = spark.read.schema(spark.read.parquet(location).schema)
    time = utc_wall_time(F.col("timestamp"))
    return (lake.parquet(*paths) if paths else spark.createDataFrame([], spark.read.parquet(location).schema)).where((time >= begin) & (time < end))


def stored_checksums(spark: SparkSession, root: str, pattern: str = "*.parquet", chunk: int = CHUNK) -> DataFrame:
    """Size and MD5 of every stored file under ``root`` that matches ``pattern``.

    Tasks read the files from the store piece by piece, so that a file may be
    larger than their memory. A file that cannot be read fails the job; empty files are not listed.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    base = re.sub(r"^[a-z0-9]+:/+", "/", root.rstrip("/")) + "/"
    return checksums_at(reader.load(root).select(F.substring_index("path", base, -1).alias("place")), root, chunk)


def checksums_at(places: DataFrame, root: str, chunk: int = CHUNK) -> DataFrame:
    """Size and MD5 of the stored file at each ``place`` under ``root``; both are null if there is none.

    Tasks look the files up themselves, so that no listing of the store passes through the driver.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = filesystem(root)
        for batch in batches:
            sizes, found = [], []
            for place in batch["place"]:
                path = f"{base.rstrip('/')}/{place}"
                info = storage.get_file_info(path)
                digest = hashlib.md5()
                if info.is_file:
                    with storage.open_input_stream(path) as stream:
                        while data := stream.read(chunk):
                            digest.update(data)
                sizes.append(info.size if info.is_file else None)
                found.append(digest.hexdigest() if info.is_file else None)
            yield batch.assign(size=pd.array(sizes, dtype="Int64"), md5=found)

    ship_python_code()
    tasks = places.sparkSession.sparkContext.defaultParallelism * 4
    return places.select("place").repartition(tasks).mapInPandas(digests, "place string, size long, md5 string")
