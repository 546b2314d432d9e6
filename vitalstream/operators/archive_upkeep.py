"""Upkeep of the archive: missing files, damaged files and many small files."""

from __future__ import annotations

import hashlib
import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.config import ARCHIVE_WINDOW_MS, PATIENT_BUCKET
from vitalstream.functions.time import label_time, utc_label, utc_wall_time, window_start_millis
from vitalstream.operators.archive import ARCHIVE_COLUMNS, object_name, verify_archive_checksums
from vitalstream.session import ship_python_code
from vitalstream.sources.objects import filesystem, object_path, put, sidecar_text

# <patient>/<patient>_<label>.parquet
PATIENT_OBJECT = r"^([^/]+)/\1_([0-9_-]{19})\.parquet\z"


def unarchived_readings(
    readings: DataFrame, objects: DataFrame, bucket: str = PATIENT_BUCKET, length_ms: int = ARCHIVE_WINDOW_MS
) -> DataFrame:
    """Timed readings of the patient-minutes whose file ``bucket`` lacks."""
    listed = objects.where(F.col("bucket") == bucket).select("object_name").distinct()
    minute_end = F.timestamp_millis(window_start_millis("event_time", length_ms) + F.lit(length_ms))
    named = readings.withColumn("object_name", object_name("patient", F.col("patient_id"), utc_label(minute_end)))
    return named.join(listed, "object_name", "left_anti").drop("object_name")


COPIED = "object_name string, size long, md5 string, patient_id string, timestamp string, data_type string"


def copy_with_sidecars(objects: DataFrame, dest_root: str) -> DataFrame:
    """Write each object (object_name, content, patient_id, timestamp) and a new
    sidecar under ``dest_root``, both with their tags; one row per object written."""

    def run(batches):
        fs, base = filesystem(dest_root)
        for batch in batches:
            out = []
            for name, content, patient, label in batch.itertuples(index=False):
                content = bytes(content)
                side = sidecar_text(hashlib.md5(content).hexdigest(), posixpath.basename(name)).encode()
                for path, data, kind in [(name, content, "ecg_signal"), (f"{name}.md5", side, "ecg_checksum")]:
                    put(fs, object_path(base, path), data, {"patient_id": patient, "timestamp": label, "data_type": kind})
                    out.append((path, len(data), hashlib.md5(data).hexdigest(), patient, label, kind))
            yield pd.DataFrame(out, columns=["object_name", "size", "md5", "patient_id", "timestamp", "data_type"])

    ship_python_code()
    return objects.select("object_name", "content", "patient_id", "timestamp").mapInPandas(run, COPIED)


def repair_archive(spark: SparkSession, objects: DataFrame, work_dir: str, bucket: str = PATIENT_BUCKET) -> DataFrame:
    """Copy the sound data objects of ``bucket`` to ``work_dir/objects`` with new sidecars.

    Objects that contradict their sidecar or are not named after a patient and
    minute go to the table ``work_dir/quarantine``. The names of damaged
    objects are written first, so that Spark knows their size when it joins
    them to the contents.
    """
    verify_archive_checksums(objects, bucket).where("status = 'mismatch'").select("object_name").write.parquet(f"{work_dir}/damaged")
    damaged = spark.read.parquet(f"{work_dir}/damaged").withColumn("damaged", F.lit(True))
    name = F.col("object_name")
    data = objects.where((F.col("bucket") == bucket) & name.endswith(".parquet")).select(
        "object_name",
        "content",
        F.regexp_extract(name, PATIENT_OBJECT, 1).alias("patient_id"),
        F.regexp_extract(name, PATIENT_OBJECT, 2).alias("timestamp"),
    )
    misnamed = F.col("patient_id").isin("", ".", "..") | label_time(F.col("timestamp")).isNull()
    reason = F.when(F.col("damaged"), "mismatch").when(misnamed, "misnamed")
    judged = data.join(damaged, "object_name", "left").withColumn("reason", reason)
    judged.where("reason is not null").select("object_name", "content", "reason").write.parquet(f"{work_dir}/quarantine")
    copied = copy_with_sidecars(judged.where("reason is null"), f"{work_dir}/objects/{bucket}")
    copied.write.parquet(f"{work_dir}/copied")
    return spark.read.parquet(f"{work_dir}/copied").distinct()  # an object may be listed twice


def compact_by_day(spark: SparkSession, archived: DataFrame, location: str) -> DataFrame:
    """Write one Parquet file per patient and UTC day of the rows' own timestamps.

    Returns per file written its rows and the number of archive objects that
    they came from. Rows without a readable timestamp share a file with a
    null day.
    """
    rows = archived.select(*ARCHIVE_COLUMNS, "object_name")
    days = F.floor(F.unix_seconds(utc_wall_time(F.col("timestamp"))) / 86_400)
    keyed = rows.select("*", F.col("patient_id").alias("patient"), F.date_from_unix_date(days.cast("int")).alias("day"))
    keyed.repartition("patient", "day").write.partitionBy("patient", "day").parquet(location)
    schema = T.StructType([*rows.schema.fields, T.StructField("day", T.DateType())])
    per_object = spark.read.schema(schema).parquet(location).groupBy("patient_id", "day", "object_name").count()
    return per_object.groupBy("patient_id", "day").agg(
        F.sum("count").alias("rows"), F.count("object_name").alias("source_files")
    )
