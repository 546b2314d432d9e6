"""Archive readings as one Parquet file per key and minute, with checksums.

Layouts:

* **patient**: ``<patient>/<patient>_<label>.parquet`` in bucket
  ``ecg-parquet``, each with an MD5 sidecar and three tags (patient_id,
  timestamp = label, data_type);
* **monitor**: ``<monitor>_<label>.parquet`` flat in ``raw-ecg-parquet``,
  without sidecar or tags.

``label`` is the minute's end in UTC as ``yyyy-MM-dd_HH-mm-ss``.

Readings are clustered by (key, minute) with one shuffle: the same shuffle
drops re-read copies and puts each minute's rows in one task, sorted. Each
task then writes its minutes' Snappy Parquet objects straight to their
object names (pyarrow inside the task; Spark does the partitioning), so no
output-committer renames or second copy pass are paid per small file. The
hot patient is spread over its minutes; a group never exceeds one key's
minute.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.config import ARCHIVE_WINDOW_MS, MONITOR_BUCKET, PATIENT_BUCKET
from vitalstream.functions.time import label_time, utc_label, utc_wall_time
from vitalstream.sources.objects import object_place, sidecar_column
from vitalstream.sources.records import POSITION, even_tasks

ARCHIVE_COLUMNS = ["monitor_id", "patient_id", "room", "timestamp", "ecg_signal", "lead", "sampling_rate"]

LAYOUTS = {
    "patient": {"key": "patient_id", "bucket": PATIENT_BUCKET, "sidecar": True},
    "monitor": {"key": "monitor_id", "bucket": MONITOR_BUCKET, "sidecar": False},
}


def archive_columns(readings: DataFrame) -> DataFrame:
    """The seven archive columns: created becomes ``timestamp`` (text kept),
    the sampling rate widens to bigint."""
    return readings.select(
        "monitor_id",
        "patient_id",
        "room",
        F.col("created").alias("timestamp"),
        "ecg_signal",
        "lead",
        F.col("sampling_rate").cast("bigint").alias("sampling_rate"),
    )


def object_name(layout: str, key: Column, label: Column) -> Column:
    if layout == "patient":
        return F.concat(key, F.lit("/"), key, F.lit("_"), label, F.lit(".parquet"))
    return F.concat(key, F.lit("_"), label, F.lit(".parquet"))


def archive_rows(readings: DataFrame, layout: str = "patient", length_ms: int = ARCHIVE_WINDOW_MS) -> DataFrame:
    """Distinct timed readings with ``archive_key``, ``label`` and
    ``window_end``, clustered by (archive_key, label) and sorted within each
    partition by key, minute and arrival order."""
    key = LAYOUTS[layout]["key"]
    ms = F.unix_millis("event_time")
    end_ms = ms - F.pmod(ms, F.lit(length_ms)) + F.lit(length_ms)
    rows = (
        readings.where(F.col(key).isNotNull())
        .withColumn("window_end", F.timestamp_millis(end_ms))
        .withColumn("archive_key", F.col(key))
        .withColumn("label", utc_label(F.col("window_end")))
    )
    rows = rows.select(
        "monitor_id",
        "patient_id",
        "room",
        "created",
        "ecg_signal",
        "lead",
        F.col("sampling_rate").cast("bigint").alias("sampling_rate"),
        "archive_key",
        "label",
        "event_time",
        *POSITION,
    )
    # Copies of a position are identical rows; the clustering shuffle by
    # (archive_key, label) also serves the de-duplication.
    # The number of tasks is given: Spark would merge them by size to about one
    # per core, and the last few would run alone.
    rows = rows.repartition(even_tasks(rows.sparkSession), "archive_key", "label").distinct()
    return rows.sortWithinPartitions("archive_key", "label", "event_time", "partition", "offset")


PUBLISHED_SCHEMA = "object_name string, archive_key string, label string, rows long, size long, md5 string, sidecar string"


def write_archive_objects(rows: DataFrame, objects_dir: str, layout: str = "patient") -> DataFrame:
    """Write one Snappy Parquet object per (archive_key, label) group.

    ``rows`` come from ``archive_rows``: clustered and sorted, so each task
    walks its groups in order and writes every group's file straight to its
    object name under ``objects_dir`` (plus the ``.md5`` sidecar in the
    patient layout). Object names are deterministic, so a retried task
    rewrites the same objects. Returns one row per object written.
    """
    import hashlib
    import posixpath

    import pyarrow as pa
    import pyarrow.parquet as pq

    from vitalstream.operators.sorted_groups import complete_slices
    from vitalstream.session import ship_python_code
    from vitalstream.sources.objects import filesystem, object_path, put, sidecar_text

    with_sidecar = LAYOUTS[layout]["sidecar"]
    patient_layout = layout == "patient"
    published_schema = pa.schema(
        [
            ("object_name", pa.string()),
            ("archive_key", pa.string()),
            ("label", pa.string()),
            ("rows", pa.int64()),
            ("size", pa.int64()),
            ("md5", pa.string()),
            ("sidecar", pa.string()),
        ]
    )

    def listed(out):
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*out), published_schema)], schema=published_schema)

    def run(batches):
        fs, base = filesystem(objects_dir)
        out = []
        batches = (batch.rename_columns({"created": "timestamp"}) for batch in batches)
        for (key, label), group in complete_slices(batches, ["archive_key", "label"], ARCHIVE_COLUMNS):
            name = f"{key}/{key}_{label}.parquet" if patient_layout else f"{key}_{label}.parquet"
            sink = pa.BufferOutputStream()
            # Dictionaries and Arrow's own schema take a third of the time of a file with few readings.
            with pq.ParquetWriter(sink, group.schema, compression="snappy", use_dictionary=len(group) > 1000, store_schema=False) as writer:
                writer.write_batch(group)
            data = sink.getvalue()

            def tags(kind, key=key, label=label):
                return {"patient_id": key, "timestamp": label, "data_type": kind} if with_sidecar else None

            digest = hashlib.md5(data).hexdigest()
            path = object_path(base, name)
            put(fs, path, data, tags("ecg_signal"))
            side = None
            if with_sidecar:
                side = sidecar_text(digest, posixpath.basename(name))
                put(fs, path + ".md5", side.encode("utf-8"), tags("ecg_checksum"))
            out.append((name, key, label, len(group), len(data), digest, side))
            if len(out) >= 1000:
                yield listed(out)
                out = []
        if out:
            yield listed(out)

    ship_python_code()
    return rows.mapInArrow(run, PUBLISHED_SCHEMA)


def manifest_rows(files: DataFrame) -> DataFrame:
    """Tags of the patient layout: two rows per data file (the file and its
    sidecar), from (archive_key, label, object_name)."""
    return files.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("object_name").alias("object_name"),
                    F.col("archive_key").alias("patient_id"),
                    F.col("label").alias("timestamp"),
                    F.lit("ecg_signal").alias("data_type"),
                ),
                F.struct(
                    F.concat(F.col("object_name"), F.lit(".md5")).alias("object_name"),
                    F.col("archive_key").alias("patient_id"),
                    F.col("label").alias("timestamp"),
                    F.lit("ecg_checksum").alias("data_type"),
                ),
            )
        )
    )


def archive_manifest(readings: DataFrame, length_ms: int = ARCHIVE_WINDOW_MS) -> DataFrame:
    """Every object the patient archive writes, with its tags."""
    ms = F.unix_millis("event_time")
    end_ms = ms - F.pmod(ms, F.lit(length_ms)) + F.lit(length_ms)
    files = (
        readings.where(F.col("patient_id").isNotNull())
        .select(F.col("patient_id").alias("archive_key"), end_ms.alias("_end"))
        .distinct()
        .withColumn("label", utc_label(F.timestamp_millis(F.col("_end"))))
    )
    files = files.withColumn("object_name", object_name("patient", F.col("archive_key"), F.col("label")))
    return manifest_rows(files)


@dataclass
class ArchiveResult:
    files: DataFrame
    manifest: DataFrame | None
    published: DataFrame
    objects_dir: str


def run_archive(
    spark: SparkSession,
    readings: DataFrame,
    work_dir: str,
    layout: str = "patient",
    length_ms: int = ARCHIVE_WINDOW_MS,
    objects_dir: str | None = None,
) -> ArchiveResult:
    """Archive timed readings: objects, sidecars, manifest.

    Writes ``objects_dir`` (default ``work_dir/objects/<bucket>``) with one
    object per key and minute (+ ``.md5`` in the patient layout),
    ``work_dir/published`` (one row per object written) and, for the patient
    layout, ``work_dir/manifest``. Writing ``published`` runs the object
    writers exactly once; everything else reads it back. Returns one row per
    data file: object_name, key, window_end, rows, md5.
    """
    spec = LAYOUTS[layout]
    objects_dir = objects_dir or f"{work_dir}/objects/{spec['bucket']}"
    published = write_archive_objects(archive_rows(readings, layout, length_ms), objects_dir, layout)
    published.write.mode("overwrite").parquet(f"{work_dir}/published")
    published = spark.read.parquet(f"{work_dir}/published")
    manifest = None
    if layout == "patient":
        manifest_rows(published).write.mode("overwrite").parquet(f"{work_dir}/manifest")
        manifest = spark.read.parquet(f"{work_dir}/manifest")
    files = published.select(
        "object_name",
        F.col("archive_key").alias(spec["key"]),
        label_time(F.col("label")).alias("window_end"),
        "rows",
        "md5",
    )
    return ArchiveResult(files=files, manifest=manifest, published=published, objects_dir=objects_dir)


ARCHIVE_FILE_SCHEMA = "monitor_id string, patient_id string, room string, timestamp string, ecg_signal double, lead string, sampling_rate long"


def committed_rows(spark: SparkSession, files: DataFrame, objects_dir: str) -> DataFrame:
    """Rows of the archive objects that ``files`` lists, with their object_name.

    Objects of an unfinished write may lie in the folder too, but are not listed yet.
    """
    reader = spark.read.schema(ARCHIVE_FILE_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = re.sub(r"^[a-z0-9]+:/+", "/", objects_dir.rstrip("/")) + "/"
    rows = reader.parquet(objects_dir).select("*", F.substring_index(path, base, -1).alias("_place"))
    return rows.join(files.select("object_name", object_place(F.col("object_name")).alias("_place")), "_place").drop("_place")


# ---------------------------------------------------------------- object listing


def archive_checksums(objects: DataFrame) -> DataFrame:
    """MD5 and sidecar text of every data object (name ends ``.parquet``)."""
    file_name = F.regexp_extract(F.col("object_name"), r"([^/]*)$", 1)
    data = objects.where(F.col("object_name").endswith(".parquet"))
    out = data.select("bucket", "object_name", file_name.alias("file_name"), F.md5("content").alias("md5")).distinct()
    return out.withColumn("sidecar", sidecar_column(F.col("md5"), F.col("file_name")))


SIDECAR_TEXT = r"^([0-9a-fA-F]{32})  (.*)\z"


def verify_archive_checksums(objects: DataFrame, bucket: str = PATIENT_BUCKET) -> DataFrame:
    """Check data objects against their sidecars.

    A data object D's sidecar is ``D.md5``, else ``<D's folder>/tmp/<base>.md5``.
    Status: ok, mismatch, malformed or missing; sidecars with no data object
    at either place are reported as orphan. Contents are reduced to digests
    and parsed text before any join, so only narrow rows are shuffled.
    """
    listing = objects.where(F.col("bucket") == bucket).select("object_name", "content")
    name = F.col("object_name")
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    folder = F.regexp_extract(name, r"^(.*/)?[^/]*$", 1)

    data = listing.where(name.endswith(".parquet")).select(
        name.alias("object_name"), base.alias("_base"), folder.alias("_folder"), F.md5("content").alias("actual_md5")
    ).distinct()
    side_text = F.col("content").cast("string")
    body = F.regexp_replace(side_text, r"(\r\n|\n)\z", "")
    sidecars = listing.where(name.endswith(".md5")).select(
        name.alias("sidecar_name"),
        F.when(F.is_valid_utf8(side_text) & body.rlike(SIDECAR_TEXT), F.lower(F.regexp_extract(body, SIDECAR_TEXT, 1))).alias("_digest"),
        F.when(F.is_valid_utf8(side_text) & body.rlike(SIDECAR_TEXT), F.regexp_extract(body, SIDECAR_TEXT, 2)).alias("_named"),
    ).distinct()
    beside = sidecars.select(
        F.col("sidecar_name").alias("_beside_name"), F.col("_digest").alias("_beside_digest"), F.col("_named").alias("_beside_named")
    )
    in_tmp = sidecars.select(
        F.col("sidecar_name").alias("_tmp_name"), F.col("_digest").alias("_tmp_digest"), F.col("_named").alias("_tmp_named")
    )
    d = data.join(beside, F.col("_beside_name") == F.concat(F.col("object_name"), F.lit(".md5")), "left").join(
        in_tmp,
        F.col("_tmp_name") == F.concat(F.col("_folder"), F.lit("tmp/"), F.col("_base"), F.lit(".md5")),
        "left",
    )
    use_beside = F.col("_beside_name").isNotNull()
    found = use_beside | F.col("_tmp_name").isNotNull()
    digest = F.when(use_beside, F.col("_beside_digest")).otherwise(F.col("_tmp_digest"))
    named = F.when(use_beside, F.col("_beside_named")).otherwise(F.col("_tmp_named"))
    parses = F.coalesce(digest.isNotNull() & (named == F.col("_base")), F.lit(False))
    expected = F.when(parses, digest)
    status = (
        F.when(~found, "missing")
        .when(~parses, "malformed")
        .when(digest == F.col("actual_md5"), "ok")
        .otherwise("mismatch")
    )
    checked = d.select("object_name", status.alias("status"), expected.alias("expected_md5"), "actual_md5")

    # Orphans: sidecars of data objects (name ends .parquet.md5) whose data
    # object exists neither beside them nor, for a tmp/ sidecar, one folder up.
    side = sidecars.where(F.col("sidecar_name").endswith(".parquet.md5")).select("sidecar_name", "_digest", "_named")
    direct = F.regexp_replace(F.col("sidecar_name"), r"\.md5$", "")
    up = F.when(
        F.col("sidecar_name").rlike(r"(^|/)tmp/[^/]*\.md5$"),
        F.regexp_replace(F.col("sidecar_name"), r"(^|/)tmp/([^/]*)\.md5$", "$1$2"),
    )
    names = data.select(F.col("object_name").alias("_data_name"))
    side = side.withColumn("_direct", direct).withColumn("_up", up)
    orphans = (
        side.join(names, F.col("_direct") == F.col("_data_name"), "left_anti")
        .join(names.withColumnRenamed("_data_name", "_data_up"), F.col("_up") == F.col("_data_up"), "left_anti")
        .select(
            F.col("sidecar_name").alias("object_name"),
            F.lit("orphan").alias("status"),
            F.when(F.col("_named") == F.regexp_extract(F.col("_direct"), r"([^/]*)$", 1), F.col("_digest")).alias(
                "expected_md5"
            ),
            F.lit(None).cast("string").alias("actual_md5"),
        )
    )
    return checked.unionByName(orphans)


# ---------------------------------------------------------------- lake


def lake_columns(archived: DataFrame) -> DataFrame:
    """Archived rows with ``label`` and ``archive_key`` derived from the object
    name: label is the 19 characters before the final ``.parquet``; the key
    is the text before the first slash, else before ``_<label>``."""
    name = F.col("object_name")
    label = F.regexp_extract(name, r"(.{19})\.parquet$", 1)
    label = F.when(name.rlike(r".{19}\.parquet$"), label)
    key = F.when(F.instr(name, "/") > 0, F.substring_index(name, "/", 1)).otherwise(
        F.regexp_extract(name, r"^(.*)_.{19}\.parquet$", 1)
    )
    key = F.when(F.instr(name, "/") > 0, key).when(name.rlike(r"^(.*)_.{19}\.parquet$"), key)
    return archived.withColumn("archive_key", key).withColumn("label", label)


def archive_audit(archived: DataFrame) -> DataFrame:
    """Per archived object: rows, distinct rows and misfiled rows.

    Rows are clustered by object once; distinct rows and the counts come out
    of that single shuffle.
    """
    cols = ["monitor_id", "patient_id", "room", "timestamp", "ecg_signal", "lead", "sampling_rate", "object_name"]
    lake = lake_columns(archived)
    label_ts = label_time(F.col("label"))
    ts = utc_wall_time(F.col("timestamp"))
    in_minute = (ts >= label_ts - F.expr("INTERVAL 60 SECONDS")) & (ts < label_ts)
    misfiled = ~F.coalesce(in_minute, F.lit(False))
    per_row = lake.repartition("object_name").select(*cols, misfiled.alias("_misfiled"))
    grouped = per_row.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_misfiled").cast("long")).alias("_m")
    )
    return grouped.groupBy("object_name").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.sum("_m").alias("misfiled")
    )
