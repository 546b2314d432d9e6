"""Archive files, checksums, manifest and the lake table."""

import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import model
from tests.helpers import envelope, reading, records
from vitalstream.operators import archive, decode


def test_minute_labels(spark):
    # Readings at 1 s and 59 s share a file; 60 s starts the next one (made up for the test).
    values = [envelope(reading(1, 0.7)), envelope(reading(59, 0.7)), envelope(reading(60, 0.7))]
    rows = archive.archive_manifest(decode.timed(decode.parse_records(records(spark, values)))).collect()
    names = sorted(r.object_name for r in rows if r.data_type == "ecg_signal")
    assert names == ["P0001/P0001_2024-01-01_00-01-00.parquet", "P0001/P0001_2024-01-01_00-02-00.parquet"]


def test_labels_ignore_session_zone(spark):
    # Readings made up for the test, labelled with a session zone other than UTC.
    values = [envelope(reading(1, 0.7)), envelope(reading(59, 0.7))]
    recs = records(spark, values)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        names = sorted(r.object_name for r in archive.archive_manifest(decode.timed(decode.parse_records(recs))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert names[0] == "P0001/P0001_2024-01-01_00-01-00.parquet"


def test_archive_files_hold_their_readings_and_little_else(spark, scratch_dir):
    # Made-up readings: 40 patients with three readings in each of two minutes.
    readings = spark.range(240).selectExpr(
        "'m' monitor_id", "concat('p', id % 40) patient_id", "'ICU' room", "string(id) created", "double(id) ecg_signal", "'II' lead", "if(id % 7 = 0, null, 500) sampling_rate",
        "timestamp_seconds(1772431200 + 60 * (id % 2) + id div 80) event_time", "'ICU_room' topic", "0 partition", "id offset",
    )
    result = archive.run_archive(spark, readings, scratch_dir)
    found = [pq.ParquetFile(path) for path in Path(result.objects_dir).glob("*/*.parquet")]
    assert len(found) == result.files.count() == 40
    assert sorted(x for file in found for x in file.read()["ecg_signal"].to_pylist()) == list(range(240))
    assert sum(file.read()["sampling_rate"].null_count for file in found) == 35
    assert all(b"pandas" not in (file.schema_arrow.metadata or {}) for file in found)
