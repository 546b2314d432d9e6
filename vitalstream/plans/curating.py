"""The clean table of readings, tables built on it, and the research export."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators import curation, decode, research
from vitalstream.session import run_dir
from vitalstream.sources.records import read_records, read_table

#: Environment variable with the secret of research exports.
EXPORT_SECRET = "VITALSTREAM_EXPORT_SECRET"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _curated(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Write the clean table and the quarantine; a rerun into ``work`` replaces both."""
    parsed = decode.parse_records(read_records(spark, folder))
    _written(decode.rejects(parsed), f"{work}/rejects")
    return _written(curation.curated(parsed), f"{work}/readings")


def curated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of all topics once, with ids and rooms spelt one way."""
    return _curated(spark, folder, run_dir(spark, "curated_readings")).select(*curation.CURATED_COLUMNS)


def monitor_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Which patient was on which monitor from when to when."""
    return curation.assignments(_curated(spark, folder, run_dir(spark, "monitor_assignments")))


def patient_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's signal summarised by minute, hour and day, for ward charts."""
    work = run_dir(spark, "patient_trends")
    return _written(curation.trends(_curated(spark, folder, work)), f"{work}/trends")


def research_export(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Archived signals under subjects that only the holder of the secret can trace.

    The secret comes from the argument or from $VITALSTREAM_EXPORT_SECRET. Without
    one a new secret is drawn and forgotten, so that nobody can trace the subjects.
    """
    key = secret or os.environ.get(EXPORT_SECRET) or secrets.token_hex(32)
    work = run_dir(spark, "research_export")
    # Rows leave in an order that tells nothing of the order in the archive.
    export = research.pseudonymous(read_table(spark, folder, "archived_readings"), key.encode())
    return _written(export.repartition(F.col("subject"), F.col("seconds")), f"{work}/export")
