"""Jobs over all tables of the telemetry store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream.operators import drift
from vitalstream.operators.erasure import without_patient
from vitalstream.session import run_dir
from vitalstream.sources.records import read_records, read_table

PATIENT_TABLES = ("ecg_records", "ecg_samples", "alert_records", "stored_alerts", "archived_readings", "archive_objects")
ERASED_PATIENT = "P00000001"


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Payload keys and kinds of value that producers send, beside the registered fields."""
    return drift.schema_drift(read_records(spark, folder), read_table(spark, folder, "schema_fields"))


def erase_patient(spark: SparkSession, folder: str, patient: str = ERASED_PATIENT) -> DataFrame:
    """Write every table without one patient's rows and report what was removed.

    The written tables are searched again; the job fails if anything is left.
    """
    work = run_dir(spark, "erase_patient")
    tables = {name: read_table(spark, folder, name) for name in PATIENT_TABLES}
    for name, kept in without_patient(tables, patient).items():
        kept.write.parquet(f"{work}/{name}.parquet")
    written = {name: spark.read.schema(rows.schema).parquet(f"{work}/{name}.parquet") for name, rows in tables.items()}
    report = []
    again = without_patient(written, patient)
    for name, rows in tables.items():
        kept = written[name].count()
        if again[name].count() != kept:
            raise RuntimeError(f"{name} still names the patient after the erasure")
        report.append((name, rows.count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, removed long, kept long")
