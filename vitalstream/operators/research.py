"""Archived signals for research, without anything that names a patient."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.time import utc_wall_time
from vitalstream.session import ship_python_code


def pseudonymous(archived: DataFrame, secret: bytes) -> DataFrame:
    """Distinct archived rows with a subject for the patient and seconds since the patient's first reading.

    The subject is a keyed digest (HMAC-SHA256) of the patient's id: the same secret gives the
    same subjects, and without it no id can be tried out. The secret reaches the
    tasks inside the function that they run and stands in no query plan. Rows whose
    time cannot be read are left out.
    """
    rows = archived.distinct().withColumn("_time", utc_wall_time(F.col("timestamp"))).where(F.col("_time").isNotNull())
    patients = archived.select("patient_id", utc_wall_time(F.col("timestamp")).alias("_time")).where(F.col("_time").isNotNull())

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digest = lambda patient: hmac.new(secret, b"-" if patient is None else b"+" + patient.encode(), hashlib.sha256).hexdigest()
            yield batch.assign(subject=[digest(x) for x in batch["patient_id"]])

    ship_python_code()
    firsts = patients.groupBy("patient_id").agg(F.unix_seconds(F.min("_time")).alias("first_s"))
    subjects = firsts.mapInPandas(name, "patient_id string, first_s long, subject string").withColumnRenamed("patient_id", "_patient")
    seconds = (F.unix_seconds("_time") - F.col("first_s")).alias("seconds")
    return rows.join(subjects, F.col("patient_id").eqNullSafe(F.col("_patient"))).select("subject", seconds, "ecg_signal", "lead", "sampling_rate")
