"""Small helpers for building test input and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame

from vitalstream.sources.records import RECORD_SCHEMA

READING_FIELDS = [
    {"field": "monitor_id", "type": "string"},
    {"field": "patient_id", "type": "string"},
    {"field": "room", "type": "string"},
    {"field": "created", "type": "string"},
    {"field": "ecg_signal", "type": "double"},
    {"field": "lead", "type": "string"},
    {"field": "sampling_rate", "type": "int32"},
]


def envelope(payload: dict, fields=None, schema_type="struct") -> bytes:
    """An envelope the way the producer writes it (made up for the test)."""
    return json.dumps({"schema": {"type": schema_type, "fields": fields or READING_FIELDS}, "payload": payload}).encode()


def reading(seconds: int, signal, monitor="monitor_1", patient="P0001", room="ICU", **extra) -> dict:
    """A reading payload ``seconds`` after 2024-01-01 00:00:00 UTC (made up for the test)."""
    base = 1704067200
    created = dt.datetime.fromtimestamp(base + seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    p = {
        "monitor_id": monitor,
        "patient_id": patient,
        "room": room,
        "created": created,
        "ecg_signal": signal,
        "lead": "II",
        "sampling_rate": 500,
    }
    p.update(extra)
    return p


def records(spark, values, topic="ICU_room", start_offset=0) -> DataFrame:
    """Topic records (topic, partition, offset, timestamp, value) from values."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(topic, 0, start_offset + i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def norm(v):
    """NaN compares equal to NaN once normalised."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v
