"""Self-describing JSON envelopes: ``{"schema": {...}, "payload": {...}}``.

The field list comes from the registered ``schema_fields`` table (one row per
field of a named schema). It is aggregated to a single row and joined to the
data on a constant key, so the small side is broadcast with a known size of
one row and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.config import ALERT_SCHEMA, READING_SCHEMA

SAMPLE_COLUMNS = ["monitor_id", "patient_id", "room", "created", "ecg_signal", "lead", "sampling_rate"]
ALERT_PAYLOAD = ["monitor_id", "patient_id", "room", "alert_type", "max_ecg_signal", "start", "end"]


def field_list_json(schema_fields: DataFrame, schema_name: str, with_optional: bool = True) -> DataFrame:
    """One row, column ``fields_json``: the field definitions of ``schema_name``
    in position order as a JSON array of ``{"field", "type"[, "optional"]}``.

    ``optional`` appears only where the registered value is not null.
    """
    rows = schema_fields.where(F.col("schema_name") == schema_name)
    parts = [F.col("position"), F.col("field").alias("field"), F.col("type").alias("type")]
    if with_optional:
        parts.append(F.col("optional").alias("optional"))
    ordered = F.array_sort(F.collect_list(F.struct(*parts)))
    defs = F.transform(ordered, lambda d: d.dropFields("position"))
    return rows.agg(F.to_json(defs, {"ignoreNullFields": "true"}).alias("fields_json"))


def with_field_list(df: DataFrame, fields: DataFrame) -> DataFrame:
    """Attach the one-row field list to every row (broadcast, one row)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(fields.withColumn("_k", F.lit(1))), "_k").drop("_k")


def envelope_json(fields_json: Column, payload: Column) -> Column:
    """Envelope text from a field-list JSON array and a payload struct.

    Payload nulls are written as ``null``; the field list keeps its own
    (absent-when-null) ``optional`` members.
    """
    payload_json = F.to_json(payload, {"ignoreNullFields": "false"})
    return F.concat(
        F.lit('{"schema": {"type": "struct", "fields": '),
        F.coalesce(fields_json, F.lit("[]")),
        F.lit('}, "payload": '),
        payload_json,
        F.lit("}"),
    )


def encode_envelope(samples: DataFrame, schema_fields: DataFrame, schema_name: str = READING_SCHEMA) -> DataFrame:
    """Each typed reading wrapped in its envelope: (monitor_id, created, value)."""
    joined = with_field_list(samples, field_list_json(schema_fields, schema_name))
    payload = F.struct(*[F.col(c) for c in SAMPLE_COLUMNS])
    return joined.select("monitor_id", "created", envelope_json(F.col("fields_json"), payload).alias("value"))


def room_topic(room: Column) -> Column:
    """Topic of a room as the producer names it: ``<room>_room``; a missing
    room gives ``None_room``."""
    return F.concat(F.coalesce(room, F.lit("None")), F.lit("_room"))


def routed_envelopes(samples: DataFrame, schema_fields: DataFrame) -> DataFrame:
    """Envelopes with the topic of their room: (topic, value)."""
    joined = with_field_list(samples, field_list_json(schema_fields, READING_SCHEMA))
    payload = F.struct(*[F.col(c) for c in SAMPLE_COLUMNS])
    return joined.select(room_topic(F.col("room")).alias("topic"), envelope_json(F.col("fields_json"), payload).alias("value"))


def alert_envelope(alerts: DataFrame, schema_fields: DataFrame, schema_name: str = ALERT_SCHEMA) -> DataFrame:
    """Typed alerts wrapped in the registered alert envelope: (partition,
    offset, value)."""
    joined = with_field_list(alerts, field_list_json(schema_fields, schema_name, with_optional=False))
    payload = F.struct(*[F.col(c) for c in ALERT_PAYLOAD])
    return joined.select("partition", "offset", envelope_json(F.col("fields_json"), payload).alias("value"))
