"""Decode reading records into typed readings, and quarantine the rest.

A reading record's value is UTF-8 JSON ``{"schema": ..., "payload": {...}}``.
Decoding follows the producer's tolerant conversions: string fields take any
scalar as text, the signal accepts numbers, decimal strings and booleans, the
sampling rate accepts numbers (truncated) and integer strings. The embedded
schema is not consulted, so the decoder never depends on it.

All work is one projection of Spark SQL expressions over the records: no
Python runs per row and the decoder works the same on a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.config import READING_FIELDS
from vitalstream.functions.json import is_one_document, member_text, members_from_parts, strict_json_parts
from vitalstream.functions.signal import is_finite, to_float32
from vitalstream.functions.time import event_time_from_created
from vitalstream.operators.fence import fence
from vitalstream.sources.records import POSITION, distinct_positions

READING_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "monitor_id",
    "patient_id",
    "room",
    "created",
    "ecg_signal",
    "lead",
    "sampling_rate",
    "event_time",
]

# A decimal number in text form, as the signal may be sent: "0.6964", "-2.5e0".
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# An integer in text form, as the sampling rate may be sent: "500".
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"

# Short reasons a record cannot become a timed reading, in check order.
REASON_NULL_VALUE = "null value"
REASON_UTF8 = "invalid utf-8"
REASON_JSON = "invalid json"
REASON_FIELDS = "payload lacks reading fields"
REASON_MONITOR = "null monitor_id"
REASON_SIGNAL = "bad ecg_signal"
REASON_RATE = "bad sampling_rate"
REASON_TIME = "no event time"


def _is_number(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _signal_raw(x: Column) -> Column:
    """Signal as a double before rounding, or null when it cannot be a signal."""
    t = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(_is_number(t), F.try_variant_get(x, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(F.coalesce(s.rlike(DECIMAL_TEXT) & (t == "STRING"), F.lit(False)), F.regexp_extract(s, DECIMAL_TEXT, 1).try_cast("double"))
    )


def _signal(raw: Column) -> Column:
    """float32-rounded signal; null when not finite before or after rounding."""
    rounded = to_float32(raw)
    return F.when(is_finite(raw) & is_finite(rounded), rounded)


def _rate(x: Column) -> Column:
    """Sampling rate truncated toward zero, or null when not an integer rate."""
    t = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    return F.when(_is_number(t), F.try_variant_get(x, "$", "double").try_cast("int")).when(
        F.coalesce(s.rlike(INTEGER_TEXT) & (t == "STRING"), F.lit(False)),
        F.regexp_extract(s, INTEGER_TEXT, 1).try_cast("int"),
    )


TEXT_FIELDS = ["monitor_id", "patient_id", "room", "created", "lead"]
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and ``reason``.

    ``reason`` is null for a decoded reading, else the first check that
    failed. Columns: the record's five columns, the seven reading fields,
    ``reason`` and ``event_time``.

    The work is split in small projections (parse, extract, convert, check)
    so that every parsed document and field is computed once per row. The
    fences between them keep each generated method below 8000 bytes, beyond
    which the JVM interprets a method instead of compiling it. The result
    passes a ``fence`` too, so later filters (on ``reason`` or
    ``event_time``) test the finished columns instead of re-inlining the
    whole decode into the filter condition.
    """
    text = F.col("value").cast("string")
    wrapped, digest = strict_json_parts(F.col("_text"))
    stage = records.select(*RECORD_COLUMNS, text.alias("_text"))
    stage = stage.select(
        *RECORD_COLUMNS,
        F.is_valid_utf8(F.col("_text")).alias("_utf8"),
        wrapped.alias("_wrapped"),
        digest.alias("_digest"),
    )
    wrapped, digest = F.col("_wrapped"), F.col("_digest")
    stage = stage.select(
        *RECORD_COLUMNS,
        "_utf8",
        F.coalesce(is_one_document(wrapped, digest), F.lit(False)).alias("_json"),
        members_from_parts(wrapped, digest, ".payload", READING_FIELDS).alias("_payload"),
    )
    stage = fence(stage)
    field = {k: F.col(f"_payload.{k}") for k in READING_FIELDS}
    stage = stage.select(
        *RECORD_COLUMNS,
        "_utf8",
        "_json",
        reduce(and_, [member.isNotNull() for member in field.values()]).alias("_fields"),
        *[member_text(field[k], F.col("value").cast("string"), f"$.payload.{k}").alias(k) for k in TEXT_FIELDS],
        field["ecg_signal"].alias("_ecg_signal"),
        field["sampling_rate"].alias("_sampling_rate"),
    )
    stage = fence(stage)
    kept = [*RECORD_COLUMNS, "_utf8", "_json", "_fields", *TEXT_FIELDS]
    stage = stage.select(*kept, _signal_raw(F.col("_ecg_signal")).alias("_signal_raw"), _rate(F.col("_sampling_rate")).alias("sampling_rate"))
    stage = stage.select(*kept, _signal(F.col("_signal_raw")).alias("ecg_signal"), "sampling_rate")
    reason = (
        F.when(F.col("value").isNull(), REASON_NULL_VALUE)
        .when(~F.col("_utf8"), REASON_UTF8)
        .when(~F.col("_json"), REASON_JSON)
        .when(~F.col("_fields"), REASON_FIELDS)
        .when(F.col("monitor_id").isNull(), REASON_MONITOR)
        .when(F.col("ecg_signal").isNull(), REASON_SIGNAL)
        .when(F.col("sampling_rate").isNull(), REASON_RATE)
    )
    stage = stage.select(*RECORD_COLUMNS, *READING_FIELDS, reason.alias("reason"))
    event_time = F.when(F.col("reason").isNull(), event_time_from_created(F.col("created")))
    return fence(stage.select("*", event_time.alias("event_time")))


def accepted(parsed: DataFrame) -> DataFrame:
    """Decoded readings (any event time) from ``parse_records`` output."""
    return parsed.where(F.col("reason").isNull())


def timed(parsed: DataFrame) -> DataFrame:
    """Decoded readings with an event time: the input of every window."""
    return parsed.where(F.col("reason").isNull() & F.col("event_time").isNotNull())


def decode_readings(records: DataFrame) -> DataFrame:
    """One typed reading per distinct record position that decodes."""
    return distinct_positions(accepted(parse_records(records)).select(*READING_COLUMNS))


def reject_reason(parsed: DataFrame) -> Column:
    return F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit(REASON_TIME)))


def rejects(parsed: DataFrame) -> DataFrame:
    """Records that cannot become a timed reading, with raw bytes and reason.

    Together with the timed readings they cover each record position once.
    """
    out = parsed.select(*POSITION, "value", reject_reason(parsed).alias("reason")).where(F.col("reason").isNotNull())
    return distinct_positions(out)


def reading_rejects(records: DataFrame) -> DataFrame:
    return rejects(parse_records(records))


def event_times(records: DataFrame) -> DataFrame:
    """Event time of every decoded reading, beside its created text."""
    return decode_readings(records).select(*POSITION, "created", "event_time")
