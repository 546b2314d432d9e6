"""Alerts from the alert topic into the SQL alert table.

The alert topic carries three layouts: legacy (``max_ecg_sinal``, with the
patient id in ``room``), typed (``max_ecg_signal``), and the typed object in a
schema envelope. Decoding maps all of them to typed rows. Landing keeps one
row per window key ``(monitor_id, start)``: the latest record (broker time,
then partition, then offset) wins within the input, and the table decides
whether it is appended (append-only sink) or replaces stored rows (upsert).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions.json import member, member_text, strict_json_from_parts, strict_json_parts
from vitalstream.operators.fence import fence
from vitalstream.sources.records import POSITION, distinct_positions

ALERT_COLUMNS = ["monitor_id", "patient_id", "room", "alert_type", "max_ecg_signal", "start", "end"]
KEY = ["monitor_id", "start"]


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _number(v: Column, to: str) -> Column:
    t = F.schema_of_variant(v)
    numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", to))


def decode_alerts(records: DataFrame) -> DataFrame:
    """Typed alert rows, one per distinct record position whose value is one
    JSON object in a known layout; replays stay separate rows.

    Re-read copies of a position are identical, so they are dropped after
    decoding, when a shuffle carries narrow typed rows instead of raw bytes.
    """
    text = F.col("value").cast("string")
    wrapped, digest = strict_json_parts(F.col("_text"))
    st = records.select(*POSITION, "timestamp", text.alias("_text"), F.col("value"))
    st = st.select(
        *POSITION,
        "timestamp",
        "value",
        F.is_valid_utf8("_text").alias("_utf8"),
        wrapped.alias("_w"),
        digest.alias("_h"),
    )
    st = st.select(*POSITION, "timestamp", "value", F.when(F.col("_utf8"), strict_json_from_parts(F.col("_w"), F.col("_h"))).alias("_doc"))
    doc = F.col("_doc")
    payload = member(doc, "$.payload")
    is_env = member(doc, "$.schema").isNotNull() & _is_object(payload) & member(payload, "$.max_ecg_signal").isNotNull()
    st = fence(
        st.select(
            *POSITION,
            "timestamp",
            "value",
            "_doc",
            _is_object(doc).alias("_obj"),
            member(doc, "$.max_ecg_sinal").isNotNull().alias("_legacy"),
            member(doc, "$.max_ecg_signal").isNotNull().alias("_typed"),
            F.coalesce(is_env, F.lit(False)).alias("_env"),
        )
    )
    layout = (
        F.when(~F.col("_obj"), F.lit(None))
        .when(F.col("_legacy"), "legacy")
        .when(F.col("_typed"), "typed")
        .when(F.col("_env"), "enveloped")
    )
    st = fence(st.select("*", layout.alias("_layout")).where(F.col("_layout").isNotNull()))
    src = F.when(F.col("_layout") == "enveloped", member(F.col("_doc"), "$.payload")).otherwise(F.col("_doc"))
    st = st.select(*POSITION, "timestamp", "value", "_layout", src.alias("_o"))
    o = F.col("_o")
    legacy = F.col("_layout") == "legacy"

    def field_text(name: str) -> Column:
        value, text = member(o, f"$.{name}"), F.col("value").cast("string")
        inner = member_text(value, text, f"$.payload.{name}")
        return F.when(F.col("_layout") == "enveloped", inner).otherwise(member_text(value, text, f"$.{name}"))

    decoded = st.select(
        *POSITION,
        "timestamp",
        field_text("monitor_id").alias("monitor_id"),
        F.when(legacy, field_text("room")).otherwise(field_text("patient_id")).alias("patient_id"),
        F.when(legacy, F.lit(None).cast("string")).otherwise(field_text("room")).alias("room"),
        field_text("alert_type").alias("alert_type"),
        F.when(legacy, _number(member(o, "$.max_ecg_sinal"), "double"))
        .otherwise(_number(member(o, "$.max_ecg_signal"), "double"))
        .alias("max_ecg_signal"),
        _number(member(o, "$.start"), "bigint").alias("start"),
        _number(member(o, "$.end"), "bigint").alias("end"),
    )
    return distinct_positions(decoded).drop("topic")


def latest_per_window(alerts: DataFrame) -> DataFrame:
    """One row per (monitor_id, start): the latest record by (timestamp,
    partition, offset)."""
    latest = F.max_by(F.struct(*ALERT_COLUMNS), F.struct("timestamp", "partition", "offset"))
    return alerts.groupBy(*KEY).agg(latest.alias("_a")).select("_a.*")


def rows_to_append(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Latest alert of every window not yet stored (exact key match)."""
    return without_keys(latest_per_window(alerts), stored).select(*ALERT_COLUMNS)


def without_keys(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts whose window ``stored`` lacks; a null in a key equals a null."""
    keys = stored.select(*(F.col(k).alias(f"_{k}") for k in KEY)).distinct()
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY))
    return alerts.join(keys, same, "left_anti")


def merged_table(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows with every window that has an alert record replaced by its
    latest record; other stored rows stay as they were, repeats included."""
    latest = latest_per_window(alerts).select(*ALERT_COLUMNS)
    kept = without_keys(stored, latest).select(*ALERT_COLUMNS)
    return kept.unionByName(latest)


def reconcile(alerts: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows that disagree with the alert topic's latest record of
    their window: a different maximum, patient, room or end. One row per
    stored row that differs (repeats included), beside the topic's values.
    """
    latest = latest_per_window(alerts).select(
        *KEY,
        F.col("patient_id").alias("topic_patient_id"),
        F.col("room").alias("topic_room"),
        F.col("max_ecg_signal").alias("topic_max_ecg_signal"),
        F.col("end").alias("topic_end"),
    )
    joined = stored.select(*ALERT_COLUMNS).join(latest, KEY)
    differs = (
        ~F.col("max_ecg_signal").eqNullSafe(F.col("topic_max_ecg_signal"))
        | ~F.col("patient_id").eqNullSafe(F.col("topic_patient_id"))
        | ~F.col("room").eqNullSafe(F.col("topic_room"))
        | ~F.col("end").eqNullSafe(F.col("topic_end"))
    )
    return joined.where(differs).select(
        *ALERT_COLUMNS, "topic_patient_id", "topic_room", "topic_max_ecg_signal", "topic_end"
    )
