"""Voltage-spike alerts per monitor and 10-second window.

The rule tests the absolute value of the window's signed maximum:
``abs(max(signal)) > threshold``. A negative spike therefore only alerts when
every reading of its window is below ``-threshold``; ``peak="abs"`` instead
tests the reading of largest magnitude.

Max, min and "first reading" are insensitive to re-read copies of a record,
so the alert aggregate needs no de-duplication and keeps Spark's map-side
partial aggregation: one row per (monitor, window) per input partition
crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.config import ALERT_TYPE, ALERT_WINDOW_MS, ICU_TOPIC, SPIKE_THRESHOLD
from vitalstream.operators.decode import parse_records
from vitalstream.operators.windows import ARRIVAL_ORDER, topic_readings, window_stats, with_window
from vitalstream.sources.records import on_topics

ALERT_COLUMNS = ["monitor_id", "patient_id", "room", "alert_type", "max_ecg_signal", "start", "end"]


def peak_column(peak: str) -> Column:
    """Peak of a window from its signed max and min."""
    if peak == "max":
        return F.col("max_ecg_signal")
    if peak == "abs":
        # Largest magnitude; +a wins a tie with -a.
        return F.when(F.col("max_ecg_signal") >= -F.col("min_ecg_signal"), F.col("max_ecg_signal")).otherwise(
            F.col("min_ecg_signal")
        )
    raise ValueError(f"unknown peak rule {peak!r}")


def spike_filter(windows: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Windows whose maximum exceeds ``threshold`` in absolute value (strictly)."""
    return windows.where(F.abs(F.col("max_ecg_signal")) > F.lit(threshold)).select(
        "monitor_id", "start", "end", "max_ecg_signal"
    )


def alerts_from_readings(
    readings: DataFrame,
    threshold: float = SPIKE_THRESHOLD,
    peak: str = "max",
    length_ms: int = ALERT_WINDOW_MS,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Typed alerts from timed readings (copies allowed)."""
    stats = window_stats(readings, "monitor_id", length_ms, order, count_distinct_positions=False)
    value = peak_column(peak)
    return stats.where(F.abs(value) > F.lit(threshold)).select(
        "monitor_id",
        "patient_id",
        "room",
        F.lit(ALERT_TYPE).alias("alert_type"),
        value.alias("max_ecg_signal"),
        "start",
        "end",
    )


def spike_alerts(records: DataFrame, threshold: float = SPIKE_THRESHOLD, peak: str = "max", topics=ICU_TOPIC) -> DataFrame:
    """Spike alerts over the reading records of ``topics``."""
    order = ARRIVAL_ORDER if isinstance(topics, str) or len(topics) == 1 else ("event_time", "topic", "partition", "offset")
    return alerts_from_readings(topic_readings(records, topics), threshold, peak, order=order)


def spike_alerts_record_time(records: DataFrame, threshold: float = SPIKE_THRESHOLD, topics=ICU_TOPIC) -> DataFrame:
    """Spike alerts windowed on broker append time instead of created text.

    Readings whose created text is missing or unparsable are kept, since
    their time now comes from the record.
    """
    parsed = parse_records(on_topics(records, topics)).where(F.col("reason").isNull())
    readings = parsed.withColumn("event_time", F.col("timestamp")).where(F.col("event_time").isNotNull())
    return alerts_from_readings(readings, threshold, order=("event_time", "partition", "offset"))


def flatline_alerts(readings: DataFrame, length_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """Alerts for monitor windows whose readings all have signal zero."""
    first = F.min_by(F.struct("patient_id", "room"), F.struct(*ARRIVAL_ORDER))
    windows = with_window(readings, "event_time", length_ms).groupBy("monitor_id", "start", "end")
    flat = windows.agg(F.max(F.abs("ecg_signal")).alias("peak"), first.alias("first")).where("peak = 0")
    return flat.select(
        "monitor_id",
        F.col("first.patient_id").alias("patient_id"),
        F.col("first.room").alias("room"),
        F.lit("FLATLINE").alias("alert_type"),
        F.lit(0.0).alias("max_ecg_signal"),
        "start",
        "end",
    )


def alert_json(alerts: DataFrame) -> DataFrame:
    """Alerts in the legacy JSON layout read by alert-topic consumers.

    Members in order: monitor_id, alert_type, max_ecg_sinal (sic),
    room (holding the patient id), start, end.
    """
    value = F.to_json(
        F.struct(
            F.col("monitor_id"),
            F.col("alert_type"),
            F.col("max_ecg_signal").alias("max_ecg_sinal"),
            F.col("patient_id").alias("room"),
            F.col("start"),
            F.col("end"),
        ),
        {"ignoreNullFields": "false"},
    )
    return alerts.select("monitor_id", "start", value.alias("value"))
