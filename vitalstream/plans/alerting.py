"""Spike-alert jobs over a folder of topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream.config import ALERT_TOPIC, ICU_TOPIC, ROOM_TOPICS
from vitalstream.operators import alerts, decode
from vitalstream.plans.alert_job import run_spike_alert_job
from vitalstream.session import run_dir
from vitalstream.sources.records import on_topics, read_records
from vitalstream.sources.topics import read_topic, stable_batch_id, topic_text, write_topic_batch


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder, "ecg_records")


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship batch job: alerts per monitor and 10-second window of ICU
    readings; rejects are quarantined and alerts appended to the alert topic."""
    result = run_spike_alert_job(spark, _records(spark, folder), run_dir(spark, "spike_alerts"))
    return result.alerts


def spike_alerts_abs_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on the reading of largest magnitude, catching negative spikes."""
    return alerts.spike_alerts(_records(spark, folder), peak="abs", topics=ICU_TOPIC)


def spike_alerts_all_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over both room topics."""
    return alerts.spike_alerts(_records(spark, folder), topics=ROOM_TOPICS)


def spike_alerts_record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts windowed on broker append time."""
    return alerts.spike_alerts_record_time(_records(spark, folder))


def flatline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for windows in which a monitor's signal is zero throughout,
    appended to the alert topic too."""
    work = run_dir(spark, "flatline_alerts")
    readings = decode.timed(decode.parse_records(on_topics(_records(spark, folder), ICU_TOPIC)))
    alerts.flatline_alerts(readings).write.parquet(f"{work}/alerts")
    found = spark.read.parquet(f"{work}/alerts")
    write_topic_batch(alerts.alert_json(found), f"{work}/topics", ALERT_TOPIC, stable_batch_id("flatline_alerts", folder))
    return found


def alert_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each spike alert as the legacy JSON object of the alert topic."""
    return alerts.alert_json(alerts.spike_alerts(_records(spark, folder)))


def alert_topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Append alerts to the alert topic and read the appended records back."""
    work = run_dir(spark, "alert_topic_sink")
    result = run_spike_alert_job(spark, _records(spark, folder), work)
    return topic_text(read_topic(spark, result.alert_topic_store, ALERT_TOPIC))
