"""Alerts of the alert topic joined into episodes and checked against the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.config import ALERT_TYPE
from vitalstream.operators.alert_store import latest_per_window
from vitalstream.operators.alerts import peak_column

# Windows are first joined within spans of this length, so that a monitor's
# long history is spread over many tasks.
SPAN_MS = 86_400_000


def published_spikes(alerts: DataFrame) -> DataFrame:
    """The latest spike alert of every monitor window on the topic."""
    named = F.col("monitor_id").isNotNull() & F.col("start").isNotNull()
    return latest_per_window(alerts.where((F.col("alert_type") == ALERT_TYPE) & named))


def join_adjoining(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Join windows of the same ``keys`` that touch or overlap."""
    order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = windows.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    return marked.withColumn("episode", F.sum("opens").over(order)).groupBy(*keys, "episode").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("windows").alias("windows"),
        F.max("max_ecg_signal").alias("max_ecg_signal"),
        F.min("min_ecg_signal").alias("min_ecg_signal"),
    )


def alert_episodes(alerts: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """One row per unbroken run of spike windows of a monitor and patient.

    ``peak`` is the maximum farthest from zero, the positive one on a tie.
    """
    spikes = published_spikes(alerts.where(F.col("end").isNotNull())).select(
        "monitor_id",
        "patient_id",
        F.floor(F.col("start") / span_ms).alias("span"),
        "start",
        "end",
        F.lit(1).cast("long").alias("windows"),
        "max_ecg_signal",
        F.col("max_ecg_signal").alias("min_ecg_signal"),
    )
    who = ["monitor_id", "patient_id"]
    episodes = join_adjoining(join_adjoining(spikes, [*who, "span"]), who)
    return episodes.select(*who, "start", "end", "windows", peak_column("abs").alias("peak"))


def audit_alerts(expected: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compare the alerts that readings justify with those on the topic.

    Per monitor window found on either side, ``status`` is match, differs
    (in the maximum), missed (not published) or unfounded (not justified).
    """
    key = ["monitor_id", "start"]
    due = expected.select(*key, F.col("max_ecg_signal").alias("expected_max"), F.lit(True).alias("due"))
    sent = published_spikes(alerts).select(*key, F.col("max_ecg_signal").alias("published_max"), F.lit(True).alias("sent"))
    status = (
        F.when(F.col("sent").isNull(), "missed")
        .when(F.col("due").isNull(), "unfounded")
        .when(F.col("expected_max") == F.col("published_max"), "match")
        .otherwise("differs")
    )
    return due.join(sent, key, "full").select(*key, status.alias("status"), "expected_max", "published_max")
