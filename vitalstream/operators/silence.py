"""Periods in which a monitor sent no reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_MS = 30_000
# Readings are compared within spans of this length, so that the busiest
# monitor's history is spread over many tasks.
SPAN_MS = 3_600_000


def monitor_silence(readings: DataFrame, idle_ms: int = IDLE_MS, span_ms: int = SPAN_MS) -> DataFrame:
    """Gaps of at least ``idle_ms`` between two readings of a monitor, in event time.

    A monitor that stopped that long before the newest reading of all gets a
    last row without ``next_seen``. Gaps inside a span are found there; gaps
    between spans need only each span's first and last reading.
    """
    ms = F.unix_millis("event_time")
    times = readings.where(F.col("event_time").isNotNull()).select("monitor_id", "event_time", F.floor(ms / span_ms).alias("span")).distinct()
    inside = Window.partitionBy("monitor_id", "span").orderBy("event_time")
    within = times.select("monitor_id", F.col("event_time").alias("last_seen"), F.lead("event_time").over(inside).alias("next_seen"))
    spans = times.groupBy("monitor_id", "span").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    across = Window.partitionBy("monitor_id").orderBy("span")
    between = spans.select("monitor_id", F.col("last").alias("last_seen"), F.lead("first").over(across).alias("next_seen"))
    newest = times.agg(F.max("event_time").alias("newest"))  # one row
    ends = spans.groupBy("monitor_id").agg(F.max("last").alias("last_seen")).join(F.broadcast(newest), F.lit(True))
    open_end = ends.select("monitor_id", "last_seen", F.lit(None).cast("timestamp").alias("next_seen"), "newest")
    closed = within.unionByName(between).where("next_seen is not null").withColumn("newest", F.lit(None).cast("timestamp"))
    silent = F.unix_millis(F.coalesce("next_seen", "newest")) - F.unix_millis("last_seen")
    return closed.unionByName(open_end).select("monitor_id", "last_seen", "next_seen", silent.alias("silent_ms")).where(F.col("silent_ms") >= idle_ms)
