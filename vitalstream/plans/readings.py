"""Reading-side jobs over a folder of topic tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.config import ALERT_WINDOW_MS, ICU_TOPIC, SPIKE_THRESHOLD
from vitalstream.operators import decode, lateness, silence, windows
from vitalstream.operators.alerts import spike_filter as filter_spikes
from vitalstream.operators.archive import archive_columns
from vitalstream.session import run_dir
from vitalstream.sources import records as rec
from vitalstream.sources.landing import land_records, landing_report
from vitalstream.sources.records import POSITION, distinct_positions, on_topics


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return rec.read_records(spark, folder, "ecg_records")


def raw_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading record position once, undecoded, nulls kept."""
    return rec.raw_record_scan(_records(spark, folder))


def topic_landing(spark: SparkSession, folder: str, kafka_servers: str | None = None) -> DataFrame:
    """Land the raw records of every reading topic in a table and report what
    each partition holds; with ``kafka_servers`` the live topics are read."""
    source = rec.read_kafka(spark, kafka_servers) if kafka_servers else rec.read_table(spark, folder, "ecg_records")
    return landing_report(land_records(spark, source, f"{run_dir(spark, 'topic_landing')}/records"))


def topic_source(spark: SparkSession, folder: str, topic: str = ICU_TOPIC) -> DataFrame:
    """The ICU reading topic as text records."""
    return rec.topic_source(_records(spark, folder), topic)


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every topic, one per record position that decodes."""
    return decode.decode_readings(_records(spark, folder))


def reading_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every topic that cannot become a timed reading."""
    return decode.reading_rejects(_records(spark, folder))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every decoded reading beside its created text."""
    return decode.event_times(_records(spark, folder))


def tumbling_10s(spark: SparkSession, folder: str) -> DataFrame:
    """10-second window of every ICU reading."""
    return windows.tumbling_windows(_records(spark, folder), "monitor_id", ALERT_WINDOW_MS, ICU_TOPIC)


def tumbling_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Patient-minute window and archive label of every ICU reading."""
    return windows.minute_windows(_records(spark, folder))


def window_max(spark: SparkSession, folder: str) -> DataFrame:
    """Signed maximum and count per monitor and 10-second window."""
    return windows.window_max(_records(spark, folder))


def window_first(spark: SparkSession, folder: str) -> DataFrame:
    """Patient and room of the first reading of each monitor window."""
    return windows.window_first(_records(spark, folder))


def window_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All signals of each patient-minute, in arrival order."""
    return windows.window_batches(_records(spark, folder))


def spike_filter(spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Monitor windows whose maximum exceeds the threshold in absolute value."""
    return filter_spikes(windows.window_max(_records(spark, folder)), threshold)


def archive_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded ICU readings in the seven archive columns."""
    readings = decode.decode_readings(on_topics(_records(spark, folder), ICU_TOPIC))
    return archive_columns(readings)


def _timed_icu(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    records = on_topics(_records(spark, folder), ICU_TOPIC)
    parsed = decode.timed(decode.parse_records(records))
    return distinct_positions(parsed.select(*POSITION, "timestamp", "monitor_id", "event_time", *columns))


def late_data_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Lost readings, missed alerts and false alerts for each watermark delay
    that the alert stream could wait, to choose one."""
    return lateness.delay_costs(_timed_icu(spark, folder, "ecg_signal"))


def stream_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """ICU readings a zero-delay watermark drops: their window had closed
    before they arrived."""
    late = lateness.late_readings(_timed_icu(spark, folder))
    return late.select(*POSITION, "monitor_id", "event_time", "start")


def stream_idle_input(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitor: its latest window and whether the global event-time
    maximum (from any monitor) has closed it."""
    readings = _timed_icu(spark, folder).withColumn("_ms", F.unix_millis("event_time"))
    last = readings.groupBy("monitor_id").agg(F.max("_ms").alias("_last_ms"))
    top = readings.agg(F.max("_ms").alias("_max_ms"))
    last = last.withColumn("last_start", F.col("_last_ms") - F.pmod(F.col("_last_ms"), F.lit(ALERT_WINDOW_MS)))
    # One-row side, joined on a constant key: a broadcast hash join that
    # leaves the per-monitor side where it is.
    joined = last.withColumn("_k", F.lit(1)).join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k")
    closed = (F.col("last_start") + F.lit(ALERT_WINDOW_MS)) <= F.col("_max_ms")
    return joined.select("monitor_id", "last_start", closed.alias("closed"))


def window_summary(key, pdf: pd.DataFrame) -> dict:
    """Example window function: count, mean, peak-to-peak and spike count."""
    monitor_id, start, end = key
    s = pdf["ecg_signal"].to_numpy()
    return {
        "monitor_id": monitor_id,
        "window_start": start,
        "window_end": end,
        "readings": len(s),
        "mean_signal": float(s.mean()),
        "peak_to_peak": float(s.max() - s.min()),
        "spikes": int((abs(s) > SPIKE_THRESHOLD).sum()),
    }


WINDOW_SUMMARY_SCHEMA = (
    "monitor_id string, window_start timestamp, window_end timestamp, readings long, "
    "mean_signal double, peak_to_peak double, spikes long"
)


def monitor_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of 30 seconds or more in which a monitor sent nothing, to find
    loose leads and dead monitors."""
    return silence.monitor_silence(decode.timed(decode.parse_records(rec.read_records(spark, folder))))


def process_window(spark: SparkSession, folder: str) -> DataFrame:
    """The window extension point applied with ``window_summary``."""
    records = on_topics(_records(spark, folder), ICU_TOPIC)
    parsed = decode.timed(decode.parse_records(records))
    readings = distinct_positions(parsed.select(*POSITION, "monitor_id", "event_time", "ecg_signal"))
    return windows.process_window(readings, window_summary, WINDOW_SUMMARY_SCHEMA)
