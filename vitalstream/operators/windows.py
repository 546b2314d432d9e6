"""Keyed tumbling event-time windows over readings.

Windows are epoch-aligned and half-open, ``[start, end)``. They are built with
``F.window`` so that the same transform runs on batch tables and on streams
with a watermark. Window aggregates shuffle once on ``(key, window)``; the
hot monitor is spread over its many windows, so no task holds more than one
key's window at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.config import ALERT_WINDOW_MS, ARCHIVE_WINDOW_MS, ICU_TOPIC
from vitalstream.functions.time import epoch_millis, utc_label
from vitalstream.operators.decode import parse_records, timed
from vitalstream.operators.sorted_groups import complete_groups
from vitalstream.session import ship_python_code
from vitalstream.sources.records import POSITION, distinct_positions, on_topics

# Arrival order of records on a topic; defines "first" and lateness.
ARRIVAL_ORDER = ("event_time", "partition", "offset")


def with_window(df: DataFrame, time_col: str = "event_time", length_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """Add ``start`` and ``end`` (epoch ms) of the tumbling window of ``time_col``.

    Batch jobs use plain arithmetic on epoch milliseconds; it is exact and
    cheaper than the window struct, which streams need for watermark eviction.
    """
    ms = F.col("_ms")
    return (
        df.withColumn("_ms", epoch_millis(F.col(time_col)))
        .withColumn("start", ms - F.pmod(ms, F.lit(length_ms)))
        .withColumn("end", F.col("start") + F.lit(length_ms))
        .drop("_ms")
    )


def topic_readings(records: DataFrame, topics=ICU_TOPIC) -> DataFrame:
    """Timed readings of the given topics (exact names), copies not removed."""
    return timed(parse_records(on_topics(records, topics)))


def tumbling_windows(
    records: DataFrame,
    key: str = "monitor_id",
    length_ms: int = ALERT_WINDOW_MS,
    topics=ICU_TOPIC,
) -> DataFrame:
    """Window of every distinct timed reading: position, key, start and end."""
    readings = distinct_positions(topic_readings(records, topics).select(*POSITION, key, "event_time"))
    return with_window(readings, "event_time", length_ms).select(*POSITION, key, "start", "end")


def window_stats(
    readings: DataFrame,
    key: str = "monitor_id",
    length_ms: int = ALERT_WINDOW_MS,
    order: Sequence[str] = ARRIVAL_ORDER,
    count_distinct_positions: bool = True,
) -> DataFrame:
    """Per key and window: signed max and min signal, reading count, and the
    patient and room of the first reading in ``order``.

    With ``count_distinct_positions`` the readings are first clustered by
    (key, window) so that dropping re-read copies and aggregating share one
    shuffle; max, min and first ignore copies, so without a count the
    aggregate runs with map-side partial aggregation instead.
    """
    w = with_window(readings, "event_time", length_ms)
    if count_distinct_positions:
        w = w.repartition(key, "start").dropDuplicates([key, "start", *POSITION])
    first = F.min_by(F.struct("patient_id", "room"), F.struct(*order))
    return w.groupBy(key, "start", "end").agg(
        F.max("ecg_signal").alias("max_ecg_signal"),
        F.min("ecg_signal").alias("min_ecg_signal"),
        F.count(F.lit(1)).alias("readings"),
        first.alias("first"),
    ).select(
        key,
        "start",
        "end",
        "max_ecg_signal",
        "min_ecg_signal",
        "readings",
        F.col("first.patient_id").alias("patient_id"),
        F.col("first.room").alias("room"),
    )


def window_max(records: DataFrame, topics=ICU_TOPIC) -> DataFrame:
    """Signed maximum and reading count per monitor and 10-second window."""
    stats = window_stats(topic_readings(records, topics))
    return stats.select("monitor_id", "start", "end", "max_ecg_signal", "readings")


def window_first(records: DataFrame, topics=ICU_TOPIC) -> DataFrame:
    """Patient and room of each monitor window's first reading."""
    readings = topic_readings(records, topics)
    w = with_window(readings, "event_time", ALERT_WINDOW_MS)
    first = F.min_by(F.struct("patient_id", "room"), F.struct(*ARRIVAL_ORDER))
    return w.groupBy("monitor_id", "start").agg(first.alias("first")).select(
        "monitor_id", "start", "first.patient_id", "first.room"
    )


def minute_windows(records: DataFrame, topics=ICU_TOPIC, length_ms: int = ARCHIVE_WINDOW_MS) -> DataFrame:
    """Patient-minute window and archive label of every distinct timed reading
    with a patient."""
    readings = topic_readings(records, topics).where(F.col("patient_id").isNotNull())
    readings = distinct_positions(readings.select(*POSITION, "patient_id", "event_time"))
    w = with_window(readings, "event_time", length_ms).select(
        *POSITION,
        "patient_id",
        F.timestamp_millis(F.col("start")).alias("window_start"),
        F.timestamp_millis(F.col("end")).alias("window_end"),
    )
    return w.withColumn("label", utc_label(F.col("window_end")))


def window_batches(records: DataFrame, topics=ICU_TOPIC, length_ms: int = ARCHIVE_WINDOW_MS) -> DataFrame:
    """All signals of each patient and minute, in arrival order.

    A minute holds at most one patient's readings for sixty seconds, so the
    gathered array is bounded by the sampling rate, not by the table.
    """
    readings = topic_readings(records, topics).where(F.col("patient_id").isNotNull())
    w = with_window(readings, "event_time", length_ms)
    w = w.repartition("patient_id", "start").dropDuplicates(["patient_id", "start", *POSITION])
    ordered = F.array_sort(F.collect_list(F.struct(*ARRIVAL_ORDER, "ecg_signal")))
    return w.groupBy("patient_id", "start", "end").agg(
        F.count(F.lit(1)).alias("readings"), ordered.alias("batch")
    ).select(
        "patient_id",
        F.timestamp_millis(F.col("end")).alias("window_end"),
        "readings",
        F.col("batch.ecg_signal").alias("signals"),
    )


def process_window(
    readings: DataFrame,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    key: str = "monitor_id",
    length_ms: int = ALERT_WINDOW_MS,
    time_col: str = "event_time",
) -> DataFrame:
    """Apply ``fn(key, window_readings)`` to every key and window.

    ``fn`` receives the grouping values ``(key, window_start, window_end)``
    and a pandas frame of the window's readings and returns zero or more rows
    of ``schema``: a pandas frame, a dict (one row) or a list of dicts.

    Readings are clustered by (key, window) with one shuffle and sorted within
    each partition; a single Arrow-batched Python pass then walks the sorted
    rows and calls ``fn`` once per window, carrying a window that straddles
    two batches over to the next. Memory is bounded by one batch plus one
    window, and no per-group round trip to the JVM is paid.
    """
    w = with_window(readings, time_col, length_ms).withColumn(
        "window_start", F.timestamp_millis("start")
    ).withColumn("window_end", F.timestamp_millis("end")).drop("start", "end")
    w = w.repartition(key, "window_start").sortWithinPartitions(key, "window_start")
    group_cols = [key, "window_start", "window_end"]
    out_schema = schema

    def as_frame(frames: list, records: list) -> pd.DataFrame:
        if records:
            frames = frames + [pd.DataFrame.from_records(records)]
        return pd.concat(frames, ignore_index=True)

    def run(batches):
        frames, records, size = [], [], 0
        for k, g in complete_groups(batches, group_cols):
            result = fn(k, g)
            if isinstance(result, dict):
                records.append(result)
            elif isinstance(result, list):
                records.extend(result)
            else:
                frames.append(result)
            size += len(g)
            if size >= 10_000:
                if frames or records:
                    yield as_frame(frames, records)
                frames, records, size = [], [], 0
        if frames or records:
            yield as_frame(frames, records)

    ship_python_code()
    return w.mapInPandas(run, out_schema)
