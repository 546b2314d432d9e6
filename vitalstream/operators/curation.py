"""One clean table of readings, and what is read off it.

Monitors resend messages, and ids and rooms arrive in several spellings. The clean
table holds every reading once, so that the tables built on it count nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.functions.time import window_start_millis
from vitalstream.operators.decode import timed
from vitalstream.sources.records import POSITION

ROOMS = ("ICU", "ICC")
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CURATED_COLUMNS = [*POSITION, "monitor_id", "patient_id", "room", "event_time", "ecg_signal", "lead", "sampling_rate", "copies"]


def trimmed(text: Column) -> Column:
    """The text without blanks (U+0020) at its ends."""
    return F.trim(text, F.lit(" "))


def curated(parsed: DataFrame) -> DataFrame:
    """Each timed reading of ``parse_records`` once, with the record that brought it first.

    Messages carry no id: records of a topic with equal bytes are one reading. Only
    a digest and the record's position take part in finding copies, so a message that
    is resent very often is reduced before the shuffle. The record's ``timestamp`` is kept.
    """
    readings = timed(parsed).select(
        *POSITION,
        "timestamp",
        F.sha2("value", 256).alias("_message"),
        F.translate(trimmed(F.col("monitor_id")), UPPER, LOWER).alias("monitor_id"),
        *[F.translate(trimmed(F.col(name)), LOWER, UPPER).alias(name) for name in ("patient_id", "room", "lead")],
        "event_time",
        "ecg_signal",
        "sampling_rate",
    )
    rest = ["monitor_id", "patient_id", "room", "lead", "event_time", "ecg_signal", "sampling_rate"]
    position = F.struct("timestamp", "partition", "offset")
    # Equal bytes decode alike, so the fields of any copy will do.
    distinct = readings.groupBy("topic", "_message", "timestamp", "partition", "offset").agg(F.first(F.struct(*rest)).alias("_fields"))
    once = distinct.groupBy("topic", "_message").agg(F.min(position).alias("_first"), F.count("*").alias("copies"), F.first("_fields").alias("_fields"))
    known = F.when(F.col("room").isin(*ROOMS), F.col("room"))
    return once.select("topic", "_first.partition", "_first.offset", "_first.timestamp", "_fields.*", "copies").withColumn("room", known)


def assignments(readings: DataFrame) -> DataFrame:
    """Which patient a monitor had from when to when, by event time.

    If a monitor has several readings at one time, the last to arrive decides. Runs
    of one patient are found within hours first, so that only a few rows of a busy
    monitor are left to be put in order as a whole.
    """
    arrival = F.struct("timestamp", *POSITION)
    known = readings.where(F.col("patient_id").isNotNull()).groupBy("monitor_id", "event_time").agg(F.max_by("patient_id", arrival).alias("patient_id"))

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Successive rows with the same patient as one row."""
        order = Window.partitionBy(*keys).orderBy("first_seen")
        begins = (F.col("patient_id") != F.lag("patient_id").over(order)).cast("int")
        numbered = rows.withColumn("_begins", begins).withColumn("_run", F.sum(F.coalesce("_begins", F.lit(1))).over(order))
        return numbered.groupBy(*keys, "_run", "patient_id").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_run")

    times = known.select("monitor_id", "patient_id", F.date_trunc("hour", "event_time").alias("_hour"), F.col("event_time").alias("first_seen"), F.col("event_time").alias("last_seen"))
    return runs(runs(times, ["monitor_id", "_hour"]).drop("_hour"), ["monitor_id"]).select("monitor_id", "patient_id", "first_seen", "last_seen")


PERIODS_MS = {"minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def trends(readings: DataFrame) -> DataFrame:
    """Each patient's signal by minute, hour and day (UTC), with exact medians."""
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.timestamp_millis(window_start_millis("event_time", ms)).alias("start")) for level, ms in PERIODS_MS.items()])
    known = readings.where(F.col("patient_id").isNotNull()).select("patient_id", "ecg_signal", F.inline(periods))
    signal = F.col("ecg_signal")
    return known.groupBy("patient_id", "level", "start").agg(
        F.count("*").alias("readings"),
        F.min(signal).alias("min_signal"),
        F.max(signal).alias("max_signal"),
        F.avg(signal).alias("mean_signal"),
        F.median(signal).alias("median_signal"),
    )
