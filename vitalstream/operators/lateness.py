"""Which readings a zero-delay event-time watermark drops as late.

A reading's watermark is the largest event time among readings that arrived
before it (arrival order: broker timestamp, partition, offset). The reading
is late when its window has already ended at that watermark.

The running maximum over the global arrival order is computed without a
single-partition window over them: arrival time is cut into hours and these into
chunks. Windows inside a chunk and inside an hour give the running maximum
there; only the table of hours is walked as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.config import ALERT_WINDOW_MS, SPIKE_THRESHOLD

HOUR_MS = 3_600_000
ARRIVAL = ("timestamp", "partition", "offset")


def prior_max_event_ms(readings: DataFrame, chunk_ms: int = 1000) -> DataFrame:
    """Add ``watermark_ms``: max event time (epoch ms) of earlier arrivals.

    ``readings`` needs ``timestamp``, ``partition``, ``offset`` and
    ``event_time``; null for the first arrival.
    """
    r = readings.withColumn("_event_ms", F.unix_millis("event_time")).withColumn(
        "_chunk", F.floor(F.unix_millis("timestamp") / F.lit(chunk_ms)).cast("long")
    )
    chunks = r.groupBy("_chunk").agg(F.max("_event_ms").alias("_chunk_max"))
    chunks = chunks.withColumn("_hour", F.floor(F.col("_chunk") * F.lit(chunk_ms) / F.lit(HOUR_MS)))
    in_hour = Window.partitionBy("_hour").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = chunks.groupBy("_hour").agg(F.max("_chunk_max").alias("_hour_max"))
    hours = hours.select("_hour", F.max("_hour_max").over(earlier_hours).alias("_before_hour"))
    before_chunk = chunks.withColumn("_before_in_hour", F.max("_chunk_max").over(in_hour)).join(hours, "_hour")
    before_chunk = before_chunk.select("_chunk", F.greatest("_before_in_hour", "_before_hour").alias("_before_chunk"))
    in_chunk = Window.partitionBy("_chunk").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_before_in_chunk", F.max("_event_ms").over(in_chunk))
    r = r.join(before_chunk, "_chunk", "left")
    watermark = F.greatest(F.col("_before_chunk"), F.col("_before_in_chunk"))
    return r.withColumn("watermark_ms", watermark).drop("_chunk", "_event_ms", "_before_chunk", "_before_in_chunk")


def late_readings(readings: DataFrame, length_ms: int = ALERT_WINDOW_MS, chunk_ms: int = 1000) -> DataFrame:
    """Readings whose window end is at or before their arrival watermark."""
    ms = F.unix_millis("event_time")
    start = ms - F.pmod(ms, F.lit(length_ms))
    w = prior_max_event_ms(readings.withColumn("start", start), chunk_ms)
    return w.where((F.col("start") + F.lit(length_ms)) <= F.col("watermark_ms"))


DELAYS_S = (0, 10, 30, 60, 300, 900)


def delay_costs(
    readings: DataFrame,
    delays_s: tuple[int, ...] = DELAYS_S,
    threshold: float = SPIKE_THRESHOLD,
    length_ms: int = ALERT_WINDOW_MS,
) -> DataFrame:
    """What each watermark delay costs: readings lost as late, alerts missed and false alerts.

    ``readings`` hold each record position once. All delays are judged in one
    pass: per monitor and window the maximum over all readings stands beside the
    maxima over those that each delay keeps.
    """
    ms = F.unix_millis("event_time")
    arrived = prior_max_event_ms(readings.withColumn("start", ms - F.pmod(ms, F.lit(length_ms))))
    end = F.col("start") + F.lit(length_ms)
    lost = {d: F.coalesce(end <= F.col("watermark_ms") - F.lit(d * 1000), F.lit(False)) for d in delays_s}
    windows = arrived.groupBy("monitor_id", "start").agg(
        F.max("ecg_signal").alias("peak"),
        *[F.max(F.when(~lost[d], F.col("ecg_signal"))).alias(f"peak_{d}") for d in delays_s],
        *[F.sum(lost[d].cast("long")).alias(f"lost_{d}") for d in delays_s],
    )
    alerts = lambda peak: F.coalesce(F.abs(F.col(peak)) > F.lit(threshold), F.lit(False))
    total = lambda x: F.coalesce(F.sum(x.cast("long")), F.lit(0))
    sums = windows.agg(
        *[
            F.struct(
                F.lit(d).alias("delay_s"),
                total(F.col(f"lost_{d}")).alias("lost_readings"),
                total(alerts("peak") & ~alerts(f"peak_{d}")).alias("missed_alerts"),
                total(~alerts("peak") & alerts(f"peak_{d}")).alias("false_alerts"),
            ).alias(f"cost_{d}")
            for d in delays_s
        ]
    )
    return sums.select(F.inline(F.array(*sums.columns)))
