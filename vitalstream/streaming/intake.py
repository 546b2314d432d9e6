"""Take topics in once: decode every record, and judge each reading when it arrives.

Streams that window readings do not read the topic itself. They read what the
intake has published: per micro-batch one folder that holds the timed readings,
the late ones and the records that do not decode, each kept apart.

**Clock.** Each topic has its own event time, the largest of its readings so far.
The intake's clock follows the slowest topic, so that a topic that lags loses
nothing. A topic that has sent no reading for ``idle_ms`` of broker time is idle
and does not hold the clock back. The clock never goes back.

**Late.** A reading is late if its window had ended by the clock when its
micro-batch began. Late readings are stored one by one, not only counted.

**Windows.** ``accepted`` gives the readings in time as a stream with one
watermark per topic; Spark's own watermark is the smallest of them. If there are
several topics, each batch also holds a heartbeat of each: a row without keys whose
event time is the topic's own, or the clock if the topic is idle. So Spark closes
exactly the windows that the clock has passed, also after a restart.

Jobs that need a window's readings themselves take them from ``closed_readings``.
What is published serves as their buffer: a reading is written once, and read again
when its window closes. The clock's log names the batches that open windows may need.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalstream.config import ALERT_WINDOW_MS
from vitalstream.functions.time import window_start_millis
from vitalstream.operators.decode import READING_COLUMNS, parse_records, reject_reason
from vitalstream.sources.commits import exists, make_folder, publish
from vitalstream.sources.records import POSITION, on_topics, spread_evenly

IDLE_MS = 30_000
READING, LATE, REJECT = "reading", "late", "reject"
INTAKE_SCHEMA = (
    "partition int, offset long, monitor_id string, patient_id string, room string, created string, ecg_signal double, "
    "lead string, sampling_rate int, event_time timestamp, timestamp timestamp, value binary, reason string, "
    "batch_id long, outcome string, topic string"
)
CLOCK_SCHEMA = "topic string, event_ms long, arrival_ms long, clock_ms long, open_batches map<long, long>"


def latest(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


@dataclass(frozen=True)
class Clock:
    """Largest event time and last arrival per topic, and the time up to which windows are closed.

    ``open_batches`` are the batches with readings of open windows, each with the end of its last window.
    """

    event_ms: dict[str, int | None]
    arrival_ms: dict[str, int]
    clock_ms: int | None = None
    open_batches: dict[int, int] = field(default_factory=dict)

    def advance(self, seen: dict[str, tuple[int, int]], first_arrival: int, idle_ms: int) -> tuple[Clock, list[str]]:
        """The clock after a batch that brought ``seen`` (largest event time and arrival
        per topic), and the topics that are idle then."""
        event_ms = {topic: latest(event, seen.get(topic, (None, None))[0]) for topic, event in self.event_ms.items()}
        arrival_ms = {topic: latest(self.arrival_ms.get(topic), seen.get(topic, (None, None))[1]) or first_arrival for topic in event_ms}
        newest = max(arrival_ms.values())
        idle = [topic for topic in event_ms if newest - arrival_ms[topic] >= idle_ms]
        active = [event_ms[topic] for topic in event_ms if topic not in idle]
        clock = self.clock_ms if None in active else latest(self.clock_ms, min(active))
        return replace(self, event_ms=event_ms, arrival_ms=arrival_ms, clock_ms=clock), idle

    def with_batch(self, batch_id: int, last_end: int) -> Clock:
        """The clock that also knows a batch's last window; batches without open windows are forgotten."""
        ends = self.open_batches | {batch_id: last_end}
        return replace(self, open_batches={n: end for n, end in ends.items() if self.clock_ms is None or end > self.clock_ms})


def read_clock(spark: SparkSession, work_dir: str, batch_id: int, topics: tuple[str, ...]) -> Clock:
    """The clock after batch ``batch_id``; before the first batch nothing is closed."""
    if batch_id < 0:
        return Clock(dict.fromkeys(topics), {})
    rows = spark.read.schema(CLOCK_SCHEMA).parquet(f"{work_dir}/clock/batch_id={batch_id}").collect()  # one row a topic
    arrival_ms = {r.topic: r.arrival_ms for r in rows if r.arrival_ms is not None}
    return Clock({r.topic: r.event_ms for r in rows}, arrival_ms, rows[0].clock_ms, rows[0].open_batches)


def judged(records: DataFrame, clock_ms: int | None, length_ms: int) -> DataFrame:
    """Decoded records with their outcome by a clock: reading, late or reject."""
    parsed = parse_records(records)
    reason = reject_reason(parsed)
    late = window_start_millis("event_time", length_ms) + F.lit(length_ms) <= F.lit(clock_ms).cast("long")
    outcome = F.when(reason.isNotNull(), REJECT).when(F.coalesce(late, F.lit(False)), LATE).otherwise(READING)
    return parsed.select(
        *READING_COLUMNS,
        "timestamp",
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reason"),
        outcome.alias("outcome"),
    )


def start_intake(
    records: DataFrame,
    work_dir: str,
    start,
    topics: str | tuple[str, ...],
    length_ms: int = ALERT_WINDOW_MS,
    idle_ms: int = IDLE_MS,
    then: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Start taking ``records`` in for windows of ``length_ms``.

    ``start`` starts a ``foreachBatch`` query from (stream, sink, checkpoint, name).
    A micro-batch is published with one rename under ``work_dir/intake``; one that
    is run again after that changes nothing. ``then`` is called with the session and
    the id of each published batch, again if the batch is run again.
    """
    topics = (topics,) if isinstance(topics, str) else tuple(topics)
    make_folder(records.sparkSession, f"{work_dir}/intake")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if not exists(batch.sparkSession, f"{work_dir}/intake/batch_id={batch_id}"):
            publish_batch(batch, batch_id)
        if then is not None:
            then(batch.sparkSession, batch_id)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_clock(spark, work_dir, batch_id - 1, topics)
        unpublished = f"{work_dir}/unpublished/{uuid.uuid4().hex}"
        rows = judged(spread_evenly(batch), before.clock_ms, length_ms)
        rows.write.partitionBy("outcome", "topic").parquet(unpublished)
        written = spark.read.schema(rows.schema).parquet(unpublished).where(F.col("outcome") != REJECT)
        arrived = F.unix_millis("timestamp")
        newest = written.groupBy("topic").agg(F.max(F.unix_millis("event_time")), F.max(arrived), F.min(arrived)).collect()  # one row a topic
        clock = before
        if newest:
            clock, idle = before.advance({r[0]: (r[1], r[2]) for r in newest}, min(r[3] for r in newest), idle_ms)
            last_ms = max(r[1] for r in newest)
            clock = clock.with_batch(batch_id, last_ms - last_ms % length_ms + length_ms)
            times = [(topic, READING, latest(event, clock.clock_ms if topic in idle else None)) for topic, event in clock.event_ms.items()]
            if len(topics) > 1:
                beats = spark.createDataFrame([x for x in times if x[2] is not None], "topic string, outcome string, ms long")
                beats = beats.select("topic", "outcome", F.timestamp_millis("ms").alias("event_time"))
                beats.write.mode("append").partitionBy("outcome", "topic").parquet(unpublished)
        log = [(topic, event, clock.arrival_ms.get(topic), clock.clock_ms, clock.open_batches) for topic, event in clock.event_ms.items()]
        spark.createDataFrame(log, CLOCK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/clock/batch_id={batch_id}")
        publish(spark, unpublished, f"{work_dir}/intake/batch_id={batch_id}")

    return start(on_topics(records, topics), take_in, f"{work_dir}/checkpoints/intake", "intake")


def accepted(spark: SparkSession, work_dir: str, topics: str | tuple[str, ...]) -> DataFrame:
    """The readings in time as a stream with a watermark on ``event_time``.

    Heartbeats are rows without keys. They must reach the window operator, so
    rows without a key are left out only behind it.
    """
    streams = [
        spark.readStream.schema(INTAKE_SCHEMA)
        .parquet(f"{work_dir}/intake")
        .where((F.col("outcome") == READING) & (F.col("topic") == topic))
        .select(*READING_COLUMNS)
        .withWatermark("event_time", "0 seconds")
        for topic in ((topics,) if isinstance(topics, str) else topics)
    ]
    union = streams[0]
    for stream in streams[1:]:
        union = union.union(stream)
    return union


def closed_readings(spark: SparkSession, work_dir: str, batch_id: int, topics: str | tuple[str, ...], length_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """All readings in time of the windows that the clock passed in one micro-batch.

    Only the batches that hold readings of windows open at that time are opened.
    Copies of a record are not removed.
    """
    topics = (topics,) if isinstance(topics, str) else tuple(topics)
    before, after = (read_clock(spark, work_dir, n, topics) for n in (batch_id - 1, batch_id))
    places = [f"{work_dir}/intake/batch_id={n}" for n in sorted({*before.open_batches, batch_id})]
    rows = spark.read.schema(INTAKE_SCHEMA).option("basePath", f"{work_dir}/intake").parquet(*places)
    end = window_start_millis("event_time", length_ms) + F.lit(length_ms)
    closed = end <= F.lit(after.clock_ms).cast("long")
    if before.clock_ms is not None:
        closed &= end > F.lit(before.clock_ms)
    return rows.where((F.col("outcome") == READING) & F.col("offset").isNotNull() & closed).select(*READING_COLUMNS)


def taken_in(spark: SparkSession, work_dir: str, outcome: str) -> DataFrame:
    """What the intake has published so far with one ``outcome``; a record position counts once."""
    rows = spark.read.schema(INTAKE_SCHEMA).parquet(f"{work_dir}/intake").where(F.col("outcome") == outcome)
    columns = [*POSITION, "value", "reason"] if outcome == REJECT else READING_COLUMNS
    return rows.where(F.col("offset").isNotNull()).groupBy(*columns).agg(F.min("batch_id").alias("batch_id"))
