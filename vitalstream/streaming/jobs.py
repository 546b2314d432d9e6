"""Structured Streaming versions of the jobs.

Jobs that window readings first take the topic in (``streaming.intake``): every
record is decoded once, and readings whose window has closed are set aside. All
jobs write through ``foreachBatch`` sinks that are idempotent per batch id: a
replayed micro-batch finds what its first attempt published (or, for the SQL
table, its windows already stored). Checkpoints keep read positions and window
state, so a stopped job resumes where it stopped.

Event time: a zero-delay watermark on ``event_time`` shared by all keys. A
window is emitted once, when the watermark reaches its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitalstream.config import ALERT_TOPIC, ALERT_TYPE, ALERT_WINDOW_MS, ARCHIVE_WINDOW_MS, ICU_TOPIC, SPIKE_THRESHOLD
from vitalstream.operators import alert_store, archive, validation
from vitalstream.operators.alerts import alert_json, peak_column
from vitalstream.operators.windows import ARRIVAL_ORDER
from vitalstream.sources.commits import exists, write_once
from vitalstream.sources.records import POSITION, on_topics
from vitalstream.sources.sql_tables import SqlTable
from vitalstream.sources.topics import write_kafka, write_topic_batch
from vitalstream.streaming.intake import LATE, accepted, closed_readings, start_intake, taken_in
from vitalstream.streaming.window_functions import process_closed_windows

# Progress entries that a query keeps, so that its counts cover all batches of a run.
PROGRESS_KEPT = 100_000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamJob:
    """Started queries, of which the first reads the topic, and the readings set aside as late."""

    queries: list[StreamingQuery]
    late: DataFrame | None = None


@dataclass
class StreamRun:
    """Outcome of running a streaming job until its input was consumed."""

    batches: int = 0
    input_rows: int = 0
    late_rows: int = 0
    progress: list = field(default_factory=list)


def run_until_consumed(job: StreamJob) -> StreamRun:
    """Wait for a job started with ``once`` and sum up its progress.

    ``late_rows`` counts the single readings that this run's batches set aside as late.
    """
    run = StreamRun()
    for number, query in enumerate(job.queries):
        _finish(query)
        for progress in query.recentProgress:
            run.batches += 1
            run.input_rows += 0 if number else progress.get("numInputRows", 0)
            run.progress.append(progress)
    batches = [progress["batchId"] for progress in job.queries[0].recentProgress]
    if job.late is not None and batches:
        run.late_rows = job.late.where(F.col("batch_id").between(min(batches), max(batches))).count()
    return run


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str, once: bool) -> StreamingQuery:
    df.sparkSession.conf.set("spark.sql.streaming.numRecentProgressUpdates", PROGRESS_KEPT)
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.queryName(f"{name}_{abs(hash(checkpoint)) % 10**8}").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """While it lasts, streaming queries start with a state store that may outgrow memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _start_on_readings(
    records: DataFrame,
    work_dir: str,
    topics: str | tuple[str, ...],
    length_ms: int,
    windows: Callable[[DataFrame], DataFrame],
    sink: Callable[[DataFrame, int], None],
    name: str,
    once: bool,
) -> StreamJob:
    """Start the intake of ``topics`` and a query over its accepted readings.

    With ``once`` the intake ends first, so that the windows see all of its readings.
    """
    spark = records.sparkSession
    reader = start_intake(records, work_dir, lambda *args: _start(*args, once), topics, length_ms)
    if once:
        _finish(reader)
    with state_on_disk(spark):
        query = _start(windows(accepted(spark, work_dir, topics)), sink, f"{work_dir}/checkpoints/{name}", name, once)
    return StreamJob([reader, query], taken_in(spark, work_dir, LATE))


def _start_on_closed_windows(
    records: DataFrame, work_dir: str, topics: str | tuple[str, ...], length_ms: int, sink: Callable[[DataFrame, int], None], once: bool
) -> StreamJob:
    """Start the intake of ``topics`` and give ``sink`` all readings of the windows that each micro-batch closes.

    A micro-batch that is run again gives the same readings again.
    """

    def close(spark: SparkSession, batch_id: int) -> None:
        sink(closed_readings(spark, work_dir, batch_id, topics, length_ms), batch_id)

    reader = start_intake(records, work_dir, lambda *args: _start(*args, once), topics, length_ms, then=close)
    if once:
        _finish(reader)
    return StreamJob([reader], taken_in(records.sparkSession, work_dir, LATE))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>`` (replaces a
    replayed batch's earlier attempt)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_metrics(spark: SparkSession, run: StreamRun, path: str) -> None:
    row = {"batches": run.batches, "input_rows": run.input_rows, "late_rows": run.late_rows}
    spark.createDataFrame([row]).write.mode("overwrite").json(path)


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Everything written by ``_write_batch`` under ``path`` (empty if none),
    or only what batches ``before`` a given one wrote."""
    try:
        rows = spark.read.schema(schema).parquet(path)
        return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- alerts


def windowed_alerts(readings: DataFrame, threshold: float = SPIKE_THRESHOLD, peak: str = "max", length_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """Streaming alerts from watermarked readings: one row per closed monitor window that spikes."""
    first = F.min_by(F.struct("patient_id", "room"), F.struct(*ARRIVAL_ORDER))
    stats = readings.groupBy("monitor_id", F.window("event_time", f"{length_ms} milliseconds")).agg(
        F.max("ecg_signal").alias("max_ecg_signal"), F.min("ecg_signal").alias("min_ecg_signal"), first.alias("first")
    )
    value = peak_column(peak)
    return stats.where(F.abs(value) > F.lit(threshold)).select(
        "monitor_id",
        F.col("first.patient_id").alias("patient_id"),
        F.col("first.room").alias("room"),
        F.lit(ALERT_TYPE).alias("alert_type"),
        value.alias("max_ecg_signal"),
        F.unix_millis(F.col("window.start")).alias("start"),
        F.unix_millis(F.col("window.end")).alias("end"),
    )


ALERT_SCHEMA = "monitor_id string, patient_id string, room string, alert_type string, max_ecg_signal double, start long, end long"


def start_spike_alerts(
    records: DataFrame,
    work_dir: str,
    topics: str | tuple[str, ...] = ICU_TOPIC,
    threshold: float = SPIKE_THRESHOLD,
    once: bool = True,
    kafka_servers: str | None = None,
) -> StreamJob:
    """Start the alert stream.

    Alerts go to ``work_dir/alerts`` and, as legacy JSON, to the alert topic
    in ``work_dir/topics`` (and to Kafka when ``kafka_servers`` is given).
    Late readings and undecodable records stay in ``work_dir/intake``
    (``intake.taken_in``). The Kafka sink is at-least-once: a replayed batch is
    rewritten in the topic store but may be sent to Kafka again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{work_dir}/alerts", batch_id)
        written = batch.sparkSession.read.parquet(f"{work_dir}/alerts/batch_id={batch_id}")
        write_topic_batch(alert_json(written), f"{work_dir}/topics", ALERT_TOPIC, f"stream-{batch_id}")
        if kafka_servers:
            write_kafka(alert_json(written).select("value"), kafka_servers, ALERT_TOPIC)

    alerts = partial(windowed_alerts, threshold=threshold)
    return _start_on_readings(records, work_dir, topics, ALERT_WINDOW_MS, alerts, sink, "alerts", once)


def alert_strip(key: tuple, readings: pd.DataFrame, threshold: float = SPIKE_THRESHOLD) -> pd.DataFrame | list:
    """Window function: every reading of a window that alerts, else nothing."""
    spikes = abs(readings["ecg_signal"].max()) > threshold
    return readings.assign(start=key[1].value // 1_000_000) if spikes else []


STRIP_SCHEMA = "monitor_id string, start long, partition int, offset long, event_time timestamp, ecg_signal double"


def start_window_function(
    records: DataFrame,
    work_dir: str,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | dict | list[dict]],
    schema: str,
    topics: str | tuple[str, ...] = ICU_TOPIC,
    length_ms: int = ALERT_WINDOW_MS,
    once: bool = True,
) -> StreamJob:
    """Run ``fn`` on every monitor window that closes; its rows go to ``work_dir/rows``.

    ``fn`` has the form that ``operators.windows.process_window`` takes, so a
    function written for tables runs on the live topic as it is.
    """

    def sink(readings: DataFrame, batch_id: int) -> None:
        rows = process_closed_windows(readings, fn, StructType.fromDDL(schema), length_ms=length_ms)
        write_once(rows, work_dir, f"{work_dir}/rows/batch_id={batch_id}")

    return _start_on_closed_windows(records, work_dir, topics, length_ms, sink, once)


def window_max_stream(readings: DataFrame, length_ms: int = ALERT_WINDOW_MS) -> DataFrame:
    """Closed monitor windows with signed max and distinct-reading count.

    Re-read copies are counted once by keeping the set of record positions in
    the window's state (bounded by one window of one monitor). A separate
    de-duplication step would drop out-of-order readings whose window is
    still open, which the window itself must accept.
    """
    stats = readings.groupBy("monitor_id", F.window("event_time", f"{length_ms} milliseconds")).agg(
        F.max("ecg_signal").alias("max_ecg_signal"),
        F.size(F.collect_set(F.struct(*POSITION))).cast("long").alias("readings"),
    )
    return stats.select(
        "monitor_id",
        F.unix_millis(F.col("window.start")).alias("start"),
        F.unix_millis(F.col("window.end")).alias("end"),
        "max_ecg_signal",
        "readings",
    )


WINDOW_SCHEMA = "monitor_id string, start long, end long, max_ecg_signal double, readings long"


def start_window_max(records: DataFrame, work_dir: str, once: bool = True) -> StreamJob:
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(F.col("monitor_id").isNotNull()), f"{work_dir}/windows", batch_id)

    return _start_on_readings(records, work_dir, ICU_TOPIC, ALERT_WINDOW_MS, window_max_stream, sink, "windows", once)


# ---------------------------------------------------------------- archive


FILES_SCHEMA = "object_name string, patient_id string, window_end timestamp, rows long, md5 string"
MONITOR_FILES_SCHEMA = "object_name string, monitor_id string, window_end timestamp, rows long"


def start_archive(records: DataFrame, work_dir: str, layout: str = "patient", once: bool = True) -> StreamJob:
    """Archive each key's minute as soon as the watermark closes it.

    Per micro-batch the objects of the closed minutes are written under
    ``work_dir/objects``; then ``work_dir/files`` lists them all at once, and
    ``archive.committed_rows`` reads what is listed. A batch that is run again
    after that leaves its files alone; one that was cut short writes the same files.
    """
    spec = archive.LAYOUTS[layout]

    def sink(readings: DataFrame, batch_id: int) -> None:
        if exists(readings.sparkSession, f"{work_dir}/files/batch_id={batch_id}"):
            return
        result = archive.run_archive(
            readings.sparkSession,
            readings,
            f"{work_dir}/batches/{uuid.uuid4().hex}",
            layout,
            objects_dir=f"{work_dir}/objects/{spec['bucket']}",
        )
        if result.manifest is not None:
            _write_batch(result.manifest, f"{work_dir}/manifest", batch_id)
        write_once(result.files, work_dir, f"{work_dir}/files/batch_id={batch_id}")

    return _start_on_closed_windows(records, work_dir, ICU_TOPIC, ARCHIVE_WINDOW_MS, sink, once)


# ---------------------------------------------------------------- validation


def start_validation(records: DataFrame, work_dir: str, topic: str = ICU_TOPIC, once: bool = True) -> StreamJob:
    """Validate messages continuously; findings, per-record status and the
    quarantine of failed and skipped records are appended per batch.

    The checks keep no state, so no record is ever too old. A copy of a record
    that arrives in a later batch adds no finding again; the report and the
    quarantine may hold such a copy twice and are made distinct when read.
    """
    checked = validation.message_checks(on_topics(records, topic))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = validation.only_bad_values(batch).persist()
        try:
            found = batch.select(*POSITION, F.inline("findings")).select(*validation.FINDING_COLUMNS).distinct()
            earlier = read_batches(batch.sparkSession, f"{work_dir}/findings", f"{FINDINGS_SCHEMA}, batch_id long", batch_id)
            findings = found.join(earlier.select(*POSITION).distinct(), POSITION, "left_anti")
            _write_batch(findings, f"{work_dir}/findings", batch_id)
            report = batch.select(*POSITION, "status", F.size("findings").cast("int").alias("findings"))
            _write_batch(report, f"{work_dir}/report", batch_id)
            bad = batch.where(F.col("status") != "processed").select(*POSITION, "value", "status")
            _write_batch(bad, f"{work_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return StreamJob([_start(checked, sink, f"{work_dir}/checkpoints/validation", "validation", once)])


FINDINGS_SCHEMA = "topic string, partition int, offset long, rule string, severity string, field string, detail string"


# ---------------------------------------------------------------- alert table


def start_alert_landing(records: DataFrame, table: SqlTable, work_dir: str, once: bool = True) -> StreamJob:
    """Land the alert topic into the SQL table continuously.

    Each batch appends the latest record of every window the table does not
    hold yet. The rows chosen for a batch are logged under its id before the
    append; a replayed batch re-uses its log and appends only what the table
    still lacks, so no window is stored twice.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = f"{work_dir}/appended/batch_id={batch_id}"
        if exists(spark, f"{log}/_SUCCESS"):
            chosen = spark.read.parquet(log)
        else:
            chosen_rows = alert_store.rows_to_append(alert_store.decode_alerts(batch), table.read())
            chosen_rows.write.mode("overwrite").parquet(log)
            chosen = spark.read.parquet(log)
        missing = alert_store.without_keys(chosen, table.read())
        staged = f"{work_dir}/staged/batch_id={batch_id}"
        missing.write.mode("overwrite").parquet(staged)
        table.append(spark.read.parquet(staged))

    return StreamJob([_start(records, sink, f"{work_dir}/checkpoints/alert_table", "alert_table", once)])
