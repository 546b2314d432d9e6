"""Streaming jobs over a folder of topic tables.

Each function streams a table (as a file source: every file that lands is a
new slice of the topic), runs the job with ``availableNow`` until the input
is consumed, and returns what its sinks wrote. On a live topic the same
``start_*`` functions run with a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.config import ALERT_TABLE, ROOM_TOPICS
from vitalstream.functions.time import utc_wall_time
from vitalstream.plans.alert_storage import seeded_alert_table
from vitalstream.session import run_dir
from vitalstream.sources.records import RECORD_SCHEMA, read_records, read_table, stream_records
from vitalstream.streaming import jobs

# Where the restarted archive stream is stopped: half a minute into a window (UTC).
ARCHIVE_STOP = "2026-03-02 09:00:30"
# Where the stream of alert strips is stopped: five seconds into a window (UTC).
STRIP_STOP = "2026-03-02 09:00:05"


def landed_in_two_parts(spark: SparkSession, folder: str, work: str, stop: str) -> Iterator[DataFrame]:
    """A stream over the records appended to the topics before ``stop`` (UTC), then over the rest too."""
    records = read_table(spark, folder, "ecg_records").select(*RECORD_SCHEMA.fieldNames())
    before = F.col("timestamp") < utc_wall_time(F.lit(stop))
    for part in (before, ~before):
        records.where(part).write.mode("append").parquet(f"{work}/landing")
        yield spark.readStream.schema(RECORD_SCHEMA).parquet(f"{work}/landing")


def spike_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The spike-alert job as a stream: closed windows' alerts, emitted once."""
    work = run_dir(spark, "spike_alerts_stream")
    run = jobs.run_until_consumed(jobs.start_spike_alerts(stream_records(spark, folder), work))
    jobs.write_metrics(spark, run, f"{work}/metrics")
    return jobs.read_batches(spark, f"{work}/alerts", jobs.ALERT_SCHEMA)


def spike_alerts_rooms_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The spike-alert stream over both room topics, each with its own watermark.

    A topic that lags behind loses no reading; one that has been silent for 30
    seconds holds no alert back.
    """
    work = run_dir(spark, "spike_alerts_rooms_stream")
    run = jobs.run_until_consumed(jobs.start_spike_alerts(stream_records(spark, folder), work, ROOM_TOPICS))
    jobs.write_metrics(spark, run, f"{work}/metrics")
    return jobs.read_batches(spark, f"{work}/alerts", jobs.ALERT_SCHEMA)


def alert_strip_stream(spark: SparkSession, folder: str, stop: str = STRIP_STOP) -> DataFrame:
    """Every reading behind each spike alert, delivered by a window function on the stream.

    The stream takes the records appended before ``stop`` (UTC), stops within a
    window, and resumes with the rest.
    """
    work = run_dir(spark, "alert_strip_stream")
    for number, stream in enumerate(landed_in_two_parts(spark, folder, work, stop), 1):
        run = jobs.run_until_consumed(jobs.start_window_function(stream, work, jobs.alert_strip, jobs.STRIP_SCHEMA))
        jobs.write_metrics(spark, run, f"{work}/metrics/run={number}")
    return jobs.read_batches(spark, f"{work}/rows", jobs.STRIP_SCHEMA)


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor windows emitted once the zero-delay watermark reaches their end."""
    work = run_dir(spark, "stream_watermark")
    run = jobs.run_until_consumed(jobs.start_window_max(stream_records(spark, folder), work))
    jobs.write_metrics(spark, run, f"{work}/metrics")
    return jobs.read_batches(spark, f"{work}/windows", jobs.WINDOW_SCHEMA)


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The checksummed patient archive, writing each minute once it closes."""
    work = run_dir(spark, "archive_stream")
    run = jobs.run_until_consumed(jobs.start_archive(stream_records(spark, folder), work))
    jobs.write_metrics(spark, run, f"{work}/metrics")
    return jobs.read_batches(spark, f"{work}/files", jobs.FILES_SCHEMA)


def archive_stream_resume(spark: SparkSession, folder: str, stop: str = ARCHIVE_STOP) -> DataFrame:
    """Stop the patient archive stream in mid-minute and restart it.

    Records appended to the topic before ``stop`` (UTC) are the first run's
    input, the rest the second's. Returns every file with the run that wrote it.
    """
    work = run_dir(spark, "archive_stream_resume")
    last_batches = []
    for number, stream in enumerate(landed_in_two_parts(spark, folder, work, stop), 1):
        run = jobs.run_until_consumed(jobs.start_archive(stream, work))
        jobs.write_metrics(spark, run, f"{work}/metrics/run={number}")
        files = spark.read.schema(f"{jobs.FILES_SCHEMA}, batch_id long").parquet(f"{work}/files")
        last_batches.append(files.agg(F.max("batch_id")).first()[0])
    run_number = F.when(F.col("batch_id") <= F.lit(last_batches[0]), 1).otherwise(2)
    return files.withColumn("run", run_number).drop("batch_id")


def archive_by_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flat monitor archive, writing each monitor's minute once it closes."""
    work = run_dir(spark, "archive_by_monitor_stream")
    run = jobs.run_until_consumed(jobs.start_archive(stream_records(spark, folder), work, "monitor"))
    jobs.write_metrics(spark, run, f"{work}/metrics")
    return jobs.read_batches(spark, f"{work}/files", jobs.MONITOR_FILES_SCHEMA)


def validation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message validator as a stream; returns all findings written."""
    work = run_dir(spark, "validation_stream")
    jobs.run_until_consumed(jobs.start_validation(stream_records(spark, folder), work))
    return jobs.read_batches(spark, f"{work}/findings", jobs.FINDINGS_SCHEMA)


def alert_jdbc_sink_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the alert topic into the alert table continuously; returns the
    rows appended."""
    work = run_dir(spark, "alert_jdbc_sink_stream")
    table = seeded_alert_table(spark, read_table(spark, folder, "stored_alerts"), f"{work}/{ALERT_TABLE}")
    jobs.run_until_consumed(jobs.start_alert_landing(stream_records(spark, folder, "alert_records"), table, work))
    return jobs.read_batches(spark, f"{work}/appended", jobs.ALERT_SCHEMA)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop and restart the alert stream from its checkpoint.

    The reading records are split at the median broker time into two slices
    that land one after the other in a landing folder; the alert stream runs
    once per slice on one checkpoint. Returns the alerts of both runs with
    the run that emitted them; windows open at the stop are completed by the
    second run from the restored state.
    """
    work = run_dir(spark, "stream_resume")
    records = read_records(spark, folder)
    cut = records.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5).alias("cut"))
    marked = records.withColumn("_k", F.lit(1)).join(F.broadcast(cut.withColumn("_k", F.lit(1))), "_k")
    landing = f"{work}/landing"
    out = []
    for run_no, part in enumerate([F.unix_micros("timestamp") <= F.col("cut"), F.unix_micros("timestamp") > F.col("cut")], 1):
        marked.where(part).select(*RECORD_SCHEMA.fieldNames()).write.parquet(f"{landing}/slice={run_no}")
        stream = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        jobs.run_until_consumed(jobs.start_spike_alerts(stream, work))
        out.append(run_no)
    alerts = spark.read.parquet(f"{work}/alerts")
    return alerts.select(*[c for c in alerts.columns if c != "batch_id"], F.col("batch_id"))
