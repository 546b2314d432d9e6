"""The spike-alert batch job.

reading records -> decode once -> staged table (readings | rejects)
                -> window max/min (hash aggregate) -> alerting windows
                -> first reading of alerting windows only (semi join)
                -> alert table + legacy JSON records on the alert topic

Decoding (JSON parsing) is the costly step, so it runs once per record and
its narrow output is written to a staged table partitioned by outcome. The
staged table also cuts the lineage: a lost executor only re-runs the stage it
was in. Quarantined rejects keep their raw bytes for inspection and replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.config import ALERT_TOPIC, ALERT_TYPE, ALERT_WINDOW_MS, ICU_TOPIC, SPIKE_THRESHOLD
from vitalstream.operators.alerts import alert_json, peak_column
from vitalstream.operators.decode import READING_COLUMNS, parse_records, reject_reason
from vitalstream.operators.windows import ARRIVAL_ORDER, with_window
from vitalstream.sources.records import POSITION, distinct_positions, on_topics
from vitalstream.sources.topics import stable_batch_id, write_kafka, write_topic_batch

READING = "reading"
REJECT = "reject"


def stage_decoded(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Decode ``records`` once into a staged table; return (readings, rejects).

    ``readings`` are timed readings (copies of a record position kept; every
    window aggregate is either copy-insensitive or de-duplicates itself).
    ``rejects`` is one row per record position that is not a timed reading,
    with raw bytes and the reason.
    """
    parsed = parse_records(records)
    reason = reject_reason(parsed)
    outcome = F.when(reason.isNull(), F.lit(READING)).otherwise(F.lit(REJECT))
    staged = parsed.select(
        *READING_COLUMNS,
        "timestamp",
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reason"),
        outcome.alias("outcome"),
    )
    staged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = records.sparkSession
    table = spark.read.schema(staged.schema).parquet(path)  # also when nothing was written
    readings = table.where(F.col("outcome") == READING).select(*READING_COLUMNS, "timestamp")
    rejects = distinct_positions(table.where(F.col("outcome") == REJECT).select(*POSITION, "value", "reason"))
    return readings, rejects


def alerts_in_two_passes(
    spark: SparkSession,
    readings: DataFrame,
    work_dir: str,
    threshold: float = SPIKE_THRESHOLD,
    peak: str = "max",
    length_ms: int = ALERT_WINDOW_MS,
) -> DataFrame:
    """Alerts from staged readings, keeping the big aggregate hash-based.

    Pass 1 aggregates max and min per (monitor, window) with fixed-width
    buffers (HashAggregate with map-side partial aggregation) and writes the
    windows that alert. Pass 2 picks each alerting window's first reading
    from only the readings of those windows; Spark chooses the join from the
    size written. ``min_by`` then runs on a small input.
    """
    w = with_window(readings, "event_time", length_ms)
    stats = w.groupBy("monitor_id", "start", "end").agg(
        F.max("ecg_signal").alias("max_ecg_signal"), F.min("ecg_signal").alias("min_ecg_signal")
    )
    value = peak_column(peak)
    alerting = stats.where(F.abs(value) > F.lit(threshold)).select("monitor_id", "start", "end", value.alias("max_ecg_signal"))
    alerting.write.mode("overwrite").parquet(f"{work_dir}/alert_windows")
    alerting = spark.read.parquet(f"{work_dir}/alert_windows")
    keys = alerting.select("monitor_id", "start")
    first = F.min_by(F.struct("patient_id", "room"), F.struct(*ARRIVAL_ORDER))
    firsts = w.join(keys, ["monitor_id", "start"], "left_semi").groupBy("monitor_id", "start").agg(first.alias("first"))
    joined = alerting.join(firsts, ["monitor_id", "start"])
    return joined.select(
        "monitor_id",
        F.col("first.patient_id").alias("patient_id"),
        F.col("first.room").alias("room"),
        F.lit(ALERT_TYPE).alias("alert_type"),
        "max_ecg_signal",
        "start",
        "end",
    )


def input_digest(readings: DataFrame) -> str:
    """A text that tells inputs apart by their record positions, in any order."""
    position = F.xxhash64(*POSITION).cast("decimal(38,0)")
    return str(tuple(readings.select(*POSITION).distinct().agg(F.count("*"), F.sum(position)).first()))


@dataclass
class AlertJobResult:
    alerts: DataFrame
    rejects: DataFrame
    alert_topic_store: str


def run_spike_alert_job(
    spark: SparkSession,
    records: DataFrame,
    work_dir: str,
    topics=ICU_TOPIC,
    threshold: float = SPIKE_THRESHOLD,
    peak: str = "max",
    batch_id: str | None = None,
    kafka_servers: str | None = None,
) -> AlertJobResult:
    """Run the batch spike-alert job over ``records`` into ``work_dir``.

    Writes ``work_dir/staged`` (decoded readings and quarantine),
    ``work_dir/alerts`` (typed alerts) and appends the legacy JSON of every
    alert to ``ALERT_TOPIC`` in the topic store ``work_dir/topics``. A rerun
    with the same ``batch_id`` replaces its own records instead of adding
    them again. With ``kafka_servers`` the same records are also appended to
    the Kafka topic (needs the spark-sql-kafka package).
    """
    readings, rejects = stage_decoded(on_topics(records, topics), f"{work_dir}/staged")
    alerts = alerts_in_two_passes(spark, readings, work_dir, threshold, peak)
    alerts.write.mode("overwrite").parquet(f"{work_dir}/alerts")
    alerts = spark.read.parquet(f"{work_dir}/alerts")
    batch = batch_id or stable_batch_id("spike_alerts", topics, threshold, peak, input_digest(readings))
    store = f"{work_dir}/topics"
    write_topic_batch(alert_json(alerts), store, ALERT_TOPIC, batch)
    if kafka_servers:
        write_kafka(alert_json(alerts).select("value"), kafka_servers, ALERT_TOPIC)
    return AlertJobResult(alerts=alerts, rejects=rejects, alert_topic_store=store)
