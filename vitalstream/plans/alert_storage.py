"""Alert-topic decoding, envelopes, routing and the SQL alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.config import ALERT_TABLE
from vitalstream.operators import alert_review, alert_store, envelope
from vitalstream.operators.alerts import spike_alerts
from vitalstream.session import run_dir
from vitalstream.sources.records import read_records, read_table
from vitalstream.sources.sql_tables import SqlTable
from vitalstream.sources.tables import new_database
from vitalstream.sources.topics import read_topic, stable_batch_id, topic_text, write_topic_batch


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alert_store.decode_alerts(read_records(spark, folder, "alert_records"))


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed alert rows from all three alert-topic layouts."""
    return _alerts(spark, folder)


def alert_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded alerts wrapped in the registered alert envelope."""
    return envelope.alert_envelope(_alerts(spark, folder), read_table(spark, folder, "schema_fields"))


def encode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings wrapped in the registered reading envelope."""
    return envelope.encode_envelope(read_table(spark, folder, "ecg_samples"), read_table(spark, folder, "schema_fields"))


def route_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every reading envelope to its room's topic (value only) and
    read the written records back."""
    store = f"{run_dir(spark, 'route_by_room')}/topics"
    routed = envelope.routed_envelopes(read_table(spark, folder, "ecg_samples"), read_table(spark, folder, "schema_fields"))
    write_topic_batch(routed, store, F.col("topic"), stable_batch_id("route_by_room", folder))
    return topic_text(read_topic(spark, store))


def seeded_alert_table(spark: SparkSession, stored: DataFrame, location: str, name: str = ALERT_TABLE) -> SqlTable:
    """Register ``name`` as a catalog table at a new ``location`` holding
    ``stored``, in a database of its own: tables that exist are not touched."""
    stored.select(*SqlTable(spark, name, location=location).columns).write.parquet(location)
    own = f"{new_database(spark, f'{location}_database')}.{name}"
    return SqlTable(spark, own, location=location).ensure()


def alert_jdbc_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land alert-topic windows not stored yet into the alert table and
    return the appended rows."""
    work = run_dir(spark, "alert_jdbc_sink")
    table = seeded_alert_table(spark, read_table(spark, folder, "stored_alerts"), f"{work}/{ALERT_TABLE}")
    return land_new_alerts(spark, _alerts(spark, folder), table, f"{work}/appended")


def land_new_alerts(spark: SparkSession, alerts: DataFrame, table: SqlTable, appended_dir: str) -> DataFrame:
    """Append the latest alert of every window the table lacks.

    The rows to append are written to ``appended_dir`` first, so the table
    is not read and written by the same plan, and the returned rows are
    exactly those appended.
    """
    new = alert_store.rows_to_append(alerts, table.read())
    new.write.mode("overwrite").parquet(appended_dir)
    appended = spark.read.parquet(appended_dir)
    table.append(appended)
    return appended


def alert_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the alert topic into the alert table (latest record per window
    replaces stored rows) and return the whole table."""
    work = run_dir(spark, "alert_upsert")
    table = seeded_alert_table(spark, read_table(spark, folder, "stored_alerts"), f"{work}/{ALERT_TABLE}")
    table.replace(alert_store.merged_table(_alerts(spark, folder), table.read()))
    return table.read()


def alert_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alert rows whose window has a different latest record on the
    alert topic, for review before an upsert replaces them."""
    return alert_store.reconcile(_alerts(spark, folder), read_table(spark, folder, "stored_alerts"))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Adjoining spike windows of a monitor as one episode, so that staff see
    each event once."""
    return alert_review.alert_episodes(_alerts(spark, folder))


def spike_alert_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missed, unfounded and wrong alerts on the alert topic."""
    return alert_review.audit_alerts(spike_alerts(read_records(spark, folder)), _alerts(spark, folder))
