"""Alert-topic decoding and landing into the SQL alert table."""

from collections import Counter

import pytest

from tests import model
from tests.conftest import folders
from tests.helpers import records
from vitalstream.operators import alert_store
from vitalstream.plans import alert_storage
from vitalstream.sources.records import read_records, read_table
from vitalstream.sources.sql_tables import SqlTable


@pytest.mark.parametrize("folder", folders())
def test_decode_alerts_match_model(spark, folder):
    got = Counter(
        (r.partition, r.offset, model.ms(r.timestamp), r.monitor_id, r.patient_id, r.room, r.alert_type, r.max_ecg_signal, r.start, r.end)
        for r in alert_storage.decode_alerts(spark, folder).collect()
    )
    assert got == Counter(model.decoded_alerts(folder))


def test_numbers_in_text_fields_keep_their_json_text(spark):
    # Alerts made up for the test.
    alert = '{"monitor_id": 7.0, "patient_id": 12345678901234567890123, "room": 7, "alert_type": "x", "max_ecg_signal": 3}'
    legacy = '{"monitor_id": "m", "room": 1.0, "max_ecg_sinal": 3}'
    wrapped = '{"schema": {}, "payload": ' + alert + "}"
    decoded = alert_store.decode_alerts(records(spark, [v.encode() for v in (alert, wrapped, legacy)])).orderBy("offset")
    typed = ("7.0", "12345678901234567890123", "7")
    assert [tuple(r) for r in decoded.select("monitor_id", "patient_id", "room").collect()] == [typed, typed, ("m", "1.0", None)]


@pytest.mark.parametrize("folder", folders())
def test_sink_appends_only_new_windows_once(spark, folder, scratch_dir):
    appended = {tuple(r) for r in alert_storage.alert_jdbc_sink(spark, folder).collect()}
    assert appended == model.alert_sink(folder)
    # Running the sink again over the same input appends nothing.
    table = alert_storage.seeded_alert_table(spark, read_table(spark, folder, "stored_alerts"), f"{scratch_dir}/t")
    alerts = alert_store.decode_alerts(read_records(spark, folder, "alert_records"))
    first = alert_storage.land_new_alerts(spark, alerts, table, f"{scratch_dir}/a1").count()
    second = alert_storage.land_new_alerts(spark, alerts, table, f"{scratch_dir}/a2").count()
    assert first == len(model.alert_sink(folder)) and second == 0


@pytest.mark.parametrize("folder", folders())
def test_upsert_matches_model_and_is_idempotent(spark, folder, scratch_dir):
    got = Counter(tuple(r) for r in alert_storage.alert_upsert(spark, folder).collect())
    assert got == model.alert_upsert(folder)
    table = alert_storage.seeded_alert_table(spark, read_table(spark, folder, "stored_alerts"), f"{scratch_dir}/t")
    alerts = alert_store.decode_alerts(read_records(spark, folder, "alert_records"))
    table.replace(alert_store.merged_table(alerts, table.read()))
    once = Counter(tuple(r) for r in table.read().collect())
    table.replace(alert_store.merged_table(alerts, table.read()))
    assert Counter(tuple(r) for r in table.read().collect()) == once


def test_alert_envelope_payload_round_trip(spark, sf001):
    import json

    rows = {(r.partition, r.offset): json.loads(r.value) for r in alert_storage.alert_envelope(spark, sf001).collect()}
    decoded = {(r.partition, r.offset): r for r in alert_storage.decode_alerts(spark, sf001).collect()}
    assert rows.keys() == decoded.keys()
    for k, env in rows.items():
        assert [f["field"] for f in env["schema"]["fields"]] == alert_store.ALERT_COLUMNS
        assert env["payload"] == {c: decoded[k][c] for c in alert_store.ALERT_COLUMNS}


def test_jdbc_table_shape(spark, scratch_dir):
    t = SqlTable(spark, "alert_shape_check", location=f"{scratch_dir}/shape").ensure()
    assert t.read().columns == alert_store.ALERT_COLUMNS


@pytest.mark.parametrize("folder", folders())
def test_reconcile_lists_stored_rows_that_differ(spark, folder):
    latest = model.latest_alerts(folder)
    want = Counter()
    for s in model.stored(folder):
        t = latest.get((s[0], s[5]))
        if t is not None and (s[4] != t[4] or s[1] != t[1] or s[2] != t[2] or s[6] != t[6]):
            want[s] += 1
    got = Counter(tuple(r)[:7] for r in alert_storage.alert_table_reconcile(spark, folder).collect())
    assert got == want
