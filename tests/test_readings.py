"""Decoding, windows and alerts compared with the plain-Python model."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.conftest import folders
from tests.helpers import envelope, reading, records
from vitalstream.operators import alerts, decode, windows
from vitalstream.plans import alerting, readings
from vitalstream.sources import records as sources


def as_ms(ts):
    return None if ts is None else model.ms(ts)


@pytest.mark.parametrize("folder", folders())
def test_decode_readings_match_model(spark, folder):
    got = {
        (r.topic, r.partition, r.offset): (r.monitor_id, r.patient_id, r.room, r.created, r.ecg_signal, r.lead, r.sampling_rate, as_ms(r.event_time))
        for r in readings.decode_readings(spark, folder).collect()
    }
    want = {
        (r["topic"], r["partition"], r["offset"]): tuple(r[k] for k in model.FIELDS) + (r["event_ms"],)
        for r in model.distinct(model.readings(folder))
    }
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_rejects_and_timed_readings_partition_positions(spark, folder):
    rej = {(r.topic, r.partition, r.offset) for r in readings.reading_rejects(spark, folder).collect()}
    ok = {
        (r.topic, r.partition, r.offset)
        for r in readings.decode_readings(spark, folder).where(F.col("event_time").isNotNull()).collect()
    }
    every = {(r["topic"], r["partition"], r["offset"]) for r in model.table(folder, "ecg_records")}
    assert not rej & ok
    assert rej | ok == every
    assert readings.reading_rejects(spark, folder).where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("folder", folders())
def test_spike_alerts_match_model(spark, folder):
    got = {tuple(r) for r in alerting.spike_alerts(spark, folder).collect()}
    assert got == model.spike_alerts(folder)


@pytest.mark.parametrize("folder", folders())
def test_alert_variants_match_model(spark, folder):
    abs_peak = {tuple(r) for r in alerting.spike_alerts_abs_peak(spark, folder).collect()}
    assert abs_peak == model.spike_alerts(folder, peak="abs")
    rooms = {tuple(r) for r in alerting.spike_alerts_all_rooms(spark, folder).collect()}
    assert rooms == model.spike_alerts(folder, topics=("ICU_room", "ICC_room"))
    record_time = {tuple(r) for r in alerting.spike_alerts_record_time(spark, folder).collect()}
    assert record_time == model.spike_alerts(folder, time="record")
    # Every plain alert window is also an abs-peak alert window.
    plain = {(a[0], a[5]) for a in model.spike_alerts(folder)}
    assert plain <= {(a[0], a[5]) for a in abs_peak}


@pytest.mark.parametrize("folder", folders())
def test_window_max_and_filter_match_model(spark, folder):
    got = {tuple(r) for r in readings.window_max(spark, folder).collect()}
    want = model.window_max(folder)
    assert got == want
    spikes = {tuple(r) for r in readings.spike_filter(spark, folder).collect()}
    assert spikes == {(m, s, e, mx) for (m, s, e, mx, _) in want if abs(mx) > 2.0}


@pytest.mark.parametrize("folder", folders())
def test_late_readings_match_model(spark, folder):
    got = {
        (r.topic, r.partition, r.offset, r.monitor_id, as_ms(r.event_time), r.start)
        for r in readings.stream_late_drop(spark, folder).collect()
    }
    assert got == model.late_readings(folder)


def test_late_readings_with_small_chunks_agree(spark, sf001):
    from vitalstream.operators import lateness

    base = readings._timed_icu(spark, sf001)
    one = {tuple(r) for r in lateness.late_readings(base, chunk_ms=1000).select("offset", "partition").collect()}
    fine = {tuple(r) for r in lateness.late_readings(base, chunk_ms=7).select("offset", "partition").collect()}
    coarse = {tuple(r) for r in lateness.late_readings(base, chunk_ms=3_600_000).select("offset", "partition").collect()}
    assert one == fine == coarse


def test_idle_monitor_window_closed_by_others(spark, sf001):
    rows = readings.stream_idle_input(spark, sf001).collect()
    times = [r["event_ms"] for r in model.distinct(model.readings(sf001, ("ICU_room",))) if r["event_ms"] is not None]
    top = max(times)
    by_monitor = {}
    for r in model.distinct(model.readings(sf001, ("ICU_room",))):
        if r["event_ms"] is not None:
            by_monitor[r["monitor_id"]] = max(by_monitor.get(r["monitor_id"], -1), r["event_ms"])
    want = {(m, t - t % 10000, t - t % 10000 + 10000 <= top) for m, t in by_monitor.items()}
    assert {tuple(r) for r in rows} == want


def test_window_edges_threshold_and_float32(spark):
    # Hand cases: (seconds, signal) readings of one monitor (made up for the test).
    cases = [
        ([(0, 0.7), (9, 2.5), (10, 0.7)], {(0, 2.5)}),
        ([(1, 2.0)], set()),
        ([(1, -3.5), (2, 0.7)], set()),
        ([(1, -3.5), (2, -2.5)], {(0, -2.5)}),
        ([(1, 2.00000001)], set()),
        ([(1, 2.7)], {(0, 2.700000047683716)}),
        ([(1, 0.0)], set()),
    ]
    base = 1704067200000
    for values, want in cases:
        recs = records(spark, [envelope(reading(s, v)) for s, v in values])
        got = {(r.start - base, r.max_ecg_signal) for r in alerts.spike_alerts(recs).collect()}
        assert got == {(s * 1000, v) for s, v in want}, values


def test_decode_tolerant_conversions(spark):
    # Made-up payload variants for the test.
    values = [
        envelope(reading(1, "1.5")),
        envelope(reading(2, True)),
        envelope(reading(3, 1, sampling_rate=500.9)),
        envelope(reading(4, 0.7, sampling_rate="x")),
        envelope(reading(5, "NaN")),
        envelope(reading(6, 0.7, room=7)),
        envelope({k: v for k, v in reading(7, 0.7).items() if k != "lead"}),
        b'{"a":1} x',
        b"\xff\xfe",
        None,
        envelope(reading(8, 0.7, created="1704067208000")),
        envelope(reading(9, 0.7, created="2024-01-01T00:00:09Z")),
        envelope(reading(10, 0.7, created="9223372036854775807")),
        envelope(reading(11, 0.7, created="99999999999999999999")),
    ]
    got = {r.offset: r for r in decode.decode_readings(records(spark, values)).collect()}
    assert got[0].ecg_signal == 1.5
    assert got[1].ecg_signal == 1.0
    assert got[2].sampling_rate == 500
    assert 3 not in got and 4 not in got and 6 not in got
    assert got[5].room == "7"
    assert 7 not in got and 8 not in got and 9 not in got
    assert got[10].event_time == dt.datetime(2024, 1, 1, 0, 0, 8)
    assert got[11].event_time is None
    assert got[12].event_time is None and got[13].event_time is None
    rej = {r.offset: r.reason for r in decode.reading_rejects(records(spark, values)).collect()}
    assert rej[9] == decode.REASON_NULL_VALUE and rej[8] == decode.REASON_UTF8 and rej[7] == decode.REASON_JSON
    assert rej[11] == decode.REASON_TIME


def test_event_time_ignores_session_zone(spark):
    recs = records(spark, [envelope(reading(0, 0.7))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ms = [r[0] for r in decode.decode_readings(recs).select(F.unix_millis("event_time")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ms == [1704067200000]


def test_window_first_is_order_not_arrival(spark):
    # Same window; the earlier reading arrives second (made up for the test).
    values = [envelope(reading(5, 0.7, patient="P2", room="ICC")), envelope(reading(1, 0.7, patient="P1", room="ICU"))]
    got = windows.window_first(records(spark, values)).collect()
    assert [(r.patient_id, r.room) for r in got] == [("P1", "ICU")]


def test_alert_json_layout(spark, sf001):
    import json

    rows = alerting.alert_json(spark, sf001).collect()
    assert rows
    for r in rows:
        obj = json.loads(r.value)
        assert list(obj) == ["monitor_id", "alert_type", "max_ecg_sinal", "room", "start", "end"]
        assert obj["monitor_id"] == r.monitor_id and obj["start"] == r.start
        assert obj["alert_type"] == "VOLTAGE_SPIKE"


def test_two_pass_alerts_equal_single_pass_either_join(spark, sf001, scratch_dir):
    from vitalstream.plans.alert_job import alerts_in_two_passes, stage_decoded
    from vitalstream.sources.records import on_topics, read_records

    staged, _ = stage_decoded(on_topics(read_records(spark, sf001), "ICU_room"), f"{scratch_dir}/staged")
    want = model.spike_alerts(sf001)
    broadcast = {tuple(r) for r in alerts_in_two_passes(spark, staged, f"{scratch_dir}/a").collect()}
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        shuffled = {tuple(r) for r in alerts_in_two_passes(spark, staged, f"{scratch_dir}/b").collect()}
    finally:
        spark.conf.set(key, before)
    assert broadcast == shuffled == want


def test_process_window_summaries(spark, sf001):
    got = {(r.monitor_id, model.ms(r.window_start)): (r.readings, r.spikes) for r in readings.process_window(spark, sf001).collect()}
    want = {(m, s): (n, None) for (m, s, e, mx, n) in model.window_max(sf001)}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}


def test_alert_topic_sink_records(spark, sf001):
    import json

    rows = alerting.alert_topic_sink(spark, sf001).collect()
    assert {r.topic for r in rows} == {"ecg_signal_alert"}
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in rows)
    want = sorted(
        json.dumps(
            {"monitor_id": m, "alert_type": t, "max_ecg_sinal": v, "room": p, "start": s, "end": e}, sort_keys=True
        )
        for (m, p, _room, t, v, s, e) in model.spike_alerts(sf001)
    )
    assert got == want


def test_whole_records_meet_by_position_before_copies_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(sources, "RECORDS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("'ICU_room' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "cast(string(id) as binary) value")
    scan = sources.raw_record_scan(rows.union(rows))
    assert scan.rdd.getNumPartitions() == 20 and scan.count() == 1000
    plan = scan._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("REPARTITION_BY_NUM")[1]


def test_decoder_is_compiled(spark, capsys):
    # The JVM interprets generated methods of more than 8000 bytes. The reading is made up for the test.
    decode.parse_records(records(spark, [envelope(reading(1, 0.7))])).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
