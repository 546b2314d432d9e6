"""Window assignment, window batches, topic text and event time against the model."""

import datetime as dt

import pytest

from tests import model
from tests.conftest import folders
from vitalstream.plans import readings


def icu_timed(folder):
    return [r for r in model.distinct(model.readings(folder, ("ICU_room",))) if r["event_ms"] is not None]


def label_of(end_ms):
    return dt.datetime.fromtimestamp(end_ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d_%H-%M-%S")


@pytest.mark.parametrize("folder", folders())
def test_tumbling_windows(spark, folder):
    got = {tuple(r) for r in readings.tumbling_10s(spark, folder).collect()}
    want = {
        (r["topic"], r["partition"], r["offset"], r["monitor_id"], r["event_ms"] - r["event_ms"] % 10000, r["event_ms"] - r["event_ms"] % 10000 + 10000)
        for r in icu_timed(folder)
    }
    assert got == want
    minutes = {
        (r.topic, r.partition, r.offset, r.patient_id, model.ms(r.window_start), model.ms(r.window_end), r.label)
        for r in readings.tumbling_1m(spark, folder).collect()
    }
    want_m = set()
    for r in icu_timed(folder):
        if r["patient_id"] is None:
            continue
        start = r["event_ms"] - r["event_ms"] % 60000
        want_m.add((r["topic"], r["partition"], r["offset"], r["patient_id"], start, start + 60000, label_of(start + 60000)))
    assert minutes == want_m


@pytest.mark.parametrize("folder", folders())
def test_window_batches(spark, folder):
    got = {(r.patient_id, model.ms(r.window_end)): (r.readings, list(r.signals)) for r in readings.window_batches(spark, folder).collect()}
    groups = {}
    for r in icu_timed(folder):
        if r["patient_id"] is None:
            continue
        end = r["event_ms"] - r["event_ms"] % 60000 + 60000
        groups.setdefault((r["patient_id"], end), []).append(r)
    want = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["event_ms"], r["partition"], r["offset"]))
        want[k] = (len(rs), [r["ecg_signal"] for r in rs])
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_window_first(spark, folder):
    got = {(r.monitor_id, r.start): (r.patient_id, r.room) for r in readings.window_first(spark, folder).collect()}
    groups = {}
    for r in model.readings(folder, ("ICU_room",)):
        if r["event_ms"] is None:
            continue
        k = (r["monitor_id"], r["event_ms"] - r["event_ms"] % 10000)
        o = (r["event_ms"], r["partition"], r["offset"])
        if k not in groups or o < groups[k][0]:
            groups[k] = (o, (r["patient_id"], r["room"]))
    assert got == {k: v[1] for k, v in groups.items()}


@pytest.mark.parametrize("folder", folders())
def test_topic_source_text(spark, folder):
    got = {(r.partition, r.offset): (model.ms(r.timestamp), r.value) for r in readings.topic_source(spark, folder).collect()}
    want = {}
    for r in model.positions(model.table(folder, "ecg_records")):
        if r["topic"] == "ICU_room":
            text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            want[(r["partition"], r["offset"])] = (model.ms(r["timestamp"]), text)
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_event_time_rows(spark, folder):
    got = {(r.topic, r.partition, r.offset): (r.created, None if r.event_time is None else model.ms(r.event_time)) for r in readings.event_time(spark, folder).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): (r["created"], r["event_ms"]) for r in model.distinct(model.readings(folder))}
    assert got == want
