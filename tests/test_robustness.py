"""Odd input that must not lose, move or delete data."""

import json
from collections import defaultdict

import pytest
from pyarrow.fs import FileSelector
from pyspark.sql import functions as F

from tests import model
from tests.helpers import envelope, reading, records
from vitalstream.functions.time import event_time_from_created
from vitalstream.operators.archive import verify_archive_checksums
from vitalstream.operators.decode import decode_readings
from vitalstream.operators.windows import process_window
from vitalstream.plans import alert_storage, alerting, readings, streams
from vitalstream.plans.alert_job import run_spike_alert_job
from vitalstream.sources.objects import filesystem, object_path, put
from vitalstream.sources.records import read_records, stream_records
from vitalstream.sources.topics import read_topic


def test_alerts_without_a_monitor_are_stored_once(spark, scratch_dir):
    row = "cast(null as string) monitor_id, 'p' patient_id, 'r' room, 'VOLTAGE_SPIKE' alert_type, 3.0D max_ecg_signal, 0L start, 10L end"
    alert = spark.range(1).selectExpr(*row.split(", "), "0 partition", "0L offset", "current_timestamp() timestamp")
    table = alert_storage.seeded_alert_table(spark, alert.limit(0), f"{scratch_dir}/t")
    added = [alert_storage.land_new_alerts(spark, alert, table, f"{scratch_dir}/{k}").count() for k in range(2)]
    assert added == [1, 0]


def test_objects_stay_in_their_folder(scratch_dir):
    assert [object_path("/base", x) for x in ("/x.parquet", "../x", "a/../../x", "/a//b")] == ["/base/%/x.parquet", "/base/%2E./x", "/base/a/%2E./%2E./x", "/base/%/a/%/b"]
    for root in (scratch_dir, f"file:{scratch_dir}", f"file://{scratch_dir}"):
        fs, base = filesystem(root)
        assert base == scratch_dir
        put(fs, object_path(base, "a/b"), b"x")
        assert [f.base_name for f in fs.get_file_info(FileSelector(f"{base}/a"))] == ["b"]


def test_numbers_in_text_fields_keep_their_json_text(spark):
    # Made-up rooms sent as numbers.
    rooms = [7, 7.0, 7.5, 100.0, 1e30, 10**25, 10**40, -0.0, True, None]
    got = decode_readings(records(spark, [envelope(reading(1, 0.5, room=room)) for room in rooms])).collect()
    assert {r.offset: None if r.room is None else json.loads(r.room) for r in got} == dict(enumerate(rooms))
    assert {r.offset: r.room for r in got if r.offset < 4} == {0: "7", 1: "7.0", 2: "7.5", 3: "100.0"}


def test_windows_may_give_no_rows(spark):
    rows = spark.range(25_000).selectExpr("cast(id % 3 as string) monitor_id", "timestamp_millis(id * 100) event_time", "1.0D ecg_signal")
    assert process_window(rows, lambda key, window: [], "n long").count() == 0
    some = process_window(rows, lambda key, window: {"n": len(window)}, "n long")
    assert some.agg(F.sum("n")).first()[0] == 25_000


def test_windows_with_a_null_key_stay_whole(spark):
    rows = spark.range(25_000).selectExpr("cast(null as string) monitor_id", "timestamp_millis(id % 1000) event_time")
    assert [r.n for r in process_window(rows, lambda key, window: {"n": len(window)}, "n long").collect()] == [25_000]


def test_digit_texts(spark):
    texts = ["0001772431200000", "1772431200000", "1772431200000\n", "9" * 30, "", "2026-03-02 06:00:00\n"]
    got = spark.createDataFrame([(t,) for t in texts], "created string").select(F.unix_millis(event_time_from_created("created")))
    assert [r[0] for r in got.collect()] == [1772431200000, 1772431200000, None, None, None, None]


@pytest.mark.parametrize("end,status", [("\n", "ok"), ("\r\n", "ok"), ("", "ok"), ("\n\n", "malformed")])
def test_sidecar_ends(spark, end, status):
    digest = "9dd4e461268c8034f5c8564e155c67a6"  # MD5 of the letter x
    rows = [("ecg-parquet", "p/a.parquet", b"x"), ("ecg-parquet", "p/a.parquet.md5", f"{digest}  a.parquet{end}".encode())]
    checked = verify_archive_checksums(spark.createDataFrame(rows * 2, "bucket string, object_name string, content binary"))
    assert [r.status for r in checked.collect()] == [status]


def test_alert_topic_of_odd_inputs(spark, scratch_dir):
    spike = lambda monitor: records(spark, [envelope(reading(1, 3.0, monitor=monitor))], start_offset=int(monitor[-1]))
    quiet = records(spark, [envelope(reading(1, 0.7))])
    for name, given in (("empty", quiet.limit(0)), ("quiet", quiet)):
        result = run_spike_alert_job(spark, given, f"{scratch_dir}/{name}")
        assert result.alerts.count() == read_topic(spark, result.alert_topic_store).count() == 0
    for monitor in ("monitor_1", "monitor_2", "monitor_1"):
        result = run_spike_alert_job(spark, spike(monitor), f"{scratch_dir}/both")
    assert read_topic(spark, result.alert_topic_store).count() == 2


def test_streams_read_tables_given_as_uris(spark, sf0001, scratch_dir):
    read_records(spark, sf0001).repartition(3).write.parquet(f"{scratch_dir}/ecg_records.parquet")
    plain = {tuple(r) for r in streams.stream_watermark(spark, scratch_dir).collect()}
    assert plain and {tuple(r) for r in streams.stream_watermark(spark, f"file://{scratch_dir}").collect()} == plain
    with pytest.raises(FileNotFoundError):
        stream_records(spark, f"{scratch_dir}/nothing")


def test_flatlines_and_silence_match_plain_loops(spark, sf001):
    icu = [r for r in model.distinct(model.readings(sf001, ("ICU_room",))) if r["event_ms"] is not None]
    windows = defaultdict(list)
    for r in icu:
        windows[r["monitor_id"], r["event_ms"] // 10_000 * 10_000].append(r["ecg_signal"])
    got = {(r.monitor_id, r.start) for r in alerting.flatline_alerts(spark, sf001).collect()}
    assert got == {k for k, signals in windows.items() if not any(signals)}
    times = defaultdict(set)
    for r in model.readings(sf001):
        if r["event_ms"] is not None:
            times[r["monitor_id"]].add(r["event_ms"])
    newest = max(map(max, times.values()))
    expected = set()
    for monitor, seen in times.items():
        seen = sorted(seen)
        expected |= {(monitor, a, b, b - a) for a, b in zip(seen, seen[1:]) if b - a >= 30_000}
        if newest - seen[-1] >= 30_000:
            expected.add((monitor, seen[-1], None, newest - seen[-1]))
    ms = lambda t: None if t is None else model.ms(t)
    assert {(r.monitor_id, ms(r.last_seen), ms(r.next_seen), r.silent_ms) for r in readings.monitor_silence(spark, sf001).collect()} == expected
