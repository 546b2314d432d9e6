"""Topics taken in as streams: late readings, several topics, window functions, archive files."""

import hashlib
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import model
from tests.conftest import folders
from tests.helpers import envelope, reading, records
from vitalstream.operators import archive, decode
from vitalstream.plans import readings as reading_jobs
from vitalstream.plans import streams
from vitalstream.sources.objects import object_path, object_place
from vitalstream.sources.records import RECORD_SCHEMA
from vitalstream.streaming import intake, jobs

BASE = 1704067200000


def land(spark, folder, number, values, topic="ICU_room", at=0):
    """One more file of made-up readings (second, signal) on a topic, appended ``at`` seconds after its start."""
    recs = records(spark, [envelope(reading(s, v)) for s, v in values], topic, start_offset=100 * number)
    recs = recs.withColumn("timestamp", F.col("timestamp") + F.make_interval(secs=F.lit(at)))
    recs.write.mode("append").parquet(f"{folder}/landing")
    return spark.readStream.schema(RECORD_SCHEMA).parquet(f"{folder}/landing")


def summary(key, rows):
    return {"start": key[1].value // 1_000_000 - BASE, "signals": ",".join(f"{x:g}" for x in rows["ecg_signal"])}


def test_window_function_sees_each_closed_window_once_and_whole(spark, scratch_dir):
    files = [[(1, 1.0), (4, 2.0)], [(12, 3.0)], [(2, 9.0), (3, 9.0), (5, 9.0), (11, 4.0)], [(20, 5.0)]]
    rows, late = [], []
    for number, values in enumerate(files):
        stream = land(spark, scratch_dir, number, values)
        job = jobs.start_window_function(stream, f"{scratch_dir}/work", summary, "start long, signals string")
        late.append(jobs.run_until_consumed(job).late_rows)
        rows.append(sorted(map(tuple, jobs.read_batches(spark, f"{scratch_dir}/work/rows", "start long, signals string").collect())))
    # An event exactly at a window's end closes it; readings out of order in an open window count.
    assert rows == [[], [(0, "1,2")], [(0, "1,2")], [(0, "1,2"), (10_000, "4,3")]]
    assert late == [0, 0, 3, 0]
    kept = intake.taken_in(spark, f"{scratch_dir}/work", intake.LATE)
    assert sorted(r.offset for r in kept.collect()) == [200, 201, 202]


def test_lagging_topic_loses_nothing_and_idle_topic_delays_nothing(spark, scratch_dir):
    work, topics = f"{scratch_dir}/work", ("ICU_room", "ICC_room")

    def run(stream):
        late = jobs.run_until_consumed(jobs.start_spike_alerts(stream, work, topics)).late_rows
        return late, {r.start - BASE for r in jobs.read_batches(spark, f"{work}/alerts", jobs.ALERT_SCHEMA).collect()}

    land(spark, scratch_dir, 0, [(1, 3.0), (25, 0.7)])
    # The other topic is at second 2, so no window is closed yet.
    assert run(land(spark, scratch_dir, 1, [(2, 0.7)], "ICC_room")) == (0, set())
    assert run(land(spark, scratch_dir, 2, [(12, 4.0)], "ICC_room", at=5)) == (0, {0})
    # It sends nothing for 30 seconds of broker time: the first topic alone sets the pace.
    assert run(land(spark, scratch_dir, 3, [(41, 0.7)], at=60)) == (0, {0, 10_000})
    assert run(land(spark, scratch_dir, 4, [(13, 5.0), (14, 5.0)], "ICC_room", at=61)) == (2, {0, 10_000})


def strips(folder):
    """Readings behind each alert when the stream stops once, from a plain loop."""
    stop = model.wall_ms(streams.STRIP_STOP)
    rows = [r for r in model.distinct(model.readings(folder, (model.ICU,))) if r["event_ms"] is not None]
    first = max((r["event_ms"] for r in rows if r["ts"] < stop), default=None)
    last = max(r["event_ms"] for r in rows)
    windows = {}
    for r in rows:
        end = r["event_ms"] - r["event_ms"] % 10_000 + 10_000
        if end <= last and not (r["ts"] >= stop and first is not None and end <= first):
            windows.setdefault((r["monitor_id"], end - 10_000), []).append(r)
    spikes = {k: w for k, w in windows.items() if abs(max(r["ecg_signal"] for r in w)) > 2.0}
    return {(m, start, r["partition"], r["offset"], r["event_ms"], r["ecg_signal"]) for (m, start), w in spikes.items() for r in w}


@pytest.mark.parametrize("folder", folders())
def test_alert_strips_hold_every_reading_of_the_window(spark, folder):
    got = [tuple(r) for r in streams.alert_strip_stream(spark, folder).withColumn("event_time", F.unix_millis("event_time")).collect()]
    assert len(got) == len(set(got)) and set(got) == strips(folder)


@pytest.mark.parametrize("folder", folders())
def test_cost_of_watermark_delays(spark, folder):
    rows = [r for r in model.distinct(model.readings(folder, (model.ICU,))) if r["event_ms"] is not None]
    rows.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))

    def alerts(kept):
        peak = {}
        for r in kept:
            key = r["monitor_id"], r["event_ms"] // 10_000
            peak[key] = max(r["ecg_signal"], peak.get(key, -1e300))
        return {k for k, v in peak.items() if abs(v) > 2.0}

    want = set()
    for delay in (0, 10, 30, 60, 300, 900):
        kept, top = [], None
        for r in rows:
            if top is None or r["event_ms"] // 10_000 * 10_000 + 10_000 > top - delay * 1000:
                kept.append(r)
            top = r["event_ms"] if top is None else max(top, r["event_ms"])
        every, some = alerts(rows), alerts(kept)
        want.add((delay, len(rows) - len(kept), len(every - some), len(some - every)))
    assert {tuple(r) for r in reading_jobs.late_data_cost(spark, folder).collect()} == want


def test_no_readings_cost_nothing(spark):
    empty = spark.createDataFrame([], f"{RECORD_SCHEMA.simpleString()[7:-1].replace(':', ' ')}, monitor_id string, event_time timestamp, ecg_signal double")
    assert {tuple(r)[1:] for r in reading_jobs.lateness.delay_costs(empty).collect()} == {(0, 0, 0)}


@pytest.mark.parametrize("layout", ["patient", "monitor"])
def test_every_id_has_its_own_archive_file(spark, scratch_dir, layout):
    # Made-up ids that a file system would treat as the same place.
    ids = ["x", "/x", "x/", "..", "%2E%2E", ".", "a b+c"]
    recs = records(spark, [envelope(reading(1, 0.5 + k, monitor=x, patient=x)) for k, x in enumerate(ids)])
    result = archive.run_archive(spark, decode.timed(decode.parse_records(recs)), f"{scratch_dir}/work", layout)
    files = result.files.collect()
    assert len(files) == len(ids)
    for file in files:
        data = Path(object_path(result.objects_dir, file.object_name)).read_bytes()
        assert hashlib.md5(data).hexdigest() == file.md5
    key = archive.LAYOUTS[layout]["key"]
    rows = archive.committed_rows(spark, result.files, result.objects_dir)
    assert {(r[key], r.ecg_signal) for r in rows.collect()} == {(x, 0.5 + k) for k, x in enumerate(ids)}
    # Readers see only what is listed, though all files lie in the folder.
    some = result.files.where("rows = 1").limit(2)
    assert archive.committed_rows(spark, some, result.objects_dir).count() == 2
    places = result.files.select("object_name", object_place(F.col("object_name"))).collect()
    assert all(object_path("", name) == f"/{place}" for name, place in places)


def test_functions_may_return_frames_dicts_or_lists():
    from vitalstream.streaming.window_functions import frame_of

    for result in (pd.DataFrame({"b": [2], "a": [1]}), {"a": 1, "b": 2}, [{"a": 1, "b": 2}]):
        assert frame_of(result, ["a", "b"]).to_numpy().tolist() == [[1, 2]]
    assert frame_of([], ["a", "b"]).empty


def test_readings_wait_where_the_intake_put_them(spark, scratch_dir):
    work, topics = f"{scratch_dir}/work", ("ICU_room",)
    for number, values in enumerate([[(1, 1.0), (25, 2.0)], [(26, 3.0)], [(27, 4.0), (31, 5.0)], [(45, 6.0)]]):
        jobs.run_until_consumed(jobs.start_window_function(land(spark, scratch_dir, number, values), work, summary, "start long, signals string"))
    # Each batch names those that open windows still need; nothing else holds a copy of their readings.
    assert [sorted(intake.read_clock(spark, work, n, topics).open_batches) for n in range(4)] == [[0], [0, 1], [2], [3]]
    closed = [sorted(r.offset for r in intake.closed_readings(spark, work, n, topics).collect()) for n in range(4)]
    assert closed == [[0], [], [1, 100, 200], [201]]
    assert not (Path(work) / "checkpoints" / "intake" / "state").exists()


def test_groups_are_whole_across_batches():
    from vitalstream.operators.sorted_groups import complete_groups

    keys = ["a", "a", "b", None, None, "c"]
    rows = pd.DataFrame({"k": keys, "n": range(6)})
    for size in (1, 2, 4, 6):
        batches = [rows[at : at + size].reset_index(drop=True) for at in range(0, 6, size)]
        got = list(complete_groups(iter(batches), ["k"], with_keys=False))
        assert [list(group["n"]) for _, group in got] == [[0, 1], [2], [3, 4], [5]]
        assert all(list(group.columns) == ["n"] and list(group.index) == list(range(len(group))) for _, group in got)


def test_tables_of_groups_are_whole_across_batches():
    from vitalstream.operators.sorted_groups import complete_tables

    rows = pa.table({"k": ["a", "a", "b", None, None, "c", "c"], "j": [1, 1, 1, 1, 1, 1, 2], "n": range(7)})
    for size in (1, 2, 4, 7):
        got = list(complete_tables(iter(rows.to_batches(size)), ["k", "j"]))
        assert [(key, group["n"].to_pylist()) for key, group in got] == [(("a", 1), [0, 1]), (("b", 1), [2]), ((None, 1), [3, 4]), (("c", 1), [5]), (("c", 2), [6])]
    assert not list(complete_tables(iter(rows[:0].to_batches()), ["k", "j"]))


def test_one_large_row_group_is_decoded_by_all_tasks(spark, scratch_dir):
    values = [envelope(reading(k % 50, k / 1000)) for k in range(2000)]
    records(spark, values).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")  # several splits, of which one holds the row group
    try:
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch_dir}/landing")
        jobs.run_until_consumed(jobs.start_archive(stream, f"{scratch_dir}/work"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    taken = spark.read.parquet(f"{scratch_dir}/work/intake").groupBy(F.input_file_name()).count().collect()
    assert sum(file["count"] for file in taken) == 2000
    assert max(file["count"] for file in taken) < 500
