"""Streaming jobs: watermark, late drops, restarts and agreement with batch."""

from collections import Counter

from tests import model
from tests.helpers import envelope, reading, records
from vitalstream.plans import streams
from vitalstream.sources.records import RECORD_SCHEMA
from vitalstream.streaming import jobs


def _landing_stream(spark, landing):
    return spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


def test_lateness_and_restart(spark, scratch_dir):
    # One monitor; each list lands as a file and runs once on one checkpoint
    # (readings made up for the test).
    files = [
        [(1, 2.5)],
        [(10, 0.7)],
        [(2, 3.0)],
        [(3, 3.5), (15, 2.2)],
        [(11, 3.9)],
        [(20, 2.9)],
    ]
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    emitted, late = [], []
    offset = 0
    for i, values in enumerate(files, 1):
        recs = records(spark, [envelope(reading(s, v)) for s, v in values], start_offset=offset)
        offset += len(values)
        recs.write.parquet(f"{landing}/file={i}")
        run = jobs.run_until_consumed(jobs.start_window_max(_landing_stream(spark, landing), work))
        late.append(run.late_rows)
        got = jobs.read_batches(spark, f"{work}/windows", jobs.WINDOW_SCHEMA).collect()
        emitted.append(sorted((r.start - 1704067200000, r.max_ecg_signal, r.readings) for r in got))
    assert emitted[0] == []
    assert emitted[1] == [(0, 2.5, 1)]
    assert emitted[2] == [(0, 2.5, 1)] and late[2] == 1
    assert emitted[3] == [(0, 2.5, 1)] and late[3] == 1
    assert emitted[4] == [(0, 2.5, 1)]
    assert emitted[5] == [(0, 2.5, 1), (10000, model.f32(3.9), 3)]


def test_alert_stream_equals_batch_on_closed_windows(spark, sf001):
    top = max(r["event_ms"] for r in model.readings(sf001, ("ICU_room",)) if r["event_ms"] is not None)
    want = {a for a in model.spike_alerts(sf001) if a[6] <= top}
    got = [tuple(r) for r in streams.spike_alerts_stream(spark, sf001).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_watermark_stream_equals_batch_on_closed_windows(spark, sf001):
    top = max(r["event_ms"] for r in model.readings(sf001, ("ICU_room",)) if r["event_ms"] is not None)
    want = {w for w in model.window_max(sf001) if w[2] <= top}
    assert {tuple(r) for r in streams.stream_watermark(spark, sf001).collect()} == want


def test_alert_landing_stream_equals_batch(spark, sf001):
    got = Counter(tuple(r) for r in streams.alert_jdbc_sink_stream(spark, sf001).collect())
    assert got == Counter(model.alert_sink(sf001))


def test_resume_emits_each_window_once(spark, sf001):
    resumed = [tuple(r)[:7] for r in streams.stream_resume(spark, sf001).collect()]
    keys = [(a[0], a[5]) for a in resumed]
    assert len(keys) == len(set(keys))
    single = {tuple(r) for r in streams.spike_alerts_stream(spark, sf001).collect()}
    # Splitting the input can only change windows touched by late readings.
    late_windows = {(r[3], r[5]) for r in model.late_readings(sf001)}
    differ = {(a[0], a[5]) for a in set(resumed) ^ single}
    assert differ <= late_windows


def _forget_commits(checkpoint):
    """Remove the commit markers so the next start re-runs committed batches,
    as after a crash between a sink write and its commit."""
    import os

    commits = os.path.join(checkpoint, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))


def test_replayed_batches_emit_nothing_twice(spark, sf001, scratch_dir):
    from vitalstream.plans.alert_storage import seeded_alert_table
    from vitalstream.sources.records import read_table, stream_records

    work = f"{scratch_dir}/alerts"
    jobs.run_until_consumed(jobs.start_spike_alerts(stream_records(spark, sf001), work))
    first = sorted(tuple(r) for r in jobs.read_batches(spark, f"{work}/alerts", jobs.ALERT_SCHEMA).collect())
    _forget_commits(f"{work}/checkpoints/alerts")
    jobs.run_until_consumed(jobs.start_spike_alerts(stream_records(spark, sf001), work))
    again = sorted(tuple(r) for r in jobs.read_batches(spark, f"{work}/alerts", jobs.ALERT_SCHEMA).collect())
    assert again == first
    topic = spark.read.parquet(f"{work}/topics").count()
    assert topic == len(first)

    land = f"{scratch_dir}/land"
    table = seeded_alert_table(spark, read_table(spark, sf001, "stored_alerts"), f"{land}/t")
    jobs.run_until_consumed(jobs.start_alert_landing(stream_records(spark, sf001, "alert_records"), table, land))
    stored_once = Counter(tuple(r) for r in table.read().collect())
    _forget_commits(f"{land}/checkpoints/alert_table")
    jobs.run_until_consumed(jobs.start_alert_landing(stream_records(spark, sf001, "alert_records"), table, land))
    assert Counter(tuple(r) for r in table.read().collect()) == stored_once


def test_one_large_file_is_decoded_by_several_tasks(spark, scratch_dir):
    # One file that holds all records (readings made up for the test); each task writes a file of its own.
    records(spark, [envelope(reading(s, 0.7)) for s in range(100)]).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    jobs.run_until_consumed(jobs.start_archive(_landing_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/work"))
    taken = spark.read.parquet(f"{scratch_dir}/work/intake")
    assert taken.count() == 100 and len(taken.inputFiles()) > 1
    files = jobs.read_batches(spark, f"{scratch_dir}/work/files", jobs.FILES_SCHEMA)
    assert [r.rows for r in files.collect()] == [60]
