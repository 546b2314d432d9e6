"""Alert review, topic landing and archive upkeep against plain loops."""

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.conftest import folders
from vitalstream.operators import archive_upkeep
from vitalstream.plans import alert_storage, readings, streams
from vitalstream.sources.landing import land_records, landing_report
from vitalstream.sources.records import read_table


def latest_spikes(folder, ended=False):
    best = {}
    for part, off, ts, *alert in model.decoded_alerts(folder):
        if alert[3] == "VOLTAGE_SPIKE" and None not in (alert[0], alert[5]) and not (ended and alert[6] is None):
            key = (alert[0], alert[5])
            best[key] = max(best.get(key, ((),)), ((ts, part, off), alert), key=lambda x: x[0])
    return {k: v[1] for k, v in best.items()}


def label_of(event_ms):
    end = event_ms - event_ms % 60_000 + 60_000
    return (model.EPOCH + dt.timedelta(milliseconds=end)).strftime("%Y-%m-%d_%H-%M-%S")


@pytest.mark.parametrize("folder", folders())
def test_adjoining_alerts_form_episodes(spark, folder):
    groups = defaultdict(list)
    for a in latest_spikes(folder, ended=True).values():
        groups[a[0], a[1]].append((a[5], a[6], a[4]))
    want = set()
    for who, windows in groups.items():
        episodes = []
        for start, end, peak in sorted(windows, key=lambda w: w[0]):
            if not episodes or start > episodes[-1][1]:
                episodes.append([start, end, 0, []])
            episodes[-1][1] = max(episodes[-1][1], end)
            episodes[-1][2] += 1
            episodes[-1][3] += [] if peak is None else [peak]
        want |= {(*who, s, e, n, max(p, key=lambda x: (abs(x), x), default=None)) for s, e, n, p in episodes}
    got = [tuple(r) for r in alert_storage.alert_episodes(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", folders())
def test_audit_compares_topic_with_readings(spark, folder):
    due = {(a[0], a[5]): a[4] for a in model.spike_alerts(folder)}
    sent = {k: a[4] for k, a in latest_spikes(folder).items()}
    want = set()
    for key in due.keys() | sent.keys():
        status = "missed" if key not in sent else "unfounded" if key not in due else "match" if due[key] == sent[key] else "differs"
        want.add((*key, status, due.get(key), sent.get(key)))
    got = [tuple(r) for r in alert_storage.spike_alert_audit(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("folder", folders())
def test_landing_in_parts_equals_one_run(spark, folder, scratch_dir):
    offsets = defaultdict(set)
    for r in model.table(folder, "ecg_records"):
        offsets[r["topic"], r["partition"]].add(r["offset"])
    want = {(*k, len(o), min(o), max(o), max(o) - min(o) + 1 - len(o)) for k, o in offsets.items()}
    assert {tuple(r) for r in readings.topic_landing(spark, folder).collect()} == want
    records = read_table(spark, folder, "ecg_records")
    for part in ["offset % 3 = 1", "offset % 2 = 0", "true", "true"]:
        landed = land_records(spark, records.where(part), f"{scratch_dir}/landed")
    assert {tuple(r) for r in landing_report(landed).collect()} == want


@pytest.mark.parametrize("folder", folders())
def test_compaction_files_rows_under_their_own_day(spark, folder, scratch_dir):
    rows, sources = Counter(), defaultdict(set)
    for r in model.table(folder, "archived_readings"):
        wall = model.wall_ms(r["timestamp"])
        key = r["patient_id"], None if wall is None else (model.EPOCH + dt.timedelta(milliseconds=wall)).date()
        rows[key] += 1
        sources[key].add(r["object_name"])
    archived = read_table(spark, folder, "archived_readings")
    got = {(r[0], r[1]): (r[2], r[3]) for r in archive_upkeep.compact_by_day(spark, archived, f"{scratch_dir}/days").collect()}
    assert got == {k: (n, len(sources[k])) for k, n in rows.items()}
    written = spark.read.parquet(f"{scratch_dir}/days")
    assert written.select(F.input_file_name()).distinct().count() == len(got)
    assert written.select(*archived.columns).exceptAll(archived).isEmpty() and written.count() == archived.count()


@pytest.mark.parametrize("folder", folders())
def test_repair_copies_sound_objects(spark, folder, scratch_dir):
    damaged = {v[0] for v in model.verify(folder) if v[1] == "mismatch"}
    want = set()
    for o in model.table(folder, "archive_objects"):
        found = re.fullmatch(r"([^/]+)/\1_(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\.parquet", o["object_name"])
        if o["bucket"] != "ecg-parquet" or not found or o["object_name"] in damaged:
            continue
        label = o["object_name"][-27:-8]
        digest = hashlib.md5(o["content"]).hexdigest()
        side = f"{digest}  {o['object_name'].split('/')[1]}\n".encode()
        want.add((o["object_name"], len(o["content"]), digest, found[1], label, "ecg_signal"))
        want.add((o["object_name"] + ".md5", len(side), hashlib.md5(side).hexdigest(), found[1], label, "ecg_checksum"))
    objects = read_table(spark, folder, "archive_objects")
    got = [tuple(r) for r in archive_upkeep.repair_archive(spark, objects, f"{scratch_dir}/repair").collect()]
    assert len(got) == len(want) and set(got) == want


def test_restarted_archive_writes_each_file_once(spark, sf0001):
    stop = model.wall_ms(streams.ARCHIVE_STOP)
    rows = [r for r in model.distinct(model.readings(sf0001, (model.ICU,))) if r["event_ms"] is not None]
    first = max(r["event_ms"] for r in rows if r["ts"] < stop)
    last = max(r["event_ms"] for r in rows)
    want = Counter()
    for r in rows:
        end = r["event_ms"] - r["event_ms"] % 60_000 + 60_000
        late = r["ts"] >= stop and end <= first
        if r["patient_id"] is not None and end <= last and not late:
            want[f"{r['patient_id']}/{r['patient_id']}_{label_of(r['event_ms'])}.parquet", 1 if end <= first else 2] += 1
    got = [((r.object_name, r.run), r.rows) for r in streams.archive_stream_resume(spark, sf0001).collect()]
    assert len(got) == len(want) and dict(got) == want
