"""The clean table and what is built on it, lake files and checksums, against plain loops."""

import hashlib
import math
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.conftest import folders
from vitalstream.operators import research
from vitalstream.plans import curating
from vitalstream.sources import lake_files

LOWER, UPPER = (str.maketrans({chr(a + k): chr(b + k) for k in range(26)}) for a, b in ((65, 97), (97, 65)))


def clean(folder):
    values = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in model.table(folder, "ecg_records")}
    groups = defaultdict(list)
    for r in model.distinct(model.readings(folder)):
        if r["event_ms"] is not None:
            groups[r["topic"], values[r["topic"], r["partition"], r["offset"]]].append(r)
    for copies in groups.values():
        r = dict(min(copies, key=lambda r: (r["ts"], r["partition"], r["offset"])), copies=len(copies))
        strip = lambda text, case: None if text is None else text.strip(" ").translate(case)
        r["monitor_id"] = strip(r["monitor_id"], LOWER)
        r.update({k: strip(r[k], UPPER) for k in ("patient_id", "room", "lead")})
        r["room"] = r["room"] if r["room"] in ("ICU", "ICC") else None
        yield r


@pytest.mark.parametrize("folder", folders())
def test_curated_readings(spark, folder):
    columns = ["topic", "partition", "offset", "monitor_id", "patient_id", "room", "event_ms", "ecg_signal", "lead", "sampling_rate", "copies"]
    got = curating.curated_readings(spark, folder).withColumn("event_time", F.unix_millis("event_time")).collect()
    assert Counter(map(tuple, got)) == Counter(tuple(r[c] for c in columns) for r in clean(folder))


@pytest.mark.parametrize("folder", folders())
def test_monitor_assignments(spark, folder):
    last = {}
    for r in sorted((r for r in clean(folder) if r["patient_id"] is not None), key=lambda r: (r["ts"], r["topic"], r["partition"], r["offset"])):
        last[r["monitor_id"], r["event_ms"]] = r["patient_id"]
    want = []
    for (monitor, time), patient in sorted(last.items()):
        if want and want[-1][:2] == [monitor, patient]:
            want[-1][3] = time
        else:
            want.append([monitor, patient, time, time])
    got = curating.monitor_assignments(spark, folder).select("monitor_id", "patient_id", F.unix_millis("first_seen"), F.unix_millis("last_seen"))
    assert sorted(map(list, got.collect())) == want


@pytest.mark.parametrize("folder", folders())
def test_patient_trends(spark, folder):
    signals = defaultdict(list)
    for r in clean(folder):
        if r["patient_id"] is not None:
            for level, ms in (("minute", 60_000), ("hour", 3_600_000), ("day", 86_400_000)):
                signals[r["patient_id"], level, r["event_ms"] // ms * ms].append(r["ecg_signal"])
    got = curating.patient_trends(spark, folder).withColumn("start", F.unix_millis("start")).collect()
    assert len(got) == len(signals)
    for r in got:
        x = signals[tuple(r[:3])]
        assert (r.readings, r.min_signal, r.max_signal, r.median_signal) == (len(x), min(x), max(x), statistics.median(x))
        assert math.isclose(r.mean_signal, statistics.fmean(x), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", folders())
def test_research_export_names_nobody(spark, folder):
    norm = lambda x: "NaN" if isinstance(x, float) and math.isnan(x) else x
    rows = {tuple(map(norm, r.values())): r for r in model.table(folder, "archived_readings")}
    first = {}
    for r in rows.values():
        if (time := model.wall_ms(r["timestamp"])) is not None:
            first[r["patient_id"]] = min(time, first.get(r["patient_id"], time))
    want = Counter()
    for r in rows.values():
        if (time := model.wall_ms(r["timestamp"])) is not None:
            want[r["patient_id"], (time - first[r["patient_id"]]) // 1000, norm(r["ecg_signal"]), r["lead"], r["sampling_rate"]] += 1
    # A made-up secret; the test may trace the subjects with it.
    archived = spark.read.parquet(f"{folder}/archived_readings.parquet")
    export = research.pseudonymous(archived, b"made up")
    names = {r.subject: r.patient_id for r in research.pseudonymous(archived.withColumn("lead", F.col("patient_id")), b"made up").select("subject", F.col("lead").alias("patient_id")).distinct().collect()}
    assert len(names) == len(set(names.values())) == len(first)
    assert Counter((names[r.subject], r.seconds, norm(r.ecg_signal), r.lead, r.sampling_rate) for r in export.collect()) == want
    assert "made up" not in export._jdf.queryExecution().toString()


def test_checksums_are_taken_in_pieces(spark, scratch_dir):
    data = {"a/x.parquet": b"made up" * 1000, "b c%2E/+y.parquet": b"x", "z.txt": b"no"}
    for name, content in data.items():
        path = Path(scratch_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    got = {tuple(r) for r in lake_files.stored_checksums(spark, scratch_dir, chunk=1000).collect()}
    assert got == {(name, len(x), hashlib.md5(x).hexdigest()) for name, x in data.items() if name.endswith(".parquet")}


def test_checksums_of_listed_places(spark, scratch_dir):
    Path(scratch_dir, "a").mkdir()
    Path(scratch_dir, "a", "x y%25.parquet").write_bytes(b"made up")
    places = spark.createDataFrame([("a/x y%25.parquet",), ("a/gone.parquet",)], "place string")
    got = {tuple(r) for r in lake_files.checksums_at(places, scratch_dir, chunk=3).collect()}
    assert got == {("a/x y%25.parquet", 7, hashlib.md5(b"made up").hexdigest()), ("a/gone.parquet", None, None)}
