"""Erasure of a patient and drift of the message format against plain loops."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.conftest import folders
from tests.helpers import records
from vitalstream.operators import drift, erasure
from vitalstream.plans import upkeep


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    for of, name in ((str, "string"), (int, "integer"), (float, "decimal"), (list, "array"), (dict, "object")):
        if isinstance(value, of):
            return name
    return "null"


@pytest.mark.parametrize("folder", folders())
def test_schema_drift(spark, folder):
    types = {}
    for f in sorted(model.table(folder, "schema_fields"), key=lambda f: f["position"]):
        if f["schema_name"] == "ecg_reading":
            types[f["field"]] = f["type"]
    seen, times = defaultdict(set), {}
    for r in model.table(folder, "ecg_records"):
        position = r["topic"], r["partition"], r["offset"]
        text = None if r["value"] is None else model.utf8(r["value"])
        try:
            payload = model.strict_json(text)["payload"]
        except (KeyError, TypeError, model.Invalid):
            continue
        if isinstance(payload, dict):
            times[position] = r["timestamp"]
            for key in types.keys() | payload.keys():
                seen[key, kind(payload[key]) if key in payload else "absent"].add(position)
    want = {(*k, types.get(k[0]), len(p), min(times[x] for x in p).timestamp(), max(times[x] for x in p).timestamp()) for k, p in seen.items()}
    got = upkeep.schema_drift(spark, folder).withColumns({c: F.unix_micros(c) / 1e6 for c in ("first_seen", "last_seen")})
    assert {tuple(r) for r in got.collect()} == want


def test_kinds_of_unusual_values(spark):
    # Made-up payloads.
    values = ['{"payload": {"a": 7.0, "A": 7, "b": 1e2, "c": 123456789012345678901234567890, "d e": null, "f": [1], "g": {"h": 1}, "": true}}', '{"payload": {}}', '{"payload": [1]}', "7", None]
    rows = drift.payload_kinds(records(spark, [None if v is None else v.encode() for v in values])).collect()
    got = {r.offset: {(e.field, e.kind) for e in r.entries} for r in rows}
    assert got == {0: {("a", "decimal"), ("A", "integer"), ("b", "decimal"), ("c", "integer"), ("d e", "null"), ("f", "array"), ("g", "object"), ("", "boolean")}, 1: set()}


@pytest.mark.parametrize("folder", folders())
def test_erased_patient(spark, folder):
    word = re.compile(rb"(?<![A-Za-z0-9])P00000001(?![A-Za-z0-9])")

    def parts(value):
        if isinstance(value, (dict, list, tuple)):
            items = value.items() if isinstance(value, dict) else value
            return [x for item in items for x in parts(item)]
        return [value.encode()] if isinstance(value, str) else [value] if isinstance(value, bytes) else []

    mine = lambda row: any(word.search(x) for value in row.values() for x in parts(value))
    tables = {name: model.table(folder, name) for name in upkeep.PATIENT_TABLES}
    named = {r["object_name"] for r in tables["archived_readings"] if mine(r)}
    want = set()
    for name, rows in tables.items():
        removed = sum(mine(r) or (name == "archive_objects" and r["object_name"] in named) for r in rows)
        want.add((name, removed, len(rows) - removed))
    assert {tuple(r) for r in upkeep.erase_patient(spark, folder).collect()} == want


def test_only_whole_ids_count(spark):
    rows = spark.createDataFrame([("P1",), ("xP1",), ("P12",), ("a P1.b",), ("p1",), (None,), ("éP1é",)], "text string")
    assert [r[0] for r in rows.where(erasure.names_patient(rows, "P1")).collect()] == ["P1", "a P1.b", "éP1é"]
