"""Envelope encoding and room routing."""

import json

from tests import model
from vitalstream.plans import alert_storage


def test_encode_then_decode_gives_back_the_sample(spark, sf001):
    samples = model.table(sf001, "ecg_samples")
    rows = alert_storage.encode_envelope(spark, sf001).collect()
    assert len(rows) == len(samples)
    fields = [
        {k: v for k, v in (("field", r["field"]), ("type", r["type"]), ("optional", r["optional"])) if v is not None}
        for r in sorted((r for r in model.table(sf001, "schema_fields") if r["schema_name"] == "ecg_reading"), key=lambda r: r["position"])
    ]
    got = sorted(json.dumps(json.loads(r.value)["payload"], sort_keys=True) for r in rows)
    want = sorted(json.dumps({k: s[k] for k in model.FIELDS}, sort_keys=True) for s in samples)
    assert got == want
    for r in rows:
        env = json.loads(r.value)
        assert env["schema"] == {"type": "struct", "fields": fields}
        assert env["payload"]["monitor_id"] == r.monitor_id and env["payload"]["created"] == r.created


def test_route_by_room_topics(spark, sf001):
    rows = alert_storage.route_by_room(spark, sf001).collect()
    samples = model.table(sf001, "ecg_samples")
    assert len(rows) == len(samples)
    for r in rows:
        room = json.loads(r.value)["payload"]["room"]
        assert r.topic == f"{room if room is not None else 'None'}_room"
