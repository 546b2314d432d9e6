"""A small, slow, plain-Python model of what each job returns.

It reads the same Parquet tables with pyarrow and applies the rules record by
record with the standard ``json`` module, so the Spark jobs can be compared
against an independent, obviously-correct implementation on small data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ICU = "ICU_room"
FIELDS = ["monitor_id", "patient_id", "room", "created", "ecg_signal", "lead", "sampling_rate"]
CREATED = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
DECIMAL = re.compile(r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$")
INTEGER = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1) // 1000


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


class Invalid(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _constant(name):
    raise Invalid(name)


def strict_json(text: str):
    """The document, or raise Invalid: one document, no NaN/Infinity, no
    repeated keys, white space around allowed."""
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, Invalid) as exc:
        raise Invalid(str(exc)) from exc


def utf8(value: bytes):
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def positions(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def wall_ms(text):
    if text is None or not CREATED.match(text):
        return None
    try:
        return ms(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError:
        return None


def event_ms(created):
    if created is None:
        return None
    w = wall_ms(created)
    if w is not None:
        return w
    if re.fullmatch(r"[0-9]+", created):
        n = int(created)
        return n if n <= 253402300799999 else None
    return None


def decode(value):
    """Decoded reading dict (without event time), or None when rejected."""
    if value is None:
        return None
    text = utf8(value)
    if text is None:
        return None
    try:
        doc = strict_json(text)
    except Invalid:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("payload"), dict):
        return None
    p = doc["payload"]
    if any(k not in p for k in FIELDS):
        return None
    out = {k: text_of(p[k]) for k in ("monitor_id", "patient_id", "room", "created", "lead")}
    if out["monitor_id"] is None:
        return None
    s = p["ecg_signal"]
    if isinstance(s, bool):
        sig = 1.0 if s else 0.0
    elif isinstance(s, (int, float)):
        sig = float(s)
    elif isinstance(s, str) and DECIMAL.match(s):
        sig = float(DECIMAL.match(s).group(1))
    else:
        return None
    if not math.isfinite(sig):
        return None
    try:
        sig = f32(sig)
    except OverflowError:
        return None
    if not math.isfinite(sig):
        return None
    out["ecg_signal"] = sig
    r = p["sampling_rate"]
    if isinstance(r, bool):
        return None
    if isinstance(r, (int, float)):
        rate = int(r)
    elif isinstance(r, str) and INTEGER.match(r):
        rate = int(INTEGER.match(r).group(1))
    else:
        return None
    if not -(2**31) <= rate < 2**31:
        return None
    out["sampling_rate"] = rate
    return out


def readings(folder, topics=None):
    """Decoded readings with event_ms; re-read copies kept."""
    rows = table(folder, "ecg_records")
    out = []
    for r in rows:
        if topics is not None and r["topic"] not in topics:
            continue
        d = decode(r["value"])
        if d is None:
            continue
        d.update(topic=r["topic"], partition=r["partition"], offset=r["offset"], ts=ms(r["timestamp"]))
        d["event_ms"] = event_ms(d["created"])
        out.append(d)
    return out


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def spike_alerts(folder, topics=(ICU,), peak="max", time="event", threshold=2.0):
    groups = defaultdict(list)
    for r in readings(folder, topics):
        t = r["event_ms"] if time == "event" else r["ts"]
        if t is None:
            continue
        groups[(r["monitor_id"], t - t % 10000)].append((t, r))
    out = set()
    for (m, start), rs in groups.items():
        if len(topics) > 1:
            first = min(rs, key=lambda x: (x[0], x[1]["topic"], x[1]["partition"], x[1]["offset"]))[1]
        else:
            first = min(rs, key=lambda x: (x[0], x[1]["partition"], x[1]["offset"]))[1]
        sig = [x[1]["ecg_signal"] for x in rs]
        if peak == "max":
            v = max(sig)
        else:
            v = max(sig, key=lambda s: (abs(s), s))
        if abs(v) > threshold:
            out.add((m, first["patient_id"], first["room"], "VOLTAGE_SPIKE", v, start, start + 10000))
    return out


def window_max(folder):
    groups = defaultdict(list)
    for r in distinct(readings(folder, (ICU,))):
        if r["event_ms"] is None:
            continue
        groups[(r["monitor_id"], r["event_ms"] - r["event_ms"] % 10000)].append(r)
    return {(m, s, s + 10000, max(x["ecg_signal"] for x in rs), len(rs)) for (m, s), rs in groups.items()}


def late_readings(folder):
    rs = [r for r in distinct(readings(folder, (ICU,))) if r["event_ms"] is not None]
    rs.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))
    wm = None
    out = set()
    for r in rs:
        start = r["event_ms"] - r["event_ms"] % 10000
        if wm is not None and start + 10000 <= wm:
            out.add((r["topic"], r["partition"], r["offset"], r["monitor_id"], r["event_ms"], start))
        wm = r["event_ms"] if wm is None else max(wm, r["event_ms"])
    return out


# ---------------------------------------------------------------- validation

BASIC = {"string": {"string"}, "int": {"integer", "boolean"}, "double": {"integer", "number", "boolean"}}
STRICT = {
    **BASIC,
    **{t: {"integer", "boolean"} for t in ("int8", "int16", "int32", "int64")},
    **{t: {"integer", "number", "boolean"} for t in ("float", "float32", "float64")},
    "boolean": {"boolean"},
}


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def json_text(v):
    return v if isinstance(v, str) else json.dumps(v)


def check_message(value, strict=False):
    """(findings, status): findings as (rule, severity, field) tuples."""
    if value is None:
        return [("V1", "INFO", None)], "skipped"
    text = utf8(value)
    if text is None:
        return [("V2", "ERROR", None)], "failed"
    try:
        doc = strict_json(text)
    except Invalid:
        return [("V3", "ERROR", None)], "failed"
    k = kind(doc)
    if k in ("integer", "number", "boolean", "null"):
        return [("V10", "ERROR", None)], "failed"
    if k in ("array", "string") or "schema" not in doc or "payload" not in doc:
        return [("V4", "INFO", None)], "processed"
    out = []
    schema, payload = doc["schema"], doc["payload"]
    if not isinstance(schema, dict):
        return [("V10", "ERROR", None)], "failed"
    if schema.get("type") != "struct" or not isinstance(schema.get("type"), str):
        out.append(("V5", "WARNING", None))
    fields = schema.get("fields", [])
    if not isinstance(fields, list) or not all(isinstance(f, dict) for f in fields):
        return out + [("V10", "ERROR", None)], "failed"
    for f in fields:
        if "name" in f and "field" not in f:
            out.append(("V6", "CRITICAL", json_text(f["name"])))
            break
    if not isinstance(payload, dict):
        return out + [("V10", "ERROR", None)], "failed"
    defs = {}
    for f in fields:
        if "field" in f:
            name = f["field"]
        elif "name" in f:
            name = f["name"]
        else:
            name = None
        name = None if name is None else json_text(name)
        defs[name] = f
    for name, f in defs.items():
        if name is None or name not in payload:
            out.append(("V7", "INFO" if f.get("optional") is True else "ERROR", name))
    extras = sorted(set(payload) - {n for n in defs if n is not None})
    if extras:
        out.append(("V8", "WARNING", ",".join(extras)))
    table_ = STRICT if strict else BASIC
    for name, f in defs.items():
        if name is None or name not in payload:
            continue
        t = f.get("type")
        if isinstance(t, str) and t in table_ and kind(payload[name]) not in table_[t]:
            out.append(("V9", "WARNING", name))
    return out, "processed"


def validation(folder, strict=False):
    findings = Counter()
    report = {}
    for r in positions(table(folder, "ecg_records")):
        if r["topic"] != ICU:
            continue
        found, status = check_message(r["value"], strict)
        pos = (r["topic"], r["partition"], r["offset"])
        for f in found:
            findings[(*pos, *f)] += 1
        report[pos] = (status, len(found))
    return findings, report


# ---------------------------------------------------------------- alerts


def decode_alert(value):
    if value is None:
        return None
    text = utf8(value)
    if text is None:
        return None
    try:
        doc = strict_json(text)
    except Invalid:
        return None
    if not isinstance(doc, dict):
        return None

    def num(v, cast):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return cast(v)

    if "max_ecg_sinal" in doc:
        o, legacy = doc, True
    elif "max_ecg_signal" in doc:
        o, legacy = doc, False
    elif "schema" in doc and isinstance(doc.get("payload"), dict) and "max_ecg_signal" in doc["payload"]:
        o, legacy = doc["payload"], False
    else:
        return None
    return (
        text_of(o.get("monitor_id")),
        text_of(o.get("room")) if legacy else text_of(o.get("patient_id")),
        None if legacy else text_of(o.get("room")),
        text_of(o.get("alert_type")),
        num(o.get("max_ecg_sinal" if legacy else "max_ecg_signal"), float),
        num(o.get("start"), int),
        num(o.get("end"), int),
    )


def decoded_alerts(folder):
    out = []
    for r in positions(table(folder, "alert_records")):
        a = decode_alert(r["value"])
        if a is not None:
            out.append((r["partition"], r["offset"], ms(r["timestamp"]), *a))
    return out


def latest_alerts(folder):
    best = {}
    for row in decoded_alerts(folder):
        part, off, ts = row[:3]
        alert = row[3:]
        key = (alert[0], alert[5])
        if key not in best or (ts, part, off) > best[key][0]:
            best[key] = ((ts, part, off), alert)
    return {k: v[1] for k, v in best.items()}


def stored(folder):
    return [
        (r["monitor_id"], r["patient_id"], r["room"], r["alert_type"], r["max_ecg_signal"], r["start"], r["end"])
        for r in table(folder, "stored_alerts")
    ]


def alert_sink(folder):
    keys = {(s[0], s[5]) for s in stored(folder)}
    return {a for k, a in latest_alerts(folder).items() if k not in keys}


def alert_upsert(folder):
    latest = latest_alerts(folder)
    kept = [s for s in stored(folder) if (s[0], s[5]) not in latest]
    return Counter(kept) + Counter(latest.values())


# ---------------------------------------------------------------- objects and lake


def checksums(folder):
    out = set()
    for o in {(r["bucket"], r["object_name"]): r for r in table(folder, "archive_objects")}.values():
        if o["object_name"].endswith(".parquet"):
            base = o["object_name"].rsplit("/", 1)[-1]
            digest = hashlib.md5(o["content"]).hexdigest()
            out.add((o["bucket"], o["object_name"], base, digest, f"{digest}  {base}\n"))
    return out


def verify(folder, bucket="ecg-parquet"):
    objs = {r["object_name"]: r for r in table(folder, "archive_objects") if r["bucket"] == bucket}
    data = {n: o for n, o in objs.items() if n.endswith(".parquet")}

    def parse(sidecar, base):
        text = utf8(sidecar["content"])
        if text is None:
            return None
        if text.endswith("\r\n"):
            text = text[:-2]
        elif text.endswith("\n"):
            text = text[:-1]
        m = re.fullmatch(r"([0-9a-fA-F]{32})  (.*)", text, flags=re.S)
        if m and m.group(2) == base:
            return m.group(1).lower()
        return None

    out = set()
    for name, o in data.items():
        folder_, _, base = name.rpartition("/")
        prefix = folder_ + "/" if folder_ else ""
        side = objs.get(name + ".md5") or objs.get(f"{prefix}tmp/{base}.md5")
        actual = hashlib.md5(o["content"]).hexdigest()
        if side is None:
            out.add((name, "missing", None, actual))
            continue
        exp = parse(side, base)
        if exp is None:
            out.add((name, "malformed", None, actual))
        else:
            out.add((name, "ok" if exp == actual else "mismatch", exp, actual))
    for name, s in objs.items():
        if not name.endswith(".parquet.md5"):
            continue
        direct = name[: -len(".md5")]
        m = re.fullmatch(r"(.*/)?tmp/([^/]*)\.md5", name)
        up = ((m.group(1) or "") + m.group(2)) if m else None
        if direct in data or (up is not None and up in data):
            continue
        out.add((name, "orphan", parse(s, direct.rsplit("/", 1)[-1]), None))
    return out


def label_and_key(name):
    m = re.search(r"(.{19})\.parquet$", name, flags=re.S)
    label = m.group(1) if m else None
    if "/" in name:
        key = name.split("/", 1)[0]
    else:
        m2 = re.fullmatch(r"(.*)_.{19}\.parquet", name, flags=re.S)
        key = m2.group(1) if m2 else None
    return label, key


def audit(folder):
    per = defaultdict(list)
    for r in table(folder, "archived_readings"):
        per[r["object_name"]].append(r)
    out = set()
    cols = ["monitor_id", "patient_id", "room", "timestamp", "ecg_signal", "lead", "sampling_rate", "object_name"]
    for name, rows in per.items():
        label, _ = label_and_key(name)
        try:
            lab = ms(dt.datetime.strptime(label, "%Y-%m-%d_%H-%M-%S")) if label else None
        except ValueError:
            lab = None

        def norm(v):
            return "NaN" if isinstance(v, float) and math.isnan(v) else v

        distinct_rows = {tuple(norm(r[c]) for c in cols) for r in rows}
        mis = 0
        for r in rows:
            t = wall_ms(r["timestamp"])
            if t is None or lab is None or not (lab - 60000 <= t < lab):
                mis += 1
        out.add((name, len(rows), len(distinct_rows), mis))
    return out
