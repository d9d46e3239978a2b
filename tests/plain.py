"""Plain-Python statements of the job's rules, used to check the Spark plans row by row.

They read whole tables into memory and loop over rows, which is only meant for small test inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -2**31, 2**31 - 1
WS = " \t\r\n"


class _Int(str):
    pass


class _Float(str):
    pass


class _Pairs(list):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _decoder():
    return json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=_Int, parse_float=_Float,
                            parse_constant=_reject_constant)


def decode_payload(raw: bytes | None):
    """(value, reason) for a message payload; reason is None when valid."""
    if raw is None:
        return None, "null"
    if raw.strip(WS.encode()) == b"":
        return None, "empty"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_object"
    s = text.lstrip(WS)
    if not s.startswith("{"):
        return None, "not_object"
    try:
        obj, _ = _decoder().raw_decode(s)
    except (ValueError, RecursionError):
        return None, "not_object"
    values = [v for k, v in obj if k == "value"]
    if not values:
        return None, "missing_value"
    if len(values) > 1:
        return None, "bad_value"
    v = values[0]
    if v is None:
        return None, "missing_value"
    if isinstance(v, _Int) and INT_MIN <= int(v) <= INT_MAX:
        return int(v), None
    return None, "bad_value"


def decode_body(body: str | None):
    """The four response fields of a body, or None when it does not decode."""
    if body is None or body.strip(WS) == "":
        return None
    try:
        obj = _decoder().decode(body)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, _Pairs):
        return None
    d = dict(obj)
    if any([k for k, _ in obj].count(name) != 1 for name in
           ("someIntData1", "someIntData2", "someStringData1", "someStringData2")):
        return None
    out = []
    for name in ("someIntData1", "someIntData2"):
        v = d.get(name)
        if not isinstance(v, _Int) or not INT_MIN <= int(v) <= INT_MAX:
            return None
        out.append(int(v))
    for name in ("someStringData1", "someStringData2"):
        v = d.get(name)
        if not isinstance(v, str) or isinstance(v, (_Int, _Float)):
            return None
        out.append(str(v))
    return tuple(out)


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def read_rows(folder: str, name: str) -> list[dict]:
    """A table's rows as dicts, with timestamps as naive UTC datetimes (as Spark returns them)."""
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [{k: _naive_utc(v) for k, v in r.items()} for r in rows]


def distinct_records(folder: str) -> list[dict]:
    seen = {}
    for r in read_rows(folder, "topic_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def versions_by_key(folder: str) -> dict:
    once = {}
    for a in read_rows(folder, "service_answers"):
        once.setdefault(a["answer_id"], a)
    by = defaultdict(list)
    for a in once.values():
        by[a["value"]].append(a)
    for v in by.values():
        v.sort(key=lambda a: (a["valid_from"], a["answer_id"]))
    return by


def answer_at(versions: list, t):
    best = None
    for a in versions:
        if a["valid_from"] <= t:
            best = a
    return best


def classify(status, body, timed_out):
    if timed_out:
        return "timeout", None
    if status is None:
        return "transport_error", None
    shown = body if body is not None else ""
    if 200 <= status <= 299:
        return ("ok" if decode_body(body) is not None else "bad_body"), None
    if 400 <= status <= 499:
        return "client_error", f"Client error (status code: {status}). Response: {shown}"
    if status >= 500:
        return "server_error", f"Server error (status code: {status}). Response: {shown}"
    return "unexpected_status", f"Unexpected HTTP response status: {status}"


def call(versions: dict, key: int, t):
    """(answer, status, body, timed_out) of one call at time t."""
    a = answer_at(versions.get(key, []), t)
    if a is None:
        return None, 404, "Not Found", False
    if a["delay_ms"] > 2000:
        return a, None, None, True
    return a, a["status"], a["body"], False


def calls(folder: str) -> list[dict]:
    """One row per valid record with its call and classification."""
    vers = versions_by_key(folder)
    out = []
    for r in distinct_records(folder):
        value, reason = decode_payload(r["value"])
        if reason is not None:
            continue
        a, status, body, late = call(vers, value, r["timestamp"])
        outcome, error = classify(status, body, late)
        out.append({
            "topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
            "timestamp": r["timestamp"], "value": value, "status": status, "body": body,
            "timed_out": late, "outcome": outcome, "error": error,
            "answer_id": a["answer_id"] if a else None,
            "response": decode_body(body) if outcome == "ok" else None,
            "headers": r["headers"],
        })
    return out


def message_order(c):
    return (c["timestamp"], c["partition"], c["offset"])


def cache_replay(folder: str, ttl_seconds: float = 60.0):
    by = defaultdict(list)
    for c in calls(folder):
        by[c["value"]].append(c)
    out = []
    for key, rows in by.items():
        rows.sort(key=message_order)
        cached_at, cached = None, None
        for c in rows:
            if cached_at is not None and (c["timestamp"] - cached_at).total_seconds() < ttl_seconds:
                out.append((c, True, False, cached))
            else:
                out.append((c, False, True, c["response"]))
                if c["outcome"] == "ok":
                    cached_at, cached = c["timestamp"], c["response"]
    return out


def text_matches(pattern: str, s: str) -> bool:
    return re.search(pattern, s) is not None
