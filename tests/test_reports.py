"""Report queries against plain-Python statements of their results on the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from streamenrich.plans import dimension_reports, enrichment, lookup_reports, run_jobs, state_jobs, topic_reports
from tests import plain
from tests.conftest import odd_tables


@pytest.fixture(scope="module")
def tables():
    return odd_tables()


@pytest.fixture(scope="module")
def records(tables):
    out = []
    for r in plain.distinct_records(tables):
        value, reason = plain.decode_payload(r["value"])
        out.append({**r, "key_value": value, "reason": reason})
    return out


@pytest.fixture(scope="module")
def calls(tables):
    return plain.calls(tables)


def _rid(r):
    return (r["topic"], r["partition"], r["offset"])


def test_quarantine_and_reason_counts(spark, tables, records):
    got = {(r.topic, r.partition, r.offset): (r.payload, r.reason)
           for r in enrichment.quarantine_messages(spark, tables).collect()}
    bad = [r for r in records if r["reason"]]
    assert got == {_rid(r): (r["value"].decode() if r["value"] is not None else None, r["reason"])
                   for r in bad}
    counts = {r.reason: r.records for r in topic_reports.reject_reason_counts(spark, tables).collect()}
    assert counts == dict(Counter(r["reason"] for r in bad))


def test_key_profiles(spark, tables, records):
    valid = [r for r in records if r["reason"] is None]
    n = Counter(r["key_value"] for r in valid)
    ranked = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.value, r.messages, round(r.share, 9)) for r in
           topic_reports.top_keys(spark, tables).orderBy("rank").collect()]
    assert got == [(i, k, c, round(c / len(valid), 9)) for i, (k, c) in enumerate(ranked, start=1)]
    parts = defaultdict(set)
    for r in valid:
        parts[r["key_value"]].add(r["partition"])
    got = {r.value: (r.partitions, r.messages) for r in topic_reports.keys_across_partitions(spark, tables).collect()}
    assert got == {k: (len(p), n[k]) for k, p in parts.items() if len(p) > 1}
    heavy = {r.value: r.messages for r in topic_reports.heavy_hitter_keys_approx(spark, tables).collect()}
    assert {k for k, c in n.items() if c >= 0.01 * len(valid)} <= set(heavy)
    assert all(n[k] >= 0.009 * len(valid) and abs(heavy[k] - n[k]) <= 0.001 * len(valid) for k in heavy)
    first = {}
    for r in sorted(valid, key=lambda r: r["timestamp"]):
        first.setdefault(r["key_value"], r["timestamp"].date())
    got = {r.day: r.new_keys for r in topic_reports.new_keys_per_day(spark, tables).collect()}
    assert got == dict(Counter(first.values()))


def test_payload_checks(spark, tables, records):
    got = {(r.topic, r.partition, r.offset): (r.bytes, r.value)
           for r in topic_reports.oversized_messages(spark, tables).collect()}
    assert got == {_rid(r): (len(r["value"]), r["key_value"]) for r in records
                   if r["value"] is not None and len(r["value"]) > 1024}
    got = {(r.topic, r.partition, r.offset): (r.record_key, r.value)
           for r in topic_reports.key_payload_mismatch(spark, tables).collect()}
    want = {}
    for r in records:
        if r["key"] is None:
            continue
        k = r["key"].decode()
        if r["reason"] is not None or k != str(r["key_value"]):
            want[_rid(r)] = (k, r["key_value"])
    assert got == want


def test_rates_and_partitions(spark, tables, records):
    valid = [r for r in records if r["reason"] is None]
    per_sec = Counter(r["timestamp"].replace(microsecond=0) for r in valid)
    hours = defaultdict(list)
    for s, c in per_sec.items():
        hours[s.replace(minute=0, second=0)].append(c)
    got = {r.hour_start: (r.calls, r.peak_second_calls) for r in topic_reports.peak_call_rate(spark, tables).collect()}
    assert got == {h: (sum(v), max(v)) for h, v in hours.items()}
    keys = defaultdict(set)
    for r in valid:
        keys[r["timestamp"].replace(minute=0, second=0, microsecond=0)].add(r["key_value"])
    for r in topic_reports.distinct_keys_per_hour_approx(spark, tables).collect():
        assert abs(r.distinct_keys - len(keys[r.hour_start])) <= 0.05 * len(keys[r.hour_start])
    by = defaultdict(list)
    for r in records:
        by[(r["topic"], r["partition"])].append(r)
    got = {(r.topic, r.partition): tuple(r)[2:] for r in topic_reports.partition_summary(spark, tables).collect()}
    want = {}
    for p, rs in by.items():
        want[p] = (len(rs), min(r["offset"] for r in rs), max(r["offset"] for r in rs),
                   min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs),
                   sum(r["reason"] is not None for r in rs),
                   len({r["key_value"] for r in rs if r["reason"] is None}))
    assert got == want


def test_call_reports(spark, tables, calls, records):
    assert {r.outcome: r.calls for r in lookup_reports.outcome_counts(spark, tables).collect()} == \
        dict(Counter(c["outcome"] for c in calls))
    errs = defaultdict(list)
    for c in calls:
        if c["error"] is not None:
            errs[c["error"]].append(c)
    got = {r.error: (r.outcome, r.calls, r.keys) for r in lookup_reports.error_catalog(spark, tables).collect()}
    assert got == {e: (cs[0]["outcome"], len(cs), len({c["value"] for c in cs})) for e, cs in errs.items()}
    by = defaultdict(list)
    for c in calls:
        by[c["value"]].append(c)
    got = {r.value: tuple(r)[1:] for r in lookup_reports.key_outcome_summary(spark, tables).collect()}
    assert got == {k: (len(cs), sum(c["outcome"] == "ok" for c in cs), sum(c["outcome"] != "ok" for c in cs),
                       sum(c["outcome"] == "timeout" for c in cs), min(c["timestamp"] for c in cs),
                       max(c["timestamp"] for c in cs)) for k, cs in by.items()}
    known = {a["value"] for a in plain.read_rows(tables, "service_answers")}
    got = {r.value: (r.unmatched_calls, r.calls, r.never_answered)
           for r in lookup_reports.unmatched_keys(spark, tables).collect()}
    want = {}
    for k, cs in by.items():
        u = sum(c["answer_id"] is None for c in cs)
        if u:
            want[k] = (u, len(cs), k not in known)
    assert got == want
    got = {(r.topic, r.partition, r.offset): (r.answer_id, r.delay_ms)
           for r in enrichment.lookup_timeout(spark, tables).collect()}
    vers = {a["answer_id"]: a for a in plain.read_rows(tables, "service_answers")}
    assert got == {_rid(c): (c["answer_id"], vers[c["answer_id"]]["delay_ms"]) for c in calls if c["timed_out"]}


def test_daily_totals(spark, tables, calls, records):
    days = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for r in records:
        d = days[r["timestamp"].date()]
        d[0] += 1
        d[1] += r["reason"] is not None
        if r["reason"] is None:
            d[5].add(r["key_value"])
    for c in calls:
        d = days[c["timestamp"].date()]
        d[2] += c["outcome"] == "ok"
        d[3] += c["outcome"] != "ok"
        d[4] += c["outcome"] == "timeout"
    got = {r.day: tuple(r)[1:] for r in lookup_reports.daily_enrichment_totals(spark, tables).collect()}
    assert got == {k: (v[0], v[1], v[2], v[3], v[4], len(v[5])) for k, v in days.items()}


def test_latency_percentiles_are_within_rank_tolerance(spark, tables, calls):
    vers = {a["answer_id"]: a for a in plain.read_rows(tables, "service_answers")}
    lat = defaultdict(list)
    for c in calls:
        lat[c["outcome"]].append(vers[c["answer_id"]]["delay_ms"] if c["answer_id"] else 0)
    for r in lookup_reports.service_latency_percentiles(spark, tables).collect():
        xs = sorted(lat[r.outcome])
        assert r.calls == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * len(xs)) for k in ranks) <= 0.01 * len(xs) + 1


def test_staleness_and_state_size(spark, tables, calls):
    vers = {a["answer_id"]: a for a in plain.read_rows(tables, "service_answers")}
    got = {(r.topic, r.partition, r.offset): (r.answer_id, round(r.age_seconds, 6))
           for r in lookup_reports.answer_staleness(spark, tables).collect()}
    assert got == {_rid(c): (c["answer_id"], round((c["timestamp"] - vers[c["answer_id"]]["valid_from"])
                                                   .total_seconds(), 6)) for c in calls if c["outcome"] == "ok"}
    ok = [c for c in calls if c["outcome"] == "ok"]
    hours = sorted({c["timestamp"].replace(minute=0, second=0, microsecond=0) for c in ok})
    first = {}
    for c in ok:
        first[c["value"]] = min(first.get(c["value"], c["timestamp"]), c["timestamp"])
    got = {r.hour_start: r.keys_in_state for r in state_jobs.state_size_over_time(spark, tables).collect()}
    assert got == {h: sum(t < h + dt.timedelta(hours=1) for t in first.values()) for h in hours}


def test_table_backed_enrichment(spark, tables, calls, records):
    changes = {}
    for c in plain.read_rows(tables, "lookup_changes"):
        changes.setdefault(c["change_id"], c)
    by = defaultdict(list)
    for c in changes.values():
        by[c["value"]].append(c)
    fields = ("someIntData1", "someIntData2", "someStringData1", "someStringData2")
    current = {}
    for k, cs in by.items():
        w = max(cs, key=lambda c: (c["changed_at"], c["change_id"]))
        if w["op"] == "upsert":
            current[k] = w
    valid = [r for r in records if r["reason"] is None]
    got = {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in dimension_reports.enrich_from_table(spark, tables).collect()}
    want = {}
    for r in valid:
        d = current.get(r["key_value"])
        if d and all(d[f] is not None for f in fields):
            want[_rid(r)] = (r["key_value"], f"transformed-{r['key_value']}", *[d[f] for f in fields])
    assert got == want
    got = {(r.topic, r.partition, r.offset): (r.someIntData1, r.change_id)
           for r in dimension_reports.enrich_from_table_as_of(spark, tables).collect()}
    want = {}
    for r in valid:
        cand = [c for c in by.get(r["key_value"], []) if c["changed_at"] <= r["timestamp"]]
        if cand:
            w = max(cand, key=lambda c: (c["changed_at"], c["change_id"]))
            if w["op"] == "upsert" and all(w[f] is not None for f in fields):
                want[_rid(r)] = (w["someIntData1"], w["change_id"])
    assert got == want
    counts = Counter(r["key_value"] for r in valid)
    got = {r.value: r.messages for r in dimension_reports.dimension_missing_keys(spark, tables).collect()}
    assert got == {k: n for k, n in counts.items() if k not in current}
    got = {r.value for r in dimension_reports.unused_dimension_keys(spark, tables).collect()}
    assert got == set(current) - set(counts)
    ok = {_rid(c): c["response"] for c in calls if c["outcome"] == "ok"}
    table = {}
    for r in valid:
        d = current.get(r["key_value"])
        if d and all(d[f] is not None for f in fields):
            table[_rid(r)] = tuple(d[f] for f in fields)
    want = {}
    for r in valid:
        i = _rid(r)
        if (i in ok) != (i in table):
            want[i] = (i in ok, i in table, None)
        elif i in ok and ok[i] != table[i]:
            want[i] = (True, True, False)
    got = {(r.topic, r.partition, r.offset): (r.in_service, r.in_table, r.fields_equal)
           for r in state_jobs.compare_service_and_table(spark, tables).collect()}
    assert got == want


def test_restart_and_backfill_windows(spark, tables, calls):
    commits = {}
    for c in plain.read_rows(tables, "offset_commits"):
        if c["group_id"] != "enrich-main":
            continue
        p = (c["topic"], c["partition"])
        if p not in commits or (c["committed_at"], c["committed_offset"]) > commits[p]:
            commits[p] = (c["committed_at"], c["committed_offset"])
    ok = [c for c in calls if c["outcome"] == "ok"]
    got = {(r.topic, r.partition, r.offset) for r in run_jobs.resume_enrichment(spark, tables).collect()}
    assert got == {_rid(c) for c in ok if c["offset"] >= commits.get((c["topic"], c["partition"]), (0, 0))[1]}
    lo, hi = dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 5)
    got = {(r.topic, r.partition, r.offset) for r in state_jobs.backfill_window(spark, tables).collect()}
    assert got == {_rid(c) for c in ok if lo <= c["timestamp"] < hi}


def test_answer_audit(spark, tables):
    once = {}
    for a in plain.read_rows(tables, "service_answers"):
        once.setdefault(a["answer_id"], a)
    got = {r.answer_id: (r.outcome, r.error) for r in lookup_reports.service_answer_audit(spark, tables).collect()}
    assert got == {i: plain.classify(a["status"], a["body"], a["delay_ms"] > 2000) for i, a in once.items()}


def test_payload_field_sets(spark, tables, records):
    import json

    want = Counter()
    for r in records:
        if r["reason"] is None:
            obj, _ = json.JSONDecoder(object_pairs_hook=list).raw_decode(r["value"].decode().lstrip(" \t\r\n"))
            want[tuple(sorted({k for k, _ in obj}))] += 1
    got = {tuple(r.fields): r.records for r in topic_reports.payload_field_sets(spark, tables).collect()}
    assert got == dict(want)


def test_time_buckets_are_utc_in_any_session_zone(spark, tables):
    names = [topic_reports.peak_call_rate, topic_reports.new_keys_per_day,
             topic_reports.records_per_minute, lookup_reports.daily_enrichment_totals]
    utc = [sorted(tuple(r) for r in f(spark, tables).collect()) for f in names]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(tuple(r) for r in f(spark, tables).collect()) for f in names]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
