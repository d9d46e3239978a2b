"""The lookup pipeline and the plans built on it, checked against plain Python on the odd tables."""

import json
from collections import defaultdict

import pytest

from streamenrich.plans import enrichment, lookup_reports, state_jobs, topic_reports
from tests import plain
from tests.conftest import odd_tables

ID = ("topic", "partition", "offset")


@pytest.fixture(scope="module")
def tables():
    return odd_tables()


@pytest.fixture(scope="module")
def plain_calls(tables):
    return plain.calls(tables)


def _rid(r):
    return (r["topic"], r["partition"], r["offset"])


def test_lookup_service_answers(spark, tables, plain_calls):
    got = {(r.topic, r.partition, r.offset): (r.value, r.url, r.status, r.body, r.timed_out)
           for r in enrichment.lookup_service(spark, tables).collect()}
    want = {_rid(c): (c["value"], f"http://service.invalid/value/{c['value']}", c["status"],
                      c["body"], c["timed_out"]) for c in plain_calls}
    assert got == want


def test_classification(spark, tables, plain_calls):
    got = {(r.topic, r.partition, r.offset): (r.status, r.outcome, r.error)
           for r in enrichment.classify_responses_query(spark, tables).collect()}
    want = {_rid(c): (c["status"], c["outcome"], c["error"]) for c in plain_calls}
    assert got == want


def test_enrich_batch_and_rejects_cover_valid_records(spark, tables, plain_calls):
    ok = {(r.topic, r.partition, r.offset): (r.value, r.transformed, r.someIntData1, r.someIntData2,
                                             r.someStringData1, r.someStringData2)
          for r in enrichment.enrich_batch(spark, tables).collect()}
    want = {_rid(c): (c["value"], f"transformed-{c['value']}", *c["response"])
            for c in plain_calls if c["outcome"] == "ok"}
    assert ok == want
    rej = enrichment.rejected_lookups(spark, tables).collect()
    assert len(rej) + len(ok) == len(plain_calls)
    by_id = {_rid(c): c for c in plain_calls}
    for r in rej:
        c = by_id[(r.topic, r.partition, r.offset)]
        trace = next((h["value"].decode() for h in (c["headers"] or []) if h["key"] == "trace-id"), None)
        assert (r.outcome, r.error, r.trace_id) == (c["outcome"], c["error"], trace)


def test_pairs_flattened_rows_and_the_json_sink_keep_each_response(spark, tables, plain_calls):
    ok = {_rid(c): (c["value"], f"transformed-{c['value']}", *c["response"])
          for c in plain_calls if c["outcome"] == "ok"}
    assert any(len(set(row[2:])) == 4 for row in ok.values())  # swapped fields would show
    pairs = enrichment.pair_with_response(spark, tables).collect()
    assert {_rid(r): (*r.transformedMessage, *r.serviceResponse) for r in pairs} == ok
    for query in (enrichment.flatten_enriched, enrichment.sink_roundtrip):
        rows = query(spark, tables).collect()
        assert len(rows) == len(ok)
        assert {_rid(r): tuple(r)[3:] for r in rows} == ok


def test_decoded_responses(spark, tables, plain_calls):
    got = {_rid(r): tuple(r)[3:] for r in enrichment.decode_responses_query(spark, tables).collect()}
    assert got == {_rid(c): (c["value"], *c["response"]) for c in plain_calls if c["outcome"] == "ok"}


def test_encoded_payloads_hold_exactly_six_fields(spark, tables, plain_calls):
    want = {_rid(c): [c["value"], f"transformed-{c['value']}", *c["response"]]
            for c in plain_calls if c["outcome"] == "ok"}
    rows = enrichment.encode_messages(spark, tables).collect()
    assert len(rows) == len(want)
    for r in rows:
        fields = json.loads(r.payload, object_pairs_hook=list)
        assert [k for k, _ in fields] == ["value", "transformed", "someIntData1", "someIntData2",
                                          "someStringData1", "someStringData2"]
        assert [v for _, v in fields] == want[_rid(r)]
        assert " " not in r.payload.split('"someStringData1"')[0]


def test_latest_response(spark, tables, plain_calls):
    want = {}
    for c in sorted((c for c in plain_calls if c["outcome"] == "ok"), key=plain.message_order):
        want[c["value"]] = (_rid(c), c["response"])
    got = {r.value: ((r.topic, r.partition, r.offset),
                     (r.someIntData1, r.someIntData2, r.someStringData1, r.someStringData2))
           for r in state_jobs.latest_response(spark, tables).collect()}
    assert got == want


def test_upsert_runs_equal_latest_response(spark, tables):
    a = {tuple(r) for r in state_jobs.latest_response(spark, tables).collect()}
    b = {tuple(r) for r in state_jobs.upsert_latest_responses(spark, tables, runs=4).collect()}
    assert a == b


def test_cache_replay(spark, tables):
    want_rows, want_called = {}, 0
    for c, from_cache, called, served in plain.cache_replay(tables):
        want_called += called
        if from_cache or c["outcome"] == "ok":
            want_rows[_rid(c)] = (from_cache, served)
    got = {(r.topic, r.partition, r.offset): (r.from_cache, (r.someIntData1, r.someIntData2,
                                                             r.someStringData1, r.someStringData2))
           for r in state_jobs.enrich_cached(spark, tables).collect()}
    assert got == want_rows
    saved = state_jobs.calls_saved_by_cache(spark, tables).first()
    assert saved.calls_with_cache == want_called


def test_fallback_and_change_log(spark, tables, plain_calls):
    by = defaultdict(list)
    for c in plain_calls:
        by[c["value"]].append(c)
    want_fb, want_log = {}, set()
    for rows in by.values():
        rows.sort(key=plain.message_order)
        last = None
        for c in rows:
            if c["outcome"] == "ok":
                want_fb[_rid(c)] = (c["response"], False)
                if last is None or last != c["response"]:
                    want_log.add(_rid(c))
                last = c["response"]
            elif last is not None:
                want_fb[_rid(c)] = (last, True)
    got_fb = {(r.topic, r.partition, r.offset): ((r.someIntData1, r.someIntData2, r.someStringData1,
                                                  r.someStringData2), r.fallback)
              for r in state_jobs.enrich_with_fallback(spark, tables).collect()}
    assert got_fb == want_fb
    got_log = {(r.topic, r.partition, r.offset)
               for r in state_jobs.response_change_log(spark, tables).collect()}
    assert got_log == want_log


def test_retries(spark, tables, plain_calls):
    import datetime as dt

    vers = plain.versions_by_key(tables)
    retryable = {"timeout", "transport_error", "server_error"}
    want = {}
    for c in plain_calls:
        if c["outcome"] not in retryable:
            continue
        n, outcome = 1, c["outcome"]
        while n < 4 and outcome in retryable:
            n += 1
            _, s, b, late = plain.call(vers, c["value"], c["timestamp"] + dt.timedelta(seconds=60 * (n - 1)))
            outcome = plain.classify(s, b, late)[0]
        want[_rid(c)] = (n, outcome)
    got = {(r.topic, r.partition, r.offset): (r.attempts, r.final_outcome)
           for r in state_jobs.retry_rejected_lookups(spark, tables).collect()}
    assert got == want


def test_numbering_in_message_order(spark, tables, plain_calls):
    recs = sorted(plain.distinct_records(tables), key=plain.message_order)
    got = {(r.topic, r.partition, r.offset): r.seq for r in topic_reports.source_replay(spark, tables).collect()}
    assert got == {_rid(r): i for i, r in enumerate(recs, start=1)}
    hist = sorted((c for c in plain_calls if c["value"] == 7), key=plain.message_order)
    got = [(r.seq, (r.topic, r.partition, r.offset), r.outcome, r.answer_id)
           for r in lookup_reports.key_history(spark, tables).orderBy("seq").collect()]
    assert got == [(i, _rid(c), c["outcome"], c["answer_id"]) for i, c in enumerate(hist, start=1)]
