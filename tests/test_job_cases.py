"""The job's example cases, end to end through ``enrich`` with a stub service."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle

from streamenrich import schemas
from streamenrich.operators.latest import latest_per_key
from streamenrich.plans import enrichment


class StubService:
    """A made-up service: echoes the key into all four fields, or answers a fixed failure."""

    def __init__(self, failures=None):
        self.failures = failures or {}

    def fetch(self, url, timeout, row=None):
        key = url.rsplit("/", 1)[1]
        if key in self.failures:
            return self.failures[key]
        return 200, (f'{{"someIntData1": {key}, "someIntData2": {key}, '
                     f'"someStringData1": "{key}", "someStringData2": "{key}"}}')


# Workers receive the stub by value, as they cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_FOUND = (404, "Not Found")
SERVER_ERROR = (500, "Internal Server Error")
REDIRECT = (302, "")


def records(spark, keys):
    t0 = dt.datetime(2026, 3, 2)
    rows = [(None, f'{{ "value": {k} }}'.encode(), "enrich-input", 0, i, t0 + dt.timedelta(seconds=i), 0, None)
            for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def run(spark, keys, failures=None):
    lookup = enrichment.service_lookup(transport=StubService(failures), timeout=2.0)
    enriched, rejects, _ = enrichment.enrich(records(spark, keys), lookup)
    return enriched, rejects


def expected(k):
    return (k, f"transformed-{k}", k, k, str(k), str(k))


def test_transform_keeps_the_sign(spark):
    enriched, _ = run(spark, [1, 3, 5, -3, 15])
    got = sorted((r.value, r.transformed) for r in enriched.collect())
    assert got == sorted((k, f"transformed-{k}") for k in [1, 3, 5, -3, 15])
    assert "transformed--3" in {t for _, t in got}


def test_all_lookups_succeed(spark):
    enriched, rejects = run(spark, [1, 2, 3])
    assert sorted(tuple(r)[3:] for r in enriched.collect()) == [expected(k) for k in (1, 2, 3)]
    assert rejects.count() == 0


@pytest.mark.parametrize("failure,text", [
    (NOT_FOUND, "Client error (status code: 404). Response: Not Found"),
    (SERVER_ERROR, "Server error (status code: 500). Response: Internal Server Error"),
    (REDIRECT, "Unexpected HTTP response status: 302"),
])
def test_a_failed_lookup_drops_only_its_record(spark, failure, text):
    enriched, rejects = run(spark, [1, 2, 3], {"1": failure})
    assert sorted(tuple(r)[3:] for r in enriched.collect()) == [expected(2), expected(3)]
    (r,) = rejects.collect()
    assert (r.value, r.error) == (1, text)


def test_flatten_and_keep_latest(spark):
    enriched, _ = run(spark, [1])
    (row,) = enriched.collect()
    assert tuple(row)[3:] == expected(1)
    state = latest_per_key(enriched.withColumn("timestamp", enriched["offset"].cast("timestamp")))
    assert state.count() == 1


def test_repeated_key_is_called_every_time(spark):
    enriched, _ = run(spark, [1, 1, 1])
    assert enriched.count() == 3


class OffsetStub:
    """A made-up service whose answer depends on the calling row's offset (passed with the call)."""

    def __init__(self, answers):
        self.answers = answers

    def fetch(self, url, timeout, row=None):
        return self.answers[row["offset"]]


def _body(n):
    return f'{{"someIntData1": {n}, "someIntData2": {n}, "someStringData1": "s{n}", "someStringData2": "t{n}"}}'


def _calls(spark, keys, answers):
    from streamenrich.operators.responses import classify_responses, decode_responses
    from streamenrich.operators.service import call_service

    from streamenrich.operators import messages as msg

    msgs = msg.transform_messages(msg.valid_messages(msg.decode_messages(records(spark, keys))).select(
        "topic", "partition", "offset", "timestamp", "value"))
    calls = call_service(msgs, "http://service.invalid", OffsetStub(answers), row_columns=["offset"])
    return decode_responses(classify_responses(calls))


def test_repeated_key_gets_each_answer_and_the_last_is_kept(spark):
    ok = _calls(spark, [1, 1], {0: (200, _body(10)), 1: (200, _body(20))})
    assert sorted(r.someIntData1 for r in ok.collect()) == [10, 20]
    (state,) = latest_per_key(ok).collect()
    assert state.someIntData1 == 20


def test_a_later_failure_leaves_the_state(spark):
    ok = _calls(spark, [1, 1], {0: (200, _body(10)), 1: (500, "Internal Server Error")})
    assert [r.someIntData1 for r in ok.collect()] == [10]
    (state,) = latest_per_key(ok).collect()
    assert state.someIntData1 == 10


def test_every_lookup_failing_gives_no_rows_with_the_full_schema(spark):
    enriched, rejects = run(spark, [1, 2], {"1": NOT_FOUND, "2": SERVER_ERROR})
    assert enriched.count() == 0 and rejects.count() == 2
    assert enriched.columns == ["topic", "partition", "offset", "value", "transformed", "someIntData1",
                                "someIntData2", "someStringData1", "someStringData2"]


def test_dropped_records_are_recovered_once(spark):
    """Made up: of two dropped records the service answers one after the fix, and then keeps failing for the other."""
    from streamenrich.plans.state_jobs import recover_dropped

    enriched, dropped = run(spark, [1, 2, 3], {"1": NOT_FOUND, "2": SERVER_ERROR})
    published = enriched.selectExpr("*", "false as recovered")
    fixed = enrichment.service_lookup(transport=StubService({"2": SERVER_ERROR}), timeout=2.0)
    for _ in range(2):
        published, dropped = recover_dropped(published, dropped, fixed, dt.datetime(2026, 3, 9))
        assert sorted((*tuple(r)[3:9], r.recovered) for r in published.collect()) == [(*expected(1), True), (*expected(3), False)]
        assert [(r.value, r.outcome) for r in dropped.collect()] == [(2, "server_error")]


def test_fallback_keeps_only_what_it_returns(spark, monkeypatch):
    """Bodies, errors and URLs of the calls are left out before the rows are stored and put in order."""
    from streamenrich.plans import state_jobs
    from tests.conftest import odd_tables

    kept, stored = [], state_jobs.stored
    monkeypatch.setattr(state_jobs, "stored", lambda df: kept.append(set(df.columns)) or stored(df))
    state_jobs.enrich_with_fallback(spark, odd_tables())
    assert len(kept) == 1 and "serviceResponse" in kept[0] and not kept[0] & {"body", "url", "error", "status"}


def test_key_history_stores_only_what_it_returns(spark, monkeypatch):
    from streamenrich.plans import lookup_reports
    from tests.conftest import odd_tables

    kept, stored = [], lookup_reports.stored
    monkeypatch.setattr(lookup_reports, "stored", lambda df: kept.append(set(df.columns)) or stored(df))
    found = lookup_reports.key_history(spark, odd_tables())
    assert len(kept) == 1 and kept[0] == set(found.columns) - {"seq"}
