"""The response cache on made-up messages: right answers, and no call that the cache could save."""

import datetime as dt
import os
import sys
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from streamenrich.operators.cache import call_with_cache, with_stretches
from streamenrich.plans import state_jobs
from tests.conftest import odd_tables

T0 = dt.datetime(2026, 3, 2)
BODY = '{"someIntData1":%d,"someIntData2":0,"someStringData1":"","someStringData2":""}'
messages = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.booleans()), min_size=1, max_size=60)

# Workers receive the stubs by value, as they cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingTransport:
    """A made-up service that answers with the row's own number and notes every call in a file."""

    def __init__(self, log):
        self.log = log

    def note(self, line):
        with open(self.log, "a") as f:
            f.write(f"{line}\n")

    def fetch(self, url, timeout, row=None):
        self.note(row["offset"])
        return (200, BODY % row["offset"]) if row["good"] else (503, "made-up failure")

    def calls(self):
        with open(self.log) as f:
            return f.read().split()


class CountingReplay(CountingTransport):
    """The recorded service, with every call noted."""

    def fetch(self, url, timeout, row=None):
        self.note(url)
        if row["answer_id"] is None:
            return 404, "Not Found"
        if (row["answer_delay_ms"] or 0) > timeout * 1000:
            raise TimeoutError
        return row["answer_status"], row["answer_body"]


def new_log():
    return os.path.join(tempfile.mkdtemp(prefix="cache-test-"), "calls")


def plain_replay(rows, ttl=60):
    out, state = {}, {}
    for i, (key, sec, ok) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0])):
        at, answer = state.get(key, (None, None))
        if at is not None and sec < at + ttl:
            out[i] = (True, BODY % answer)
        else:
            out[i] = (False, BODY % i if ok else "made-up failure")
            if ok:
                state[key] = (sec, i)
    return out


@settings(max_examples=12, deadline=None)
@given(rows=messages)
def test_calls_match_plain_loop_across_batches(spark, rows):
    service = CountingTransport(new_log())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = spark.createDataFrame(
            [(k, T0 + dt.timedelta(seconds=s), 0, i, ok) for i, (k, s, ok) in enumerate(rows)],
            "value int, timestamp timestamp, partition int, offset long, good boolean")
        served = call_with_cache(with_stretches(df, 60), "http://service.invalid", service, 60,
                                 timeout=30, row_columns=["offset", "good"])
        got = {r.offset: (r.from_cache, r.body) for r in served.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain_replay(rows)
    assert sorted(map(int, service.calls())) == sorted(i for i, (cached, _) in got.items() if not cached)


def test_pauses_split_a_key(spark):
    df = spark.createDataFrame([(7, T0 + dt.timedelta(seconds=s)) for s in (0, 59, 61, 200, 201, 500)],
                               "value int, timestamp timestamp")
    got = with_stretches(df, 60).groupBy("stretch").agg(F.count("*").alias("n")).collect()
    assert sorted(r.n for r in got) == [1, 2, 3]


def test_service_sees_only_the_calls_reported(spark):
    service = CountingReplay(new_log())
    tables = odd_tables()
    called = state_jobs.calls_behind_cache(spark, tables, transport=service).filter("called").count()
    assert len(service.calls()) == called
    assert called == state_jobs.calls_saved_by_cache(spark, tables).first().calls_with_cache


def test_only_what_a_call_needs_is_dealt_out(spark, monkeypatch):
    """The URL is built after the rows were dealt to tasks, and the version's own time is not sent along."""
    from streamenrich.plans import enrichment, state_jobs
    from tests.conftest import odd_tables

    sent = []
    call = enrichment.call_with_cache
    monkeypatch.setattr(enrichment, "call_with_cache", lambda rows, *a, **k: sent.append(rows.columns) or call(rows, *a, **k))
    served = state_jobs.calls_behind_cache(spark, odd_tables())
    assert "answer_valid_from" not in sent[0] and "answer_body" in sent[0]
    plan = served._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "/value/" in plan[0] and "/value/" not in plan[1]


def test_quiet_keys_stay_whole(spark):
    """Only key 7, with four messages, is cut at its pause."""
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s)) for k, s in (
        (7, 0), (7, 1), (7, 200), (7, 201), (8, 0), (8, 200), (8, 400))], "value int, timestamp timestamp")
    got = with_stretches(df, 60, whole=3).groupBy("value", "stretch").agg(F.count("*").alias("n")).collect()
    assert sorted((r.value, r.n) for r in got) == [(7, 2), (7, 2), (8, 3)]


def test_messages_are_dealt_by_their_number(spark, monkeypatch):
    from streamenrich.plans import enrichment

    monkeypatch.setattr(enrichment, "tasks_for", lambda rows, spark: 37)
    plan = state_jobs.calls_behind_cache(spark, odd_tables())._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert "stretch" in dealt[0] and dealt[0].rstrip().endswith("37")
