"""Corrections after late changes, against both outputs computed in full."""

import datetime as dt
from collections import Counter

import pytest

from streamenrich import schemas
from streamenrich.plans import restatement
from streamenrich.session import new_run_dir
from tests import plain
from tests.conftest import odd_tables


def plain_output(tables, log):
    """The response fields of each record, from the change that holds at its time."""
    by_key = {}
    for c in sorted(log, key=lambda c: (c["changed_at"], c["change_id"])):
        by_key.setdefault(c["value"], []).append(c)
    out = {}
    for r in plain.distinct_records(tables):
        value, reason = plain.decode_payload(r["value"])
        held = [c for c in by_key.get(value, []) if c["changed_at"] <= r["timestamp"]] if reason is None else []
        fields = [held[-1][f] for f in schemas.RESPONSE_FIELDS] if held and held[-1]["op"] == "upsert" else [None]
        if None not in fields:
            out[r["topic"], r["partition"], r["offset"]] = (value, *fields)
    return out


def test_corrections_turn_the_published_output_into_the_right_one(spark):
    tables, folder = odd_tables(), new_run_dir(spark, "restate-test")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in restatement.restate(spark, tables, folder).collect()}
    log = {c["change_id"]: c for c in plain.read_rows(tables, "lookup_changes")}
    on_time, latest = [], dt.datetime.min
    for c in (log[i] for i in sorted(log)):
        if c["changed_at"] >= latest:
            on_time.append(c)
        latest = max(latest, c["changed_at"])
    published, right = plain_output(tables, on_time), plain_output(tables, log.values())
    want = {}
    for record in published.keys() | right.keys():
        old, new = published.get(record), right.get(record)
        if old != new:
            action = "insert" if old is None else "delete" if new is None else "update"
            want[record] = ((new or old)[0], action, *(new[1:] if new else [None] * 4))
    assert got == want and want
    restated = spark.read.parquet(f"{folder}/restated")
    assert Counter((r.topic, r.partition, r.offset, r.value, *r[5:]) for r in restated.collect()) == Counter(
        (*record, *fields) for record, fields in right.items())


@pytest.fixture
def made_up_spans(spark):
    """Key 7 changed late between two of its changes; key 5 got data late, and key 6 lost them late."""
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    log = [(1, 7, "upsert", at(1), 1, 1, "a", "a"), (2, 7, "upsert", at(9), 9, 9, "a", "a"), (3, 7, "upsert", at(4), 4, 4, "a", "a"),
           (3, 7, "upsert", at(4), 4, 4, "a", "a"), (4, 8, "upsert", at(10), 1, 1, "a", "a"),
           (5, 5, "upsert", at(2), 1, 1, "a", "a"), (6, 6, "upsert", at(11), 1, 1, "a", "a"), (8, 6, "upsert", at(12), 1, 1, "a", "a"),
           (9, 6, "delete", at(11), None, None, None, None)]
    return restatement.altered_spans(spark.createDataFrame(log, schemas.LOOKUP_CHANGE))


def test_only_messages_in_altered_spans_are_enriched_again(spark, made_up_spans):
    number = lambda data: data and data.someIntData1
    assert sorted((r.value, r.since.hour, r.until and r.until.hour, number(r.published), number(r.correct))
                  for r in made_up_spans.collect()) == [(5, 2, None, None, 1), (6, 11, 12, 1, None), (7, 4, 9, 1, 4)]
    messages = spark.range(16).selectExpr("'t' as topic", "0 as partition", "id as offset", "explode(array(5, 6, 7, 8)) as value",
                                          "timestamp'2026-03-01' + make_interval(0, 0, 0, 0, id) as timestamp")
    found = restatement.corrections(messages, made_up_spans).collect()
    assert sorted((r.value, r.offset, r.action) for r in found) == [
        *[(5, h, "insert") for h in range(2, 16)], (6, 11, "delete"), *[(7, h, "update") for h in range(4, 9)]]
