"""Spark plans against the DuckDB SQL that states their results, on two table folders."""

import datetime as dt
import os

import duckdb
import pytest

from streamenrich.plans.sql import result_sql
from streamenrich.plans import dimension_reports, enrichment, offset_reports, topic_reports
from tests.conftest import data_dir, odd_tables

PLANS = {
    "latest_commits": offset_reports.latest_commits,
    "commit_rewinds": offset_reports.commit_rewinds,
    "consumer_lag": offset_reports.consumer_lag,
    "offset_gaps": topic_reports.offset_gaps,
    "redelivered_records": topic_reports.redelivered_records,
    "late_records": topic_reports.late_records,
    "dimension_current": dimension_reports.dimension_current,
    "dimension_as_of": dimension_reports.dimension_as_of,
    "dimension_history": dimension_reports.dimension_history,
    "read_topic": enrichment.read_topic,
}
TABLES = ["topic_records", "service_answers", "lookup_changes", "offset_commits"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, name, folder):
    tables = odd_tables() if folder == "odd" else os.path.join(data_dir(), folder)
    want = duck(tables, result_sql()[name])
    got = sorted((tuple(_norm(x) for x in r) for r in PLANS[name](spark, tables).collect()), key=repr)
    assert got == want
