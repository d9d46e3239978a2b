"""The as-of join against a brute-force search, on made-up versions and rows."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamenrich.operators import asof
from streamenrich.operators.asof import as_of_join

T0 = dt.datetime(2026, 3, 1)

times = st.integers(min_value=0, max_value=10 * 86400).map(lambda s: T0 + dt.timedelta(seconds=s))
versions = st.lists(st.tuples(st.integers(0, 3), times), min_size=0, max_size=25)
rows = st.lists(st.tuples(st.integers(0, 3), times), min_size=1, max_size=40)


def brute(vs, k, t):
    best = None
    for vid, (vk, vt) in enumerate(vs):
        if vk == k and vt <= t and (best is None or (vt, vid) > (vs[best][1], best)):
            best = vid
    return best


@pytest.fixture
def always_ordered(monkeypatch):
    """No versions table counts as small."""
    monkeypatch.setattr(asof, "BROADCAST_BYTES", -1)


@settings(max_examples=25, deadline=None)
@given(vs=versions, rs=rows, chunk=st.sampled_from([3600, 86400]), small=st.booleans())
def test_as_of_join_matches_brute_force(spark, vs, rs, chunk, small):
    v = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(vs)] or [(0, T0, -1)],
                              "value int, valid_from timestamp, vid int")
    if not vs:
        v = v.filter("vid >= 0")
    r = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rs)], "rid int, value int, ts timestamp")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(asof, "BROADCAST_BYTES", asof.BROADCAST_BYTES if small else -1)
        got = {row.rid: row.v_vid for row in as_of_join(r, v, "value", "ts", "valid_from", "vid",
                                                         chunk_seconds=chunk, prefix="v_").collect()}
    assert len(got) == len(rs)
    assert got == {i: brute(vs, k, t) for i, (k, t) in enumerate(rs)}


def test_old_versions_and_many_versions_in_a_day(spark):
    """Key 1 has one version of ten years ago, key 2 has 10,000 versions within a day."""
    v = spark.range(10_000).selectExpr(
        "2 as value", "timestamp'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, id * 8) as valid_from", "id as vid")
    v = v.union(spark.sql("select 1, timestamp'2016-03-01 00:00:00', -1L"))
    r = spark.range(2_000).selectExpr(
        "id", "1 + id % 2 as value", "timestamp'2026-03-01 00:00:04' + make_dt_interval(0, 0, 0, id * 40) as ts")
    joined = as_of_join(r, v, "value", "ts", "valid_from", "vid", prefix="v_")
    assert "Generate" not in joined._jdf.queryExecution().executedPlan().toString()
    for row in joined.collect():
        assert row.v_vid == (-1 if row.value == 1 else row.id * 5)


def test_joins_without_broadcast_give_the_same_rows(spark, request):
    from collections import Counter

    from streamenrich.plans import dimension_reports, enrichment
    from tests.conftest import odd_tables

    tables = odd_tables()
    names = [enrichment.enrich_batch, dimension_reports.enrich_from_table_as_of]
    broadcast = [Counter(tuple(r) for r in f(spark, tables).collect()) for f in names]
    request.getfixturevalue("always_ordered")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = enrichment.enrich_batch(spark, tables)
        plan.collect()
        assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()
        shuffled = [Counter(tuple(r) for r in f(spark, tables).collect()) for f in names]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_more_rows_are_dealt_to_more_tasks(spark, always_ordered, monkeypatch):
    """The tasks of the ordered join follow the number of rows, not only the session's setting."""
    monkeypatch.setattr(asof, "tasks_for", lambda rows, spark: rows // 10)
    v = spark.createDataFrame([(1, T0, 5)], "value int, valid_from timestamp, vid int")
    r = spark.range(370).select(F.lit(1).alias("value"), F.lit(T0).alias("ts"))
    joined = as_of_join(r, v, "value", "ts", "valid_from", "vid")
    assert ", 37)" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.filter("vid = 5").count() == 370


def test_a_hot_key_of_a_stream_is_dealt_to_several_tasks(spark, always_ordered):
    """Rows of one key, joined as those of a stream are, without versions sent to all tasks."""
    v = spark.createDataFrame([(1, T0, 5), (1, T0 + dt.timedelta(seconds=50), 6)], "value int, valid_from timestamp, vid int")
    r = spark.range(100).selectExpr("1 as value", "timestamp'2026-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) as ts")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        joined = asof.AsOfIndex(v, "value", "valid_from", "vid")._join_held(r, "ts", "left")
        found = joined.select("vid", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(row.vid for row in found) == [5] * 50 + [6] * 50
    assert len({row.task for row in found}) > 1


@pytest.mark.parametrize("busy", [3, 1_000])
def test_only_busy_keys_are_cut(spark, always_ordered, monkeypatch, busy):
    """Keys 0 to 3 over two days, with a version each 5 hours. A key that stays whole takes no carried version."""
    monkeypatch.setattr(asof, "BUSY_KEY", busy)
    vs = [(i % 4, T0 + dt.timedelta(hours=5 * i)) for i in range(8)]
    rs = [(i % 5, T0 + dt.timedelta(hours=i)) for i in range(48)]
    v = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(vs)], "value int, valid_from timestamp, vid int")
    r = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rs)], "rid int, value int, ts timestamp")
    joined = as_of_join(r, v, "value", "ts", "valid_from", "vid")
    assert {row.rid: row.vid for row in joined.collect()} == {i: brute(vs, k, t) for i, (k, t) in enumerate(rs)}
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == (2 if busy == 3 else 1)
