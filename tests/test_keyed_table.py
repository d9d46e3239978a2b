"""Updates of a table with one row per key."""

import os

from pyspark.sql import functions as F

from streamenrich.session import new_run_dir
from streamenrich.sources.keyed_table import KeyedTable

SCHEMA = "k int, n long"


def add_up(held, new):
    return held.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))


def table(spark, folder):
    return KeyedTable(spark, folder, SCHEMA, ["k"], buckets=4)


def test_updates_rewrite_touched_buckets_and_delete_old_versions(spark):
    folder = new_run_dir(spark, "keyed-test")
    t = table(spark, folder)
    t.update(spark.range(40).selectExpr("cast(id as int) as k", "1L as n"), 0, add_up)
    first = t.version()[1]
    for version in range(1, 5):
        t.update(spark.createDataFrame([(7, 10)], SCHEMA), version, add_up)
    assert {r.k: r.n for r in t.read().collect()} == {k: 41 if k == 7 else 1 for k in range(40)}
    latest = t.version()[1]
    assert sum(latest[b] != first[b] for b in first) == 1
    data = [d for d, _, files in os.walk(f"{folder}/data") if any(f.endswith(".parquet") for f in files)]
    assert len(data) == 5, "four buckets, and the changed one of the version before"
    assert len(os.listdir(f"{folder}/versions")) == 2


def test_an_update_tried_again_counts_once(spark):
    folder = new_run_dir(spark, "keyed-test")
    for version in (0, 1, 1, 2, 2):
        table(spark, folder).update(spark.createDataFrame([(1, 1), (2, 5)], SCHEMA), version, add_up)
    assert sorted(map(tuple, table(spark, folder).read().collect())) == [(1, 3), (2, 15)]


def test_an_empty_table_and_an_empty_update(spark):
    t = table(spark, new_run_dir(spark, "keyed-test"))
    assert t.read().count() == 0
    t.update(spark.createDataFrame([], SCHEMA), 0, add_up)
    assert t.read().count() == 0 and t.version()[0] == 0


def test_buckets_that_lose_all_rows(spark):
    t = table(spark, new_run_dir(spark, "keyed-test"))
    rows = lambda *keys: spark.createDataFrame([(k, 1) for k in keys], SCHEMA)
    without = lambda held, gone: held.join(gone, "k", "left_anti")
    t.update(rows(*range(9)), 0, add_up)
    t.update(rows(*range(8)), 1, without)
    assert [r.k for r in t.read().collect()] == [8]
    t.update(rows(8), 2, without)
    assert t.read().isEmpty()
    t.update(rows(4), 3, add_up)
    assert [r.k for r in t.read().collect()] == [4]
