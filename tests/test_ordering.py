"""Chunked order helpers against whole-group windows, on made-up rows with a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamenrich.operators.ordering import balanced_time_chunk, last_before, number_rows

T0 = dt.datetime(2026, 3, 2)


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 7 if rnd.random() < 0.4 else rnd.randint(0, 30)
        out.append((i, key, T0 + dt.timedelta(seconds=rnd.randint(0, 7 * 86400)), rnd.random() < 0.6,
                    rnd.randint(0, 10**6)))
    return out


def test_last_before_with_balanced_chunks_equals_whole_window(spark):
    df = spark.createDataFrame(_rows(), "id long, value int, ts timestamp, ok boolean, x int")
    chunked = balanced_time_chunk(df, ["value"], "ts", rows_per_chunk=50)
    assert chunked.select("value", "_tchunk").distinct().count() > 40
    got = last_before(chunked, ["value"], ["ts", "id"], F.col("_tchunk"), F.col("x"), "prev",
                      include=F.col("ok"))
    w = Window.partitionBy("value").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last(F.when(F.col("ok"), F.col("x")), ignorenulls=True).over(w))
    assert {(r.id, r.prev) for r in got.collect()} == {(r.id, r.prev) for r in want.collect()}


def test_a_hot_key_is_dealt_to_several_tasks_before_its_windows(spark):
    df = spark.range(4000).select("id", F.lit(7).alias("value"), F.timestamp_seconds("id").alias("ts"))
    chunked = balanced_time_chunk(df, ["value"], "ts", rows_per_chunk=100)
    sizes = [r["count"] for r in chunked.groupBy(F.spark_partition_id()).count().collect()]
    assert chunked.rdd.getNumPartitions() == 40
    assert sum(sizes) == 4000 and max(sizes) <= 1000


def test_numbering_equals_a_global_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, value int, ts timestamp, ok boolean, x int")
    got = {r.id: r.seq for r in number_rows(df, ["ts", "id"], "ts", bucket_seconds=600).collect()}
    want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy("ts", "id"))).collect()}
    assert got == want


def test_offset_helpers_carry_across_small_chunks(spark):
    from streamenrich.operators.ordering import max_before, next_after

    rnd = random.Random(3)
    # Made-up partitions with gaps in their offsets and times that jump back now and then.
    rows = [(p, o, T0 + dt.timedelta(seconds=o * 10 - (600 if rnd.random() < 0.1 else 0)))
            for p in range(3) for o in range(0, 500) if rnd.random() < 0.8]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp")
    chunk = F.floor(F.col("offset") / 7)
    got = {(r.partition, r.offset): (r.m, r.n) for r in
           next_after(max_before(df, ["partition"], "offset", chunk, "ts", "m"),
                      ["partition"], "offset", chunk, "n").collect()}
    w = Window.partitionBy("partition").orderBy("offset")
    want = df.select("partition", "offset",
                     F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
                     F.lead("offset").over(w).alias("n"))
    assert got == {(r.partition, r.offset): (r.m, r.n) for r in want.collect()}
