"""Small building blocks: spreading small inputs, removing copies."""

from pyspark.sql import functions as F

from streamenrich.operators.common import distinct_by, spread_input


def test_spread_leaves_inputs_with_enough_splits_alone(spark):
    many = spark.range(1000).repartition(16)
    assert spread_input(many, min_partitions=8) is many
    one = spark.range(1000).coalesce(1)
    spread = spread_input(one, min_partitions=8, keys=["id"])
    assert spread.rdd.getNumPartitions() == 8
    assert "hashpartitioning(id" in spread._jdf.queryExecution().executedPlan().toString()


def test_distinct_by_keeps_one_row_per_key(spark):
    # Made-up rows: key 1 has an identical copy; the wide column forces the window path.
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)]
    wide = spark.createDataFrame(rows, "k int, s string")
    narrow = wide.select("k", F.length("s").alias("n"))
    assert sorted(tuple(r) for r in distinct_by(wide, ["k"]).collect()) == [(1, "a"), (2, "b"), (3, None)]
    assert sorted(tuple(r) for r in distinct_by(narrow, ["k"]).collect()) == [(1, 1), (2, 1), (3, None)]
