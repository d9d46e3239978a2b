"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_by(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``, for inputs whose rows with equal keys are identical copies.

    Fixed-width columns go through a hash aggregate, which combines copies before the shuffle.
    Wider columns (strings, binaries, arrays) would force a sort-based aggregate, so those inputs
    keep their first row by a window over the keys instead, sorting only after the shuffle.
    """
    others = [f for f in df.schema.fields if f.name not in keys]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in others):
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*(order or [F.lit(0)]))
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns so that later filters read them instead of computing them again.

    A projection computes a repeated subexpression once, a filter does not, and Catalyst pushes
    filters below the projection that defines their columns. The new columns are therefore built
    in one projection and passed on through a one-element ``inline``, which filters cannot cross.
    """
    packed = df.withColumn("_once", F.struct(*[c.alias(n) for n, c in columns.items()]))
    return packed.select(*df.columns, F.inline(F.array(F.col("_once"))))


def spread_input(df: DataFrame, min_partitions: int | None = None,
                 keys: list[str] | None = None) -> DataFrame:
    """Spread rows over the cores when a scan yields fewer splits than there are cores.

    A parquet row group cannot be split, so a small table may be read by a single task. Large
    inputs already have many splits and pass through unchanged, with no extra shuffle. With
    ``keys`` the rows are hash-partitioned on them, so that a later step grouping by those keys
    (removing copies of a record, for example) needs no exchange of its own.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, *keys) if keys else df.repartition(want)
    return df


def broadcast_if_small(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most`` rows; beyond that, Spark picks the join.

    For small results whose size Spark overestimates, such as one row per topic partition. They are
    counted first, so they should be cheap.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and continue from the written copy.

    For results that later steps read more than once: Spark would otherwise compute them again
    for each reader, and for service calls that means calling the service again. The checkpoint
    folder is shared by the executors, so the copy survives the loss of any of them.
    """
    from streamenrich.session import checkpoint_root

    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a parquet table under the checkpoint root.

    Made for many narrow rows, which take a fraction of the space by column. Readers take the columns that
    they need, and count the rows without reading any.
    """
    from streamenrich.session import new_run_dir

    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def busy_keys(keys: DataFrame, most: int) -> list:
    """The values of the only column of ``keys`` that more than ``most`` rows have.

    There is at most one for every ``most`` rows, so they can be listed in an expression.
    """
    name = keys.columns[0]
    counted = keys.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    return [row[0] for row in counted.filter(F.col("_n") > most).select(name).collect()]


def tasks_for(rows: int, spark: SparkSession, rows_per_task: int = 200_000) -> int:
    """How many tasks to deal ``rows`` to, so that one holds no more of a larger input than of a small one."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_task)
