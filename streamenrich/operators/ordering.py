"""Order-dependent steps that stay parallel when one key or partition holds most rows.

A window over a whole key puts that key in one task. The helpers here cut each group into chunks
(a time bucket or an offset range), work inside each chunk with a window, and carry what crosses a
chunk boundary through a small table with one row per (group, chunk). The results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.common import tasks_for

_MICROS = 1_000_000


def time_chunk(ts: Column | str, seconds: int) -> Column:
    """Number of the ``seconds``-long bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * _MICROS)).cast("long")


def number_rows(df: DataFrame, order: list[str], time_col: str, name: str = "seq",
                bucket_seconds: int = 1) -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order``, whose first column is ``time_col``.

    Rows are counted per time bucket; a running sum over the bucket counts (one row per
    non-empty bucket) gives each bucket's first number, and a window inside each bucket gives the
    rest. No task ever sees more than one bucket of rows.
    """
    b = time_chunk(time_col, bucket_seconds)
    with_b = df.withColumn("_nb", b)
    counts = with_b.groupBy("_nb").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_nb", (F.sum("_n").over(Window.orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    inner = Window.partitionBy("_nb").orderBy(*order)
    return (with_b.join(starts, "_nb")
            .withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + F.row_number().over(inner))
                        .cast("long"))
            .drop("_nb", "_start"))


def last_before(df: DataFrame, group: list[str], order: list[str], chunk: Column, value: Column,
                name: str, include: Column | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the last row strictly before this one, in ``order`` within
    ``group``, among the rows where ``include`` holds; null when there is none.

    ``chunk`` must not decrease along ``order`` within a group (a time bucket of the first order
    column, for example).
    """
    inc = include if include is not None else F.lit(True)
    keyed = df.withColumn("_chunk", chunk).withColumn("_val", F.when(inc, value))
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in", F.last("_val", ignorenulls=True).over(within))
    order_key = F.struct(*[F.col(c) for c in order])
    # One row per (group, chunk): the chunk's last included value, null when it has none.
    summary = keyed.groupBy(*group, "_chunk").agg(
        F.max_by("_val", F.when(F.col("_val").isNotNull(), order_key)).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = summary.select(*group, "_chunk",
                               F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    return (keyed.join(carry_all, [*group, "_chunk"], "left")
            .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_chunk", "_val", "_in", "_carry"))


def max_before(df: DataFrame, group: list[str], order: str, chunk: Column, value: str,
               name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the group strictly before in ``order``."""
    keyed = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in", F.max(value).over(within))
    summary = keyed.groupBy(*group, "_chunk").agg(F.max(value).alias("_m"))
    across = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*group, "_chunk", F.max("_m").over(across).alias("_carry"))
    return (keyed.join(carry, [*group, "_chunk"], "left")
            .withColumn(name, F.greatest(F.col("_in"), F.col("_carry")))
            .drop("_chunk", "_in", "_carry"))


def next_after(df: DataFrame, group: list[str], order: str, chunk: Column, name: str) -> DataFrame:
    """Add ``name``: the next greater-or-equal ``order`` value in the group, null for the last."""
    keyed = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*group, "_chunk").orderBy(order)
    keyed = keyed.withColumn("_in", F.lead(order).over(within))
    summary = keyed.groupBy(*group, "_chunk").agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*group).orderBy("_chunk")
    carry = summary.select(*group, "_chunk", F.lead("_first").over(across).alias("_carry"))
    return (keyed.join(carry, [*group, "_chunk"], "left")
            .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_chunk", "_in", "_carry"))


def balanced_time_chunk(df: DataFrame, group: list[str], time_col: str, name: str = "_tchunk",
                        rows_per_chunk: int = 200_000) -> DataFrame:
    """Add ``name``: a time chunk per group sized so that a chunk holds about ``rows_per_chunk``
    rows. A hot key gets short chunks and a quiet key a single one, so that no window over
    (group, chunk) holds more than about ``rows_per_chunk`` rows of evenly spread traffic.

    Only groups with more rows than that are cut. They are few, so all tasks get their widths, and the
    rows stay where they are. The chunk never decreases as time grows within a group, as ``last_before``
    requires. The rows are then dealt by group and chunk to as many tasks as their number asks for.
    """
    busy = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.unix_micros(time_col)).alias("_t0"),
        F.max(F.unix_micros(time_col)).alias("_t1")).filter(F.col("_n") > rows_per_chunk)
    span = F.col("_t1") - F.col("_t0") + 1
    width = F.greatest(F.lit(1_000_000), F.ceil(span * F.lit(rows_per_chunk) / F.col("_n"))).cast("long")
    chunk = F.floor((F.unix_micros(time_col) - F.col("_t0")) / F.col("_w"))
    chunked = (df.join(F.broadcast(busy.select(*group, "_t0", width.alias("_w"))), group, "left")
               .withColumn(name, F.coalesce(chunk, F.lit(0)).cast("long")).drop("_t0", "_w"))
    return chunked.repartition(tasks_for(df.count(), df.sparkSession, rows_per_chunk), *group, name)
