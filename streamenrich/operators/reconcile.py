"""Compare the records that a job was given with those in its outputs, by bitmaps of their offsets.

Each block of offsets of a partition becomes a bitmap, however many records it has. Only where a block of
the outputs has more rows than bits are ids compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.operators.common import materialize
from streamenrich.operators.offsets import PARTITION


def _bits(where: str) -> str:
    return f"bitmap_count(bitmap_construct_agg(bitmap_bit_position(offset)) filter (where {where}))"


def reconcile(records: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per partition of ``records``: how many they are, the rows in each output, ``missing`` and ``repeated``.

    Copies of a record count once in ``records``. ``missing`` are those in no output, ``repeated`` the records
    with more than one row in all outputs together.
    """
    ids = [*PARTITION, "offset"]
    parts = [df.select(*ids, F.lit(name).alias("output")) for name, df in outputs.items()]
    found = reduce(DataFrame.union, parts).withColumn("block", F.bitmap_bucket_number("offset"))
    given = records.select(*ids, F.lit(None).cast("string").alias("output"), F.bitmap_bucket_number("offset").alias("block"))
    blocks = materialize(given.union(found).groupBy(*PARTITION, "block").agg(
        F.expr(_bits("output is null")).alias("records"), F.expr(_bits("output is not null")).alias("found"),
        F.expr(_bits("true")).alias("either"), F.count("output").alias("rows"),
        *[F.count_if(F.col("output") == name).alias(name) for name in outputs]))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    report = blocks.groupBy(*PARTITION).agg(
        total("records").alias("records"), *[total(name).alias(name) for name in outputs],
        total(F.col("either") - F.col("found")).alias("missing")).filter("records > 0")
    doubled = blocks.filter("rows > found").select(*PARTITION, "block")
    if doubled.isEmpty():
        return report.withColumn("repeated", F.lit(0).cast("long"))
    copies = found.join(doubled, [*PARTITION, "block"], "left_semi").groupBy(*ids).count().filter("count > 1")
    counts = copies.groupBy(*PARTITION).agg(F.count("*").alias("repeated"))
    return report.join(counts, PARTITION, "left").fillna(0, ["repeated"])
