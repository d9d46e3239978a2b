"""Which records a stream has seen, as bits: one row for 64 offsets of a partition in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.sources.keyed_table import KeyedTable

BLOCK = ["topic", "partition", "block"]
_SCHEMA = "topic string, partition int, block long, bits long"


def seen_offsets(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, _SCHEMA, BLOCK)


def marks_of(records: DataFrame) -> DataFrame:
    """The blocks of a micro-batch, with a bit for each offset that it has."""
    bit = F.expr("shiftleft(1L, cast(offset & 63 as int))")
    return records.groupBy("topic", "partition", F.shiftright("offset", 6).alias("block")).agg(F.bit_or(bit).alias("bits"))


def not_seen(records: DataFrame, marks: DataFrame, seen: KeyedTable, batch_id: int) -> DataFrame:
    """``records`` without those of earlier micro-batches. Copies within this one all stay."""
    if not seen.version(before=batch_id)[1]:
        return records
    held = seen.read_touched(marks, before=batch_id).join(marks.drop("bits"), BLOCK, "left_semi")
    fresh = F.coalesce(F.getbit("bits", F.col("offset").bitwiseAND(63).cast("int")), F.lit(0)) == 0
    return records.withColumn("block", F.shiftright("offset", 6)).join(held, BLOCK, "left").filter(fresh).select(
        *records.columns)


def mark_seen(marks: DataFrame, seen: KeyedTable, batch_id: int) -> None:
    seen.update(marks, batch_id, lambda held, new: held.unionByName(new).groupBy(*BLOCK).agg(F.bit_or("bits").alias("bits")))
