"""Reports on the stored input topic: volumes, keys, payload shapes and invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.functions.payloads import utc_date, utc_floor
from streamenrich.operators import messages as msg
from streamenrich.operators import offsets as off
from streamenrich.operators.common import materialize
from streamenrich.operators.ordering import number_rows
from streamenrich.plans.enrichment import decoded_records, valid_records
from streamenrich.sources.topic import read_stored_topic

ID = schemas.RECORD_ID
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def source_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic as an ordered source: records numbered 1, 2, 3 in message order
    (timestamp, partition, offset), with the payload as text."""
    recs = read_stored_topic(spark, tables, distinct=False).select(
        *ID, "timestamp", F.col("value").cast("string").alias("payload"))
    recs = materialize(recs.distinct())
    return number_rows(recs, MESSAGE_ORDER, "timestamp").select("seq", *ID, "timestamp", "payload")


def reject_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many invalid records there are for each reason."""
    return (decoded_records(spark, tables).filter(~F.col("valid"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def records_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Records and invalid records per UTC minute of record time."""
    d = decoded_records(spark, tables)
    return (d.groupBy(utc_floor("timestamp", 60).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~F.col("valid"), 1)).alias("invalid")))


def top_keys(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most valid messages, ties to the smaller key, with their share."""
    counts = materialize(
        valid_records(spark, tables).groupBy("value").agg(F.count(F.lit(1)).alias("messages")))
    total = counts.agg(F.sum("messages")).scalar()
    # orderBy + limit runs as a per-partition top-k followed by one small merge.
    top = counts.orderBy(F.desc("messages"), F.asc("value")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("value")))
    return top.select(rank.cast("int").alias("rank"), "value", "messages",
                      (F.col("messages") / total).cast("double").alias("share"))


def keys_across_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose valid messages lie in more than one partition of a topic."""
    per = (valid_records(spark, tables)
           .groupBy("value", "topic").agg(F.countDistinct("partition").alias("partitions"),
                                          F.count(F.lit(1)).alias("messages")))
    return (per.groupBy("value").agg(F.max("partitions").alias("_most"),
                                     F.sum("partitions").cast("long").alias("partitions"),
                                     F.sum("messages").cast("long").alias("messages"))
            .filter(F.col("_most") > 1).drop("_most"))


def key_payload_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Records with a record key that is not the payload's key written in decimal."""
    recs = read_stored_topic(spark, tables, distinct=False).filter(F.col("key").isNotNull())
    d = msg.decode_messages(recs, keep=["key"])
    record_key = F.col("key").cast("string")
    return (d.filter(~F.col("valid") | (record_key != F.col("value").cast("string")))
            .select(*ID, record_key.alias("record_key"), "value"))


def oversized_messages(spark: SparkSession, tables: str, limit_bytes: int = 1024) -> DataFrame:
    """Records whose payload is longer than ``limit_bytes`` bytes."""
    d = decoded_records(spark, tables, keep=["payload_bytes"])
    return (d.filter(F.col("payload_bytes") > limit_bytes)
            .select(*ID, F.col("payload_bytes").cast("int").alias("bytes"), "value"))


def payload_field_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct sets of top-level field names of valid payloads, with how many records carry each."""
    fields = msg.top_level_fields(
        valid_records(spark, tables, keep=["payload_text"], distinct=False)).select(*ID, "fields")
    # Copies go once payloads are reduced to their field names.
    return fields.distinct().groupBy("fields").agg(F.count(F.lit(1)).alias("records"))


def new_keys_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """How many keys appear for the first time on each UTC day."""
    first = valid_records(spark, tables, distinct=False).groupBy("value").agg(F.min("timestamp").alias("first"))
    return (first.groupBy(utc_date("first").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_keys")))


def peak_call_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour: the calls made (one per valid record) and the most in one whole second."""
    per_second = (valid_records(spark, tables)
                  .groupBy(utc_floor("timestamp", 1).alias("second"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_second.groupBy(utc_floor("second", 3600).alias("hour_start"))
            .agg(F.sum("n").cast("long").alias("calls"),
                 F.max("n").cast("long").alias("peak_second_calls")))


def distinct_keys_per_hour_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    return (valid_records(spark, tables, distinct=False)
            .groupBy(utc_floor("timestamp", 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_keys")))


def heavy_hitter_keys_approx(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the valid messages, with their counts.

    The per-key counts are combined on the map side before the shuffle, so a hot key adds no
    skew; the counts are exact, which is within any estimate's tolerance.
    """
    counts = materialize(
        valid_records(spark, tables).groupBy("value").agg(F.count(F.lit(1)).alias("messages")))
    total = counts.agg(F.sum("messages")).scalar()
    return (counts.filter(F.col("messages") >= total * F.lit(share))
            .select("value", F.col("messages").cast("double").alias("messages")))


def partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, invalid records and distinct keys."""
    d = decoded_records(spark, tables)
    return (d.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp"),
                 F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
                 F.countDistinct("value").alias("keys")))


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing offsets inside each partition of the stored topic."""
    return off.offset_gaps(read_stored_topic(spark, tables, distinct=False).select(*ID))


def redelivered_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records stored more than once, with the number of copies."""
    return off.redelivered_records(read_stored_topic(spark, tables, distinct=False).select(*ID))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records more than a minute older than an earlier record of their partition."""
    recs = read_stored_topic(spark, tables, distinct=False).select(*ID, "timestamp").dropDuplicates(ID)
    return off.late_records(recs)
