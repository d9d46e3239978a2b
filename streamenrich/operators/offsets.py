"""Consumer offsets and the stored topic's offset structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamenrich.operators.common import broadcast_if_small
from streamenrich.operators.ordering import max_before, next_after

PARTITION = ["topic", "partition"]
COMMIT_KEY = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition: its commit with the greatest committed_at,
    ties to the greater committed_offset. Identical copies do not change the result."""
    win = F.max_by(F.struct("committed_offset", "committed_at", "metadata"),
                   F.struct("committed_at", "committed_offset"))
    return (commits.groupBy(*COMMIT_KEY).agg(win.alias("_w"))
            .select(*COMMIT_KEY, "_w.committed_offset", "_w.committed_at", "_w.metadata"))


def start_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """The offset a group resumes from in each partition it has committed in."""
    return (latest_commits(commits.filter(F.col("group_id") == group_id))
            .select(*PARTITION, F.col("committed_offset").alias("start_offset")))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """The records at or after their partition's start offset; partitions without one start at 0.

    ``starts`` has one row per partition, so it is as small as the topic's partition count.
    """
    joined = records.join(broadcast_if_small(starts), PARTITION, "left")
    return (joined.filter(F.col("offset") >= F.coalesce(F.col("start_offset"), F.lit(0)))
            .drop("start_offset"))


def records_between(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records from ``start_offset`` up to before ``committed_offset`` of their partition in ``ranges``."""
    joined = records.join(broadcast_if_small(ranges), PARTITION)
    return joined.filter("offset >= start_offset and offset < committed_offset").select(*records.columns)


def new_ranges(records: DataFrame, starts: DataFrame) -> DataFrame:
    """``topic, partition, start_offset, committed_offset`` of the partitions in which ``records`` reach
    beyond their start, which is 0 where ``starts`` has none."""
    reached = records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("committed_offset"))
    return reached.join(starts, PARTITION, "left").select(
        *PARTITION, F.coalesce("start_offset", F.lit(0)).cast("long").alias("start_offset"), "committed_offset").filter(
            "committed_offset > start_offset")


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below that of the group's previous commit in the partition."""
    w = Window.partitionBy(*COMMIT_KEY).orderBy("committed_at", "committed_offset")
    return (commits.distinct()
            .withColumn("previous_offset", F.lag("committed_offset").over(w))
            .filter(F.col("committed_offset") < F.col("previous_offset"))
            .select(*COMMIT_KEY, "committed_at", "committed_offset", "previous_offset", "metadata"))


def consumer_lag(commits: DataFrame, record_ids: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition it has committed in.

    ``record_ids`` holds one row per stored record (topic, partition, offset). The groups'
    positions (one row per group and partition) are broadcast to the records unless there are too many,
    and one aggregate, combined on the map side, gives each partition's end and each group's backlog in a single pass over the records.
    """
    pos = latest_commits(commits).select(*COMMIT_KEY, "committed_offset")
    per = (record_ids.join(broadcast_if_small(pos), PARTITION)
           .groupBy(*COMMIT_KEY)
           .agg((F.max("offset") + 1).alias("end_offset"),
                F.count(F.when(F.col("offset") >= F.col("committed_offset"), 1)).alias("backlog_records")))
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("long")
    return (pos.join(per, COMMIT_KEY, "left")
            .select(*COMMIT_KEY, "committed_offset", end.alias("end_offset"),
                    F.greatest(end - F.col("committed_offset"), F.lit(0)).cast("long").alias("lag"),
                    F.coalesce(F.col("backlog_records"), F.lit(0)).cast("long").alias("backlog_records")))


def offset_gaps(record_ids: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and greatest present offset."""
    present = record_ids.select(*PARTITION, "offset").dropDuplicates()
    nxt = next_after(present, PARTITION, "offset", F.floor(F.col("offset") / chunk_size), "_next")
    return (nxt.filter(F.col("_next") > F.col("offset") + 1)
            .select(*PARTITION, (F.col("offset") + 1).alias("gap_start"),
                    (F.col("_next") - 1).alias("gap_end"),
                    (F.col("_next") - F.col("offset") - 1).alias("missing")))


def redelivered_records(records: DataFrame) -> DataFrame:
    """Record ids with more than one stored row, and how many."""
    return (records.groupBy(*PARTITION, "offset").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def late_records(records: DataFrame, threshold_seconds: float = 60.0,
                 chunk_size: int = 100_000) -> DataFrame:
    """Records more than ``threshold_seconds`` older than the newest earlier record of their
    partition (earlier by offset)."""
    m = max_before(records.select(*PARTITION, "offset", "timestamp"), PARTITION, "offset",
                   F.floor(F.col("offset") / chunk_size), "timestamp", "_m")
    lateness = (F.unix_micros("_m") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (m.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > threshold_seconds)
            .select(*PARTITION, "offset", "timestamp", "lateness_seconds"))
