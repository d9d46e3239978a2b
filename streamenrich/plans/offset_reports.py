"""Consumer-group positions, lag and rewinds of the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamenrich import schemas
from streamenrich.operators import offsets as off
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic


def latest_commits(spark: SparkSession, tables: str) -> DataFrame:
    """Each consumer group's current position in each partition."""
    return off.latest_commits(read_table(spark, tables, "offset_commits"))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each group is behind each partition's end, in offsets and in stored records."""
    ids = (read_stored_topic(spark, tables, distinct=False).select(*schemas.RECORD_ID)
           .dropDuplicates(schemas.RECORD_ID))
    return off.consumer_lag(read_table(spark, tables, "offset_commits"), ids)


def commit_rewinds(spark: SparkSession, tables: str) -> DataFrame:
    """Commits that move a group backwards in a partition."""
    return off.commit_rewinds(read_table(spark, tables, "offset_commits"))
