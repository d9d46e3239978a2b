"""The lookup service's data kept as a table: current, as of an instant, history, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.operators import dimension as dim
from streamenrich.operators import messages as msg
from streamenrich.operators.asof import as_of_join
from streamenrich.plans.enrichment import valid_records
from streamenrich.session import new_run_dir
from streamenrich.sources.tables import read_table

ID = schemas.RECORD_ID
AS_OF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "lookup_changes")


def dimension_current(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """The current service data: one row per key whose latest change is an upsert, written as a
    table clustered by key under the session's checkpoint folder and read back."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dim.write_keyed_table(dim.current_dimension(changes(spark, tables)),
                                 new_run_dir(spark, "dimension-current"), n)


def dimension_as_of(spark: SparkSession, tables: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The service data as it stood at ``instant``."""
    return dim.current_dimension(changes(spark, tables), as_of=instant)


def dimension_history(spark: SparkSession, tables: str) -> DataFrame:
    """Validity intervals of each key's data (a type-2 history)."""
    return dim.dimension_history(changes(spark, tables))


def enrich_from_table(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich valid messages from the current dimension table instead of the service.

    The dimension has one row per key, so each message meets at most one row. Spark broadcasts it
    when its estimated size is under the broadcast threshold and otherwise shuffles both sides,
    with adaptive execution splitting a hot key's partitions.
    """
    d = dim.complete_rows(dim.current_dimension(changes(spark, tables))).select("value", *schemas.RESPONSE_FIELDS)
    m = msg.transform_messages(valid_records(spark, tables).select(*ID, "value"))
    return m.join(d, "value").select(*ID, *schemas.ENRICHED_FIELDS)


def enrich_from_table_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Point-in-time enrichment: each message meets the key's change current at its timestamp."""
    return enrich_as_of(spark, tables, changes(spark, tables))


def enrich_as_of(spark: SparkSession, tables: str, log: DataFrame) -> DataFrame:
    """``enrich_from_table_as_of`` with any change log."""
    m = msg.transform_messages(valid_records(spark, tables).select(*ID, "timestamp", "value"))
    c = log.select("value", "change_id", "changed_at", "op", *schemas.RESPONSE_FIELDS)
    joined = as_of_join(m, c, key="value", row_time="timestamp", version_time="changed_at",
                        tiebreak="change_id", how="inner", prefix="c_")
    joined = joined.filter(F.col("c_op") == "upsert")
    for f in schemas.RESPONSE_FIELDS:
        joined = joined.filter(F.col("c_" + f).isNotNull()).withColumn(f, F.col("c_" + f))
    return joined.select(*ID, *schemas.ENRICHED_FIELDS, F.col("c_change_id").alias("change_id"))


def dimension_missing_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that messages ask for but the current dimension lacks, with their message counts."""
    counts = valid_records(spark, tables).groupBy("value").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(dim.current_dimension(changes(spark, tables)).select("value"), "value", "left_anti")


def unused_dimension_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the current dimension that no valid message carries."""
    keys = valid_records(spark, tables, distinct=False).select("value").distinct()
    return (dim.current_dimension(changes(spark, tables)).join(keys, "value", "left_anti")
            .select("value", "changed_at", "change_id"))
