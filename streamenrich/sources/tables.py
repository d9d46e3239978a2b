"""Parquet tables of a tables folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamenrich import schemas

_DECLARED = {
    "topic_records": schemas.TOPIC_RECORD,
    "service_answers": schemas.SERVICE_ANSWER,
    "lookup_changes": schemas.LOOKUP_CHANGE,
    "offset_commits": schemas.OFFSET_COMMIT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; the job's own tables use their declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(folder, name))
