"""A table that grows by whole runs, each of which also commits how far it has read.

A run writes its rows to a folder of its own, which nobody reads yet. Then it writes its manifest: one small
file that names this folder and the next offset of each partition. Rows and offsets count from the moment
this file appears, so a run that breaks off before leaves neither, and the next one starts where it did.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import schemas

_MANIFEST = ("run string, data string, committed_at timestamp, "
             "ends array<struct<topic: string, partition: int, committed_offset: long>>")


class RunTable:
    """The runs under ``folder``, whose rows have the columns of ``schema``. One run may write at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def manifests(self) -> DataFrame:
        """One row per finished run: its name, folder, time, and the next offset of each partition it read."""
        try:
            return self.spark.read.schema(_MANIFEST).parquet(f"{self.folder}/manifests")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST)

    def has(self, run: str) -> bool:
        return not self.manifests().filter(F.col("run") == run).isEmpty()

    def commits(self, group_id: str) -> DataFrame:
        """The offsets that the runs committed, as commits of a consumer group."""
        return self.manifests().select("committed_at", F.inline("ends")).select(
            F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset", "committed_at",
            F.lit(None).cast("string").alias("metadata"))

    def write_rows(self, rows: DataFrame) -> str:
        """Write a run's rows where ``finish`` can take them from; until then they are no part of the table."""
        data = f"data/{uuid.uuid4().hex}"
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(f"{self.folder}/{data}")
        return data

    def finish(self, run: str, data: str, ends: DataFrame) -> None:
        """Make a run's rows and its ``ends`` (topic, partition, committed_offset) count, in one step."""
        listed = ends.agg(F.collect_list(F.struct("topic", "partition", "committed_offset")).alias("ends"))
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        listed.select(F.lit(run).alias("run"), F.lit(data).alias("data"), now.alias("committed_at"), "ends").coalesce(
            1).write.mode("append").parquet(f"{self.folder}/manifests")

    def read(self) -> DataFrame:
        """The rows of all finished runs."""
        folders = [f"{self.folder}/{r.data}" for r in self.manifests().select("data").collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def record_schema(*names: str):
    """The schema of enriched records, with further columns of the kinds ``name type``."""
    from pyspark.sql import types as T

    fields = [f for f in schemas.TOPIC_RECORD.fields if f.name in schemas.RECORD_ID]
    fields += [T.StructField(f.name, f.dataType) for f in (
        *schemas.TRANSFORMED_MESSAGE.fields, *schemas.SERVICE_RESPONSE.fields)]
    return T.StructType(fields + [f for n in names for f in T.StructType.fromDDL(n).fields])
