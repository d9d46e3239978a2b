"""Topic sources: Kafka, a stored copy of a topic, and a file replay of it as a stream.

A record is identified by (topic, partition, offset). A stored copy may hold a redelivered record
twice, as identical rows; ``distinct_records`` keeps one. Kafka itself never returns an offset
twice, so a live source needs no such step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamenrich import schemas
from streamenrich.operators.common import spread_input
from streamenrich.sources.tables import table_path


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id. Copies are identical, so any row of an id may stand for it."""
    return records.dropDuplicates(schemas.RECORD_ID)


def read_stored_topic(spark: SparkSession, folder: str, name: str = "topic_records",
                      distinct: bool = True) -> DataFrame:
    """Read a stored topic with the record schema (declared, never inferred)."""
    df = spread_input(spark.read.schema(schemas.TOPIC_RECORD).parquet(table_path(folder, name)),
                      keys=schemas.RECORD_ID)
    return distinct_records(df) if distinct else df


def _kafka_options(brokers: str, topic: str, group_id: str | None) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    if group_id:
        opts["groupIdPrefix"] = group_id
    return opts


def read_kafka_topic(spark: SparkSession, brokers: str, topic: str, group_id: str | None = None,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream from the earliest offsets.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath. The columns are those of
    ``schemas.TOPIC_RECORD``.
    """
    reader = spark.readStream.format("kafka").options(**_kafka_options(brokers, topic, group_id))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in schemas.TOPIC_RECORD.fields])


def read_kafka_table(spark: SparkSession, brokers: str, topic: str,
                     starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Read a topic's offset range as a table; ``starting_offsets`` may be a per-partition JSON."""
    opts = _kafka_options(brokers, topic, None)
    opts["startingOffsets"] = starting_offsets
    opts["endingOffsets"] = ending_offsets
    return (spark.read.format("kafka").options(**opts).load()
            .select(*[f.name for f in schemas.TOPIC_RECORD.fields]))


def stage_topic_files(records: DataFrame, folder: str, files: int) -> str:
    """Write stored records as ``files`` parquet files cut by (partition, offset) ranges.

    A file stream over the folder then replays the topic in micro-batches, as a broker would deliver
    it, with ``maxFilesPerTrigger`` choosing the batch size. Returns the folder.
    """
    (records.repartitionByRange(files, "partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .write.mode("errorifexists").parquet(folder))
    return folder


def read_topic_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1,
                            schema=schemas.TOPIC_RECORD) -> DataFrame:
    """Stream the parquet files under ``folder`` (subfolders included) with a declared schema,
    oldest file first, ``max_files_per_trigger`` files per micro-batch (None: all there are)."""
    reader = (spark.readStream.schema(schema)
              .option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
