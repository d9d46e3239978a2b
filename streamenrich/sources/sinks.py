"""Sinks: the output topic, and folders written once per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def write_topic(payloads: DataFrame, brokers: str, topic: str) -> None:
    """Write a ``value`` column of payloads to a topic, with no record key (needs spark-sql-kafka)."""
    (payloads.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def write_topic_stream(payloads: DataFrame, brokers: str, topic: str, checkpoint: str,
                       query_name: str) -> DataStreamWriter:
    """A named, checkpointed stream writer of payloads to a topic (at least once)."""
    return (payloads.select("value").writeStream.format("kafka")
            .queryName(query_name)
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append"))


def write_folder(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write a table to a folder, replacing what an earlier attempt at the same folder left."""
    df.write.mode("overwrite").format(fmt).save(folder)
