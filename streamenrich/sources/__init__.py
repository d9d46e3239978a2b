"""Readers and writers: topics (Kafka or stored), tables of the lookup service, folder sinks."""

from streamenrich.sources.topic import (
    read_stored_topic,
    distinct_records,
    read_kafka_topic,
    read_kafka_table,
    stage_topic_files,
    read_topic_files_stream,
)
from streamenrich.sources.tables import read_table
from streamenrich.sources.sinks import write_topic, write_topic_stream, write_folder

__all__ = [
    "read_stored_topic",
    "distinct_records",
    "read_kafka_topic",
    "read_kafka_table",
    "stage_topic_files",
    "read_topic_files_stream",
    "read_table",
    "write_topic",
    "write_topic_stream",
    "write_folder",
]
