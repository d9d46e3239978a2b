"""The streaming job with retries: lookups that fail for a passing reason are made again a minute later.

A minute means one in the messages' own time. After each micro-batch, the records that wait for another
call lie in a ``KeyedTable``, with the time at which it is due. A later micro-batch makes the calls that
are due by its latest message, one for each record, along with those of its new messages. When the stream
has come to its end, ``finish_retries`` makes the calls that are still due.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamenrich import schemas
from streamenrich.operators import messages as msg
from streamenrich.operators.responses import RETRYABLE, decode_responses, rejected
from streamenrich.plans.enrichment import ENRICHED_COLUMNS, recorded_service, service_lookup
from streamenrich.sources.keyed_table import KeyedTable
from streamenrich.streaming.jobs import _batch_path, _start, decoded_batch, once, read_output
from streamenrich.streaming.seen import mark_seen, marks_of, not_seen, seen_offsets

ID = schemas.RECORD_ID
#: Versions of the waiting table for each micro-batch: its own, then those of the calls after the end.
STEPS = 100


def waiting_calls(spark: SparkSession, root: str) -> KeyedTable:
    """The records that wait for another call: ``timestamp`` is when, ``attempts`` the calls made so far."""
    return KeyedTable(spark, f"{root}/waiting", "topic string, partition int, offset long, timestamp timestamp, "
                      "value int, transformed string, attempts int", ID)


class Retries:
    """Calls the service for records and keeps those that have to be called again.

    Each record ends once: in ``enriched`` if a call is ok, else in ``rejected`` with its last call's outcome.
    """

    def __init__(self, spark: SparkSession, root: str, lookup, retries: int = 3, spacing_seconds: int = 60):
        self.spark, self.root, self.lookup = spark, root, lookup
        self.retries, self.spacing = retries, dt.timedelta(seconds=spacing_seconds)
        self.waiting = waiting_calls(spark, root)

    def written(self, rows: DataFrame, table: str, step: int) -> DataFrame:
        path = _batch_path(self.root, table, step)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def call(self, due: DataFrame, step: int) -> None:
        """One call for each record of ``due``; a step that is done again replaces what it wrote."""
        calls = self.written(self.lookup(due).select(
            *ID, "timestamp", "value", "transformed", (F.col("attempts") + 1).alias("attempts"),
            "outcome", "error", "serviceResponse"), "calls", step)
        again = F.col("outcome").isin(RETRYABLE) & (F.col("attempts") <= self.retries)
        ended = calls.filter(~again)
        self.written(decode_responses(ended).select(*ENRICHED_COLUMNS, "attempts", "outcome"), "enriched", step)
        self.written(rejected(ended).select(*ID, "value", "transformed", "attempts", "outcome", "error"), "rejected", step)
        changed = calls.filter(again | (F.col("attempts") > 1)).select(
            *ID, (F.col("timestamp") + self.spacing).alias("timestamp"), "value", "transformed", "attempts",
            again.alias("again"))
        self.waiting.update(changed, step, lambda held, new: held.join(new.select(*ID), ID, "left_anti").unionByName(
            new.filter("again").drop("again")))


def enrich_stream_with_retries(records: DataFrame, tables: str | None, root: str, checkpoint: str,
                               retries: int = 3, spacing_seconds: int = 60, distinct: bool = True,
                               available_now: bool = True, name: str = "enrich-with-retries", lookup=None) -> StreamingQuery:
    """Enrich a stream, calling up to ``retries`` times more, ``spacing_seconds`` apart, for a record whose
    call ended in a timeout, a transport error or a server error.

    Invalid payloads go to ``quarantine``. ``lookup`` is as in ``jobs.enrich_stream``.
    """
    spark = records.sparkSession
    seen = seen_offsets(spark, f"{root}/seen")
    job = Retries(spark, root, lookup or service_lookup(recorded_service(spark, tables)), retries, spacing_seconds)

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decoded_batch(df)
        marks = marks_of(decoded).persist()
        new = not_seen(decoded, marks, seen, batch_id) if distinct else decoded
        job.written(once(msg.invalid_messages(new), distinct), "quarantine", batch_id * STEPS)
        valid = msg.transform_messages(once(msg.valid_messages(new).select(*ID, "timestamp", "value"), distinct, decoded.count()))
        now = decoded.agg(F.max("timestamp")).first()[0]
        waiting = job.waiting.read(before=batch_id * STEPS).filter(F.col("timestamp") <= F.lit(now))
        job.call(valid.withColumn("attempts", F.lit(0)).unionByName(waiting), batch_id * STEPS)
        if distinct:
            mark_seen(marks, seen, batch_id)
        marks.unpersist()
        decoded.unpersist()

    return _start(records, batch, checkpoint, name, available_now=available_now)


def finish_retries(spark: SparkSession, tables: str | None, root: str, retries: int = 3, spacing_seconds: int = 60,
                   lookup=None) -> None:
    """Make the calls that still wait after the last message of a stream that has stopped.

    If this is broken off, run it again before the stream goes on; it continues where it was.
    """
    job = Retries(spark, root, lookup or service_lookup(recorded_service(spark, tables)), retries, spacing_seconds)
    step = job.waiting.version()[0]
    while not (due := job.waiting.read()).isEmpty():
        step += 1
        job.call(due, step)


def read_ended(spark: SparkSession, root: str) -> DataFrame:
    """One row for each record that ended: its number of calls, and the outcome and response of the last."""
    return read_output(spark, root, "enriched").unionByName(
        read_output(spark, root, "rejected"), allowMissingColumns=True).select(
        *ID, "value", "transformed", "attempts", "outcome", "error", *schemas.RESPONSE_FIELDS)
