"""The streaming jobs run over a file replay of the stored topic, with one restart midway.

Each query stages the topic's records (copies included) as parquet files in a fresh folder under
the session's checkpoint root, streams the first half as one micro-batch, stops, adds the second half
and restarts from the same checkpoint. A half has as many files as the topic's scan has tasks, so the
replay spreads with the input. The result read back from the output folders is the job's final answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.operators import dimension as dim
from streamenrich.operators.ordering import max_before
from streamenrich.operators.reconcile import reconcile
from streamenrich.session import new_run_dir
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic, read_topic_files_stream
from streamenrich.streaming import jobs, retries


def _staged_halves(df: DataFrame, folder: str, order_col: str) -> list[Callable[[], None]]:
    top = df.agg(F.max(order_col)).first()[0] or 0
    cut = top // 2 + 1
    halves = [df.filter(F.col(order_col) < cut), df.filter(F.col(order_col) >= cut)]

    return _writers(halves, folder)


def _writers(halves: list[DataFrame], folder: str) -> list[Callable[[], None]]:
    return [lambda p=p, i=i: p.write.parquet(f"{folder}/half={i}") for i, p in enumerate(halves)]


def _run_with_restart(spark: SparkSession, staged: list[Callable[[], None]],
                      start: Callable[[], object]) -> None:
    for stage in staged:
        stage()
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _topic_replay(spark: SparkSession, tables: str, name: str):
    run = new_run_dir(spark, name)
    source = f"{run}/source"
    staged = _staged_halves(read_stored_topic(spark, tables, distinct=False), source, "offset")
    return run, staged, lambda: _file_stream(spark, source)


def _file_stream(spark: SparkSession, folder: str, schema=schemas.TOPIC_RECORD) -> DataFrame:
    return read_topic_files_stream(spark, folder, None, schema)


def enrich_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The deployed job over the replayed topic: the enriched rows it published."""
    run, staged, stream = _topic_replay(spark, tables, "enrich-stream")
    _run_with_restart(spark, staged, lambda: jobs.enrich_stream(
        stream(), tables, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_output(spark, f"{run}/out", "enriched").drop("payload")


def enrich_stream_with_retries(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid record of the replayed topic with its last call, after up to three retries a minute apart."""
    run, staged, stream = _topic_replay(spark, tables, "enrich-with-retries")
    _run_with_restart(spark, staged, lambda: retries.enrich_stream_with_retries(
        stream(), tables, f"{run}/out", f"{run}/checkpoint"))
    retries.finish_retries(spark, tables, f"{run}/out")
    return retries.read_ended(spark, f"{run}/out")


def latest_response_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed latest-response state after the whole replayed topic was consumed."""
    run, staged, stream = _topic_replay(spark, tables, "latest-response-stream")
    _run_with_restart(spark, staged, lambda: jobs.latest_response_stream(
        stream(), tables, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_keyed_state(spark, f"{run}/checkpoint")


def enrich_stream_from_table(spark: SparkSession, tables: str) -> DataFrame:
    """The replayed topic enriched against the current dimension table."""
    run, staged, stream = _topic_replay(spark, tables, "enrich-stream-from-table")
    d = dim.current_dimension(read_table(spark, tables, "lookup_changes"))
    _run_with_restart(spark, staged, lambda: jobs.enrich_stream_from_table(
        stream(), d, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_output(spark, f"{run}/out", "enriched")


def dimension_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The dimension table maintained from the change log read as a stream."""
    run = new_run_dir(spark, "dimension-stream")
    source = f"{run}/source"
    staged = _staged_halves(read_table(spark, tables, "lookup_changes"), source, "change_id")
    _run_with_restart(spark, staged, lambda: jobs.dimension_stream(
        _file_stream(spark, source, schemas.LOOKUP_CHANGE), f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_dimension(spark, f"{run}/out")


def outcome_counts_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Final per-minute outcome counts of the streaming monitor."""
    run, staged, stream = _topic_replay(spark, tables, "outcomes-per-minute")
    _run_with_restart(spark, staged, lambda: jobs.outcome_counts_per_minute(
        stream(), tables, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_final_counts(spark, f"{run}/out", ["window_start", "outcome"])


def records_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Final per-minute record counts of the streaming monitor."""
    run, staged, stream = _topic_replay(spark, tables, "records-per-minute")
    _run_with_restart(spark, staged, lambda: jobs.records_per_minute(
        stream(), f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_final_counts(spark, f"{run}/out", ["window_start"])


def _staged_time_halves(df: DataFrame, folder: str) -> list[Callable[[], None]]:
    """Two halves cut at the middle of the time span, so that the second is later throughout."""
    bounds = df.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    cut = ((bounds[0] or 0) + (bounds[1] or 0)) // 2
    halves = [df.filter(F.unix_micros("timestamp") < cut), df.filter(F.unix_micros("timestamp") >= cut)]
    return _writers(halves, folder)


def enrich_cached_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The response cache as streaming state, over a replay of the topic in time order."""
    run = new_run_dir(spark, "enrich-cached-stream")
    source = f"{run}/source"
    staged = _staged_time_halves(read_stored_topic(spark, tables, distinct=False), source)
    _run_with_restart(spark, staged, lambda: jobs.enrich_cached_stream(
        _file_stream(spark, source), tables, f"{run}/out", f"{run}/checkpoint"))
    return jobs.read_output(spark, f"{run}/out", "cached")


def publish_to_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """A publishing step for ``enrich_stream``: payloads with their ``place``, which numbers the rows of
    each writing task in the order in which it writes them."""

    def publish(payloads: DataFrame, batch_id: int) -> None:
        payloads.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(
            f"{folder}/batch={batch_id}")

    return publish


def check_published_order(published: DataFrame) -> DataFrame:
    """Per input partition: micro-batches, published rows, and rows that follow a greater offset.

    Rows are compared in the order of their ``place`` within a micro-batch, by chunks of it.
    """
    seen = max_before(published, ["batch", "topic", "partition"], "place",
                      F.shiftright("place", 20), "offset", "_before")
    return seen.groupBy("topic", "partition").agg(
        F.count_distinct("batch").alias("micro_batches"), F.count("*").alias("enriched"),
        F.count_if(F.col("_before") > F.col("offset")).alias("out_of_order"))


def per_partition_order_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the job publishes each micro-batch in the order of the input partitions' offsets."""
    run, staged, stream = _topic_replay(spark, tables, "order-check")
    _run_with_restart(spark, staged, lambda: jobs.enrich_stream(
        stream(), tables, f"{run}/out", f"{run}/checkpoint", publish=publish_to_folder(f"{run}/published")))
    return check_published_order(spark.read.parquet(f"{run}/published"))


def reconcile_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each input record of the deployed job ended in exactly one of its three outputs."""
    run, staged, stream = _topic_replay(spark, tables, "reconcile")
    _run_with_restart(spark, staged, lambda: jobs.enrich_stream(stream(), tables, f"{run}/out", f"{run}/checkpoint"))
    outputs = {name: jobs.read_output(spark, f"{run}/out", folder) for name, folder in (
        ("enriched", "enriched"), ("rejected", "rejected"), ("quarantined", "quarantine"))}
    return reconcile(read_stored_topic(spark, tables, distinct=False), outputs)
