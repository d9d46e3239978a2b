"""Jobs around each key's responses: latest state, merges, fallback, change feed, cache, retries,
and backfills of a time window."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.functions.payloads import utc_floor
from streamenrich.operators import dimension as dim
from streamenrich.operators import messages as msg
from streamenrich.operators.common import stored
from streamenrich.operators.latest import LATEST_COLUMNS, latest_per_key, merge_latest
from streamenrich.operators.ordering import balanced_time_chunk, last_before
from streamenrich.operators.responses import RETRYABLE, decode_responses, rejected
from streamenrich.plans.enrichment import (
    ENRICHED_COLUMNS, backfill_job, cached_lookup, enrich_batch, lookup_calls, quarantine_messages, recorded_service,
    service_lookup, valid_records)
from streamenrich.session import new_run_dir
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic

ID = schemas.RECORD_ID
MESSAGE_ORDER = ["timestamp", "partition", "offset"]
BACKFILL_START = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
SNAPSHOT = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
BACKFILL_END = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def _ok_rows(spark: SparkSession, tables: str) -> DataFrame:
    return decode_responses(lookup_calls(spark, tables))


def latest_response(spark: SparkSession, tables: str) -> DataFrame:
    """Each key's latest successful response, by message order (timestamp, partition, offset)."""
    return latest_per_key(_ok_rows(spark, tables))


def offset_runs(records: DataFrame, runs: int) -> list[DataFrame]:
    """Cut stored records into ``runs`` successive offset ranges, the same in every partition."""
    top = records.agg(F.max("offset")).first()[0] or 0
    step = top // runs + 1
    return [records.filter((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
            for i in range(runs)]


def upsert_latest_responses(spark: SparkSession, tables: str, runs: int = 3) -> DataFrame:
    """Merge successive runs' enriched rows into a latest-response table kept as parquet.

    Each run enriches one offset range of the topic and merges its rows into the table written by
    the run before, replacing a key's row only with a later one. Every merged table is written to
    the session's checkpoint folder, which also cuts the plan's lineage between runs.
    """
    folder = new_run_dir(spark, "latest-responses")
    raw = read_stored_topic(spark, tables, distinct=False)
    table = None
    for i, part in enumerate(offset_runs(raw, runs)):
        rows = decode_responses(lookup_calls(spark, tables, messages=valid_records(
            spark, tables, keep=["timestamp"], records=part)))
        merged = merge_latest(table, rows)
        path = f"{folder}/run={i}"
        merged.write.parquet(path)
        table = spark.read.parquet(path)
    return table.select(*LATEST_COLUMNS)


def enrich_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Keep a failed record when an earlier ok call of its key exists, with that call's response."""
    c = stored(lookup_calls(spark, tables).select(*ID, "timestamp", "value", "transformed", "outcome", "serviceResponse"))
    c = balanced_time_chunk(c, ["value"], "timestamp")
    c = last_before(c, ["value"], MESSAGE_ORDER, F.col("_tchunk"),
                    F.col("serviceResponse"), "_prev", include=F.col("outcome") == "ok")
    ok = F.col("outcome") == "ok"
    c = c.filter(ok | F.col("_prev").isNotNull())
    c = c.withColumn("fallback", ~ok).withColumn(
        "serviceResponse", F.when(ok, F.col("serviceResponse")).otherwise(F.col("_prev")))
    return c.select(*ID, "value", "transformed",
                    *[F.col("serviceResponse")[f].alias(f) for f in schemas.RESPONSE_FIELDS],
                    "fallback")


def response_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """The ok calls whose response differs from the key's previous ok call (the first always)."""
    c = stored(lookup_calls(spark, tables).filter(F.col("outcome") == "ok").select(
        *ID, "timestamp", "value", "serviceResponse"))
    c = balanced_time_chunk(c, ["value"], "timestamp")
    c = last_before(c, ["value"], MESSAGE_ORDER, F.col("_tchunk"), F.col("serviceResponse"), "_prev")
    changed = c.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("serviceResponse")))
    return changed.select("value", *ID, "timestamp",
                          *[F.col("serviceResponse")[f].alias(f) for f in schemas.RESPONSE_FIELDS])


def state_size_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Keys in the latest-response state at the end of each hour with an ok call."""
    ok = stored(lookup_calls(spark, tables).filter(F.col("outcome") == "ok")
                     .select("value", "timestamp"))
    hours = ok.select(utc_floor("timestamp", 3600).alias("hour_start")).distinct()
    first = (ok.groupBy("value").agg(F.min("timestamp").alias("_first"))
             .groupBy(utc_floor("_first", 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("_new")))
    w = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.join(first, "hour_start", "left")
            .select("hour_start", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w)
                    .cast("long").alias("keys_in_state")))


def retry_rejected_lookups(spark: SparkSession, tables: str, retries: int = 3,
                           spacing_seconds: int = 60) -> DataFrame:
    """Call again, up to ``retries`` times ``spacing_seconds`` apart, the records whose call ended
    with a passing failure (timeout, transport error, server error), until one does not."""
    failing, service = F.col("outcome").isin(RETRYABLE), recorded_service(spark, tables)
    pending = stored(lookup_calls(spark, tables, service=service).filter(failing).select(*ID, "value", "timestamp"))
    settled = []
    for attempt in range(2, retries + 2):
        later = pending.withColumn("timestamp", F.col("timestamp") + dt.timedelta(seconds=spacing_seconds))
        calls = stored(lookup_calls(spark, tables, messages=later, service=service).select(
            *ID, "value", "timestamp", "outcome"))
        done = calls if attempt == retries + 1 else calls.filter(~failing)
        settled.append(done.select(*ID, "value", F.lit(attempt).alias("attempts"),
                                   F.col("outcome").alias("final_outcome")))
        pending = calls.filter(failing)
    return reduce(DataFrame.union, settled)


def calls_behind_cache(spark: SparkSession, tables: str, ttl_seconds: float = 60.0, transport=None) -> DataFrame:
    """Every valid message with the answer that serves it, and whether it called the service for it."""
    messages = msg.transform_messages(valid_records(spark, tables, keep=["timestamp"]))
    lookup = cached_lookup(recorded_service(spark, tables), transport=transport, ttl_seconds=ttl_seconds)
    return lookup(messages.select(*ID, "timestamp", "value", "transformed"))


def enrich_cached(spark: SparkSession, tables: str, ttl_seconds: float = 60.0) -> DataFrame:
    """Enrichment behind a per-key response cache: repeated keys call the service at most once in
    ``ttl_seconds``, unless their calls fail."""
    return decode_responses(calls_behind_cache(spark, tables, ttl_seconds)).select(*ENRICHED_COLUMNS, "from_cache")


def calls_saved_by_cache(spark: SparkSession, tables: str, ttl_seconds: float = 60.0) -> DataFrame:
    """Service calls without and with the response cache, and what the cache saves."""
    served = calls_behind_cache(spark, tables, ttl_seconds)
    totals = served.agg(F.count(F.lit(1)).alias("calls_without_cache"),
                        F.count(F.when(F.col("called"), 1)).alias("calls_with_cache"))
    return totals.select(
        "calls_without_cache", "calls_with_cache",
        (F.col("calls_without_cache") - F.col("calls_with_cache")).alias("saved"),
        F.when(F.col("calls_without_cache") > 0,
               (F.col("calls_without_cache") - F.col("calls_with_cache")) / F.col("calls_without_cache"))
        .cast("double").alias("saved_share"))


def compare_service_and_table(spark: SparkSession, tables: str) -> DataFrame:
    """Messages where service-backed and table-backed enrichment disagree."""
    c = lookup_calls(spark, tables)
    d = dim.complete_rows(dim.current_dimension(read_table(spark, tables, "lookup_changes")))
    d = d.select("value", F.struct(*schemas.RESPONSE_FIELDS).alias("_table"))
    j = c.join(d, "value", "left")
    in_service = F.col("outcome") == "ok"
    in_table = F.col("_table").isNotNull()
    equal = F.when(in_service & in_table, F.col("serviceResponse") == F.col("_table"))
    return (j.select(*ID, "value", in_service.alias("in_service"), in_table.alias("in_table"),
                     equal.alias("fields_equal"))
            .filter((F.col("in_service") != F.col("in_table")) | ~F.col("fields_equal")))


def backfill_window(spark: SparkSession, tables: str, start: dt.datetime = BACKFILL_START,
                    end: dt.datetime = BACKFILL_END) -> DataFrame:
    """Re-enrich the records whose own timestamp lies in [start, end)."""
    raw = read_stored_topic(spark, tables, distinct=False).filter(
        (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    msgs = valid_records(spark, tables, keep=["timestamp"], records=raw)
    return decode_responses(lookup_calls(spark, tables, messages=msgs)).select(*ENRICHED_COLUMNS)


def snapshot_service(spark: SparkSession, tables: str, instant: dt.datetime = SNAPSHOT) -> DataFrame:
    """The service's answer at ``instant`` for each key that messages carry, with one call per key.

    The answers are written as a table keyed by value, and the failed keys with their errors beside it.
    """
    keys = valid_records(spark, tables).select("value").distinct().withColumn("timestamp", F.lit(instant))
    calls = stored(lookup_calls(spark, tables, messages=keys, keep=["value", "timestamp"]))
    folder = new_run_dir(spark, "service-snapshot")
    calls.filter("outcome != 'ok'").select("value", "outcome", "error").write.parquet(f"{folder}/failed")
    decode_responses(calls).select("value", *schemas.RESPONSE_FIELDS).write.parquet(f"{folder}/answers")
    return spark.read.parquet(f"{folder}/answers")


def merge_replayed(enriched: DataFrame, replayed: DataFrame) -> DataFrame:
    """``enriched`` with the ``replayed`` rows whose record it does not hold yet."""
    return enriched.unionByName(replayed.join(enriched.select(*ID), ID, "left_anti"))


def recover_dropped(enriched: DataFrame, dropped: DataFrame, lookup, instant: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Look up dropped records once more, as of ``instant``: returns ``enriched`` with those that are ok now,
    and the records that still fail. ``lookup`` is a ``plans.enrichment.service_lookup``."""
    messages = msg.transform_messages(dropped.select(*ID, "value").withColumn("timestamp", F.lit(instant)))
    calls = stored(lookup(messages))
    found = decode_responses(calls).select(*ENRICHED_COLUMNS, F.lit(True).alias("recovered"))
    return merge_replayed(enriched, found), rejected(calls).select(*ID, "value", "outcome", "error")


def recover_dropped_records(spark: SparkSession, tables: str, instant: dt.datetime = SNAPSHOT) -> DataFrame:
    """The enriched output of a backfill, with the records that it dropped and that a later call recovers.

    Both outputs are written anew; the new rejects are the records that still fail, so recovering them
    again adds only what the service has come to answer since.
    """
    run = new_run_dir(spark, "recover-dropped")
    first = backfill_job(spark, tables, f"{run}/first")
    enriched = spark.read.parquet(first["enriched"]).select(*ENRICHED_COLUMNS, F.lit(False).alias("recovered"))
    merged, failing = recover_dropped(
        enriched, spark.read.parquet(first["rejected"]), service_lookup(recorded_service(spark, tables)), instant)
    merged.write.parquet(f"{run}/recovered/enriched")
    failing.write.parquet(f"{run}/recovered/rejected")
    return spark.read.parquet(f"{run}/recovered/enriched")


def dead_letter_replay(spark: SparkSession, tables: str) -> DataFrame:
    """The enriched output, with the quarantined records that a corrected payload made valid.

    A record is replayed with its latest correction, at its own timestamp. Both outputs of the first run
    are written, and the replay reads them; replaying again adds nothing.
    """
    folder = new_run_dir(spark, "dead-letters")
    enrich_batch(spark, tables).withColumn("replayed", F.lit(False)).write.parquet(f"{folder}/enriched")
    quarantine_messages(spark, tables).write.parquet(f"{folder}/quarantine")
    order = F.struct("corrected_at", "correction_id")
    latest = read_table(spark, tables, "record_corrections").groupBy(*ID).agg(
        F.max_by(F.struct("value"), order).alias("_latest"))
    records = spark.read.parquet(f"{folder}/quarantine").select(*ID, "timestamp").join(latest, ID).select(
        *ID, "timestamp", F.col("_latest.value").alias("value"))
    messages = valid_records(spark, tables, keep=["timestamp"], records=records)
    replayed = decode_responses(lookup_calls(spark, tables, messages=messages)).select(*ENRICHED_COLUMNS)
    return merge_replayed(spark.read.parquet(f"{folder}/enriched"), replayed.withColumn("replayed", F.lit(True)))
