"""Reports on the service calls of the job: outcomes, errors, keys, latency and answer versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.functions.payloads import error_text, response_body, utc_date, utc_floor
from streamenrich.operators.common import distinct_by, stored
from streamenrich.operators.ordering import number_rows
from streamenrich.operators.responses import outcome_of
from streamenrich.plans.enrichment import DEADLINE_SECONDS, decoded_records, lookup_calls, valid_records
from streamenrich.sources.tables import read_table

ID = schemas.RECORD_ID
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of calls per outcome."""
    return lookup_calls(spark, tables).groupBy("outcome").agg(F.count(F.lit(1)).alias("calls"))


def key_outcome_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per key: valid messages, ok, failed and timed-out calls, first and last seen."""
    c = lookup_calls(spark, tables)
    return c.groupBy("value").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("outcome") != "ok", 1)).alias("failed"),
        F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timeouts"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def error_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct error texts with their outcome, how often they occur and for how many keys."""
    c = lookup_calls(spark, tables).filter(F.col("error").isNotNull())
    return c.groupBy("error").agg(F.first("outcome").alias("outcome"),
                                  F.count(F.lit(1)).alias("calls"),
                                  F.countDistinct("value").alias("keys"))


def daily_enrichment_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: records, invalid, enriched, rejected, timeouts and distinct valid keys."""
    decoded = stored(decoded_records(spark, tables).select(
        "topic", "partition", "offset", "timestamp", "value", "valid"))
    records = (decoded
               .groupBy(utc_date("timestamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
                    F.countDistinct("value").alias("keys")))
    calls = (lookup_calls(spark, tables, messages=decoded.filter(F.col("valid")))
             .groupBy(utc_date("timestamp").alias("day"))
             .agg(F.count(F.when(F.col("outcome") == "ok", 1)).alias("enriched"),
                  F.count(F.when(F.col("outcome") != "ok", 1)).alias("rejected"),
                  F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timeouts")))
    out = records.join(calls, "day", "left")
    return out.select("day", "records", "invalid",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("enriched", "rejected", "timeouts")],
                      "keys")


def key_history(spark: SparkSession, tables: str, key: int = 7) -> DataFrame:
    """Every valid message of one key, numbered in message order, with its call's result."""
    copies = valid_records(spark, tables, distinct=False).filter(F.col("value") == key)
    msgs = distinct_by(copies.select(*ID, "timestamp", "value"), ID)
    c = stored(lookup_calls(spark, tables, messages=msgs).select(
        *ID, "timestamp", "status", "outcome", "answer_id", "serviceResponse.someIntData1"))
    return number_rows(c, MESSAGE_ORDER, "timestamp").select(
        "seq", *ID, "timestamp", "status", "outcome", "answer_id", "someIntData1")


def service_answer_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How a call answered by each scripted answer version would end."""
    a = distinct_by(read_table(spark, tables, "service_answers"), ["answer_id"])
    late = F.col("delay_ms") > int(DEADLINE_SECONDS * 1000)
    decoded = F.when(~late & F.col("status").between(200, 299), response_body(F.col("body")))
    return a.select("answer_id", "value", "valid_from", "status", "delay_ms",
                    outcome_of(F.col("status"), F.col("body"), late, decoded).alias("outcome"),
                    F.when(~late, error_text(F.col("status"), F.col("body"))).alias("error"))


def answer_staleness(spark: SparkSession, tables: str) -> DataFrame:
    """For each enriched message, the answer version used and its age at the message time."""
    c = lookup_calls(spark, tables).filter(F.col("outcome") == "ok")
    age = (F.unix_micros("timestamp") - F.unix_micros("answer_valid_from")) / F.lit(1_000_000.0)
    return c.select(*ID, "value", "answer_id", F.col("answer_valid_from").alias("valid_from"),
                    age.alias("age_seconds"))


def unmatched_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys with calls that found no answer version (404 Not Found)."""
    c = lookup_calls(spark, tables)
    per_key = c.groupBy("value").agg(
        F.count(F.when(F.col("answer_id").isNull(), 1)).alias("unmatched_calls"),
        F.count(F.lit(1)).alias("calls")).filter(F.col("unmatched_calls") > 0)
    known = read_table(spark, tables, "service_answers").select("value").distinct() \
        .withColumn("_known", F.lit(True))
    return (per_key.join(known, "value", "left")
            .select("value", "unmatched_calls", "calls",
                    F.col("_known").isNull().alias("never_answered")))


def service_latency_percentiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per outcome: exact call count and approximate p50, p90 and p99 latency in milliseconds.

    Unmatched keys answer at once (0 ms); timed-out calls count with their full delay.
    """
    c = lookup_calls(spark, tables).withColumn(
        "latency", F.coalesce(F.col("answer_delay_ms"), F.lit(0)))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (c.groupBy("outcome").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
            .select("outcome", "calls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def call_latency_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour: the calls made, and the shares whose answer took over 0.5, 1 and 2 seconds."""
    delay = F.coalesce(F.col("answer_delay_ms"), F.lit(0))
    return lookup_calls(spark, tables).groupBy(utc_floor("timestamp", 3600).alias("hour_start")).agg(
        F.count("*").alias("calls"),
        *[F.avg((delay > ms).cast("double")).alias(f"over_{ms}_ms") for ms in (500, 1000, 2000)])


def calls_in_flight(spark: SparkSession, tables: str, deadline_ms: int = 2000) -> DataFrame:
    """Per UTC hour: the calls made, and the most that were in flight at the same instant.

    Starts and ends are first summed per instant, then run up within each minute; a row per minute
    carries the calls still in flight into the next one, so no task holds more than a minute's instants.
    """
    lasts = F.least(F.coalesce(F.col("answer_delay_ms"), F.lit(0)), F.lit(deadline_ms))
    calls = stored(lookup_calls(spark, tables).select(
        F.unix_micros("timestamp").alias("at"), (F.greatest(lasts, F.lit(0)) * 1000).cast("long").alias("lasts")))
    hour, minute = 3_600_000_000, 60_000_000
    started = calls.groupBy(F.floor(F.col("at") / hour).alias("hour")).agg(F.count("*").alias("calls"))
    steps = calls.filter("lasts > 0").select(F.explode(F.array(
        F.struct("at", F.lit(1).alias("step")),
        F.struct((F.col("at") + F.col("lasts")).alias("at"), F.lit(-1).alias("step")))).alias("s")).select("s.*")
    steps = steps.union(started.select(F.col("hour") * hour, F.lit(0)))  # what an hour begins with counts too
    instants = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("minute", F.floor(F.col("at") / minute))
    carried = instants.groupBy("minute").agg(F.sum("step").alias("change")).select(
        "minute", (F.sum("change").over(Window.orderBy("minute")) - F.col("change")).alias("before"))
    running = F.col("before") + F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
    peaks = instants.join(carried, "minute").select(F.floor(F.col("at") / hour).alias("hour"), running.alias("n"))
    return started.join(peaks.groupBy("hour").agg(F.max("n").alias("peak_in_flight")), "hour").select(
        F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "calls", "peak_in_flight")
