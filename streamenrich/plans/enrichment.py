"""The enrichment job on tables: decode, transform, look up, classify, keep what succeeded.

Each public function takes a Spark session and a folder of parquet tables (``topic_records``,
``service_answers`` and the rest) and returns a DataFrame. The lookup service is the recorded one
built from ``service_answers``: a call for key v at time t is answered by v's version with the
greatest ``valid_from`` not after t, or 404 ``Not Found`` when there is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.functions.payloads import first_header
from streamenrich.operators import messages as msg
from streamenrich.operators.asof import BUSY_KEY
from streamenrich.operators.cache import call_with_cache, with_stretches
from streamenrich.operators.common import distinct_by, stored, tasks_for, with_columns_once
from streamenrich.operators.responses import classify_responses, decode_responses, rejected
from streamenrich.operators.service import (
    HttpTransport, RecordedService, attach_recorded_answers, call_service, recorded_answers_index)
from streamenrich.sources.tables import read_table
from streamenrich.sources.topic import read_stored_topic

BASE_URL = "http://service.invalid"
DEADLINE_SECONDS = 2.0
CALLS_IN_FLIGHT = 100

ENRICHED_COLUMNS = schemas.RECORD_ID + schemas.ENRICHED_FIELDS
ID = schemas.RECORD_ID


def decoded_records(spark: SparkSession, tables: str, keep: list[str] | None = None,
                    records: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Every record of the stored topic (or of ``records``) once, with its decoded key, validity
    and reason. ``distinct=False`` keeps copies, for results that these cannot change."""
    partitions = None
    if records is None:
        records = read_stored_topic(spark, tables, distinct=False)
        if distinct:  # a long topic takes more tasks than the session's setting, so that none holds more of it
            wanted = tasks_for(read_table(spark, tables, "topic_records").count(), spark)
            partitions = wanted if wanted > tasks_for(0, spark) else None
    return msg.decode_messages(records, keep=keep, distinct=distinct, partitions=partitions)


def valid_records(spark: SparkSession, tables: str, keep: list[str] | None = None,
                  records: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    return msg.valid_messages(decoded_records(spark, tables, keep=keep, records=records, distinct=distinct))


def lookup_calls(spark: SparkSession, tables: str, messages: DataFrame | None = None,
                 keep: list[str] | None = None, base_url: str = BASE_URL,
                 timeout: float = DEADLINE_SECONDS, capacity: int = CALLS_IN_FLIGHT,
                 service=None) -> DataFrame:
    """One recorded-service call per valid message, classified.

    Columns: ``keep`` (record id, timestamp, value and transformed by default), the answering
    version (``answer_id``, ``answer_valid_from``, ``answer_delay_ms``), the call (``url``,
    ``status``, ``body``, ``timed_out``) and its classification (``outcome``, ``error``,
    ``serviceResponse``).
    """
    keep = keep or ID + ["timestamp", "value"]
    if messages is None:
        messages = valid_records(spark, tables, keep=[c for c in keep if c not in ID])
    msgs = msg.transform_messages(messages.select(*keep))
    if service is None:
        service = recorded_service(spark, tables)
    with_answers = attach_recorded_answers(msgs, index=service)
    calls = call_service(with_answers, base_url, RecordedService(), timeout=timeout,
                         capacity=capacity)
    return classify_responses(calls.drop("answer_status", "answer_body"))


def recorded_service(spark: SparkSession, tables: str):
    """The recorded service of a tables folder, prepared once for any number of lookups."""
    return recorded_answers_index(read_table(spark, tables, "service_answers"))


def service_lookup(service=None, base_url: str = BASE_URL, transport=None,
                   timeout: float = DEADLINE_SECONDS, capacity: int = CALLS_IN_FLIGHT,
                   partitions: int | None = None):
    """A lookup step calling a service for each message: the recorded service of an index built by
    ``recorded_service``, or any ``transport`` (``HttpTransport`` for a live service)."""

    def lookup(msgs: DataFrame) -> DataFrame:
        rows = attach_recorded_answers(msgs, index=service) if service is not None else msgs
        t = transport if transport is not None else (
            RecordedService() if service is not None else HttpTransport(pool_size=capacity))
        calls = call_service(rows, base_url, t, timeout=timeout, capacity=capacity, partitions=partitions)
        return classify_responses(calls.drop(*[c for c in ("answer_status", "answer_body") if c in calls.columns]))

    return lookup


def cached_lookup(service=None, base_url: str = BASE_URL, transport=None, ttl_seconds: float = 60.0,
                  timeout: float = DEADLINE_SECONDS, capacity: int = CALLS_IN_FLIGHT):
    """A lookup step like ``service_lookup`` behind a response cache: a message that a cached answer serves
    makes no call. Adds ``from_cache`` and ``called``.

    The step also takes the answers that an earlier run left in the cache (``held_answers``).
    """

    def lookup(msgs: DataFrame, held: DataFrame | None = None) -> DataFrame:
        msgs = stored(msgs if held is None else msgs.unionByName(held, allowMissingColumns=True))
        rows = with_stretches(msgs, ttl_seconds, whole=BUSY_KEY)
        if service is not None:
            rows = attach_recorded_answers(rows, index=service).drop("answer_valid_from")
        recorded = [c for c in rows.columns if c.startswith("answer_")]
        t = transport or (RecordedService() if service is not None else HttpTransport(pool_size=capacity))
        calls = call_with_cache(rows, base_url, t, ttl_seconds, timeout, capacity, row_columns=recorded,
                                partitions=tasks_for(msgs.count(), msgs.sparkSession), unused=recorded)
        return classify_responses(calls)

    return lookup


def table_lookup(dimension: DataFrame):
    """A lookup step reading a dimension table with one row per key instead of a service; keys
    without a row with all four fields fail like a 404."""
    from streamenrich.operators.dimension import complete_rows

    dim = complete_rows(dimension).select(
        "value", F.struct(*schemas.RESPONSE_FIELDS).alias("_response"))

    def lookup(msgs: DataFrame) -> DataFrame:
        j = msgs.join(dim, "value", "left")
        return (j.withColumn("outcome", F.when(F.col("_response").isNotNull(), F.lit("ok"))
                             .otherwise(F.lit("client_error")))
                .withColumn("serviceResponse", F.col("_response"))
                .withColumn("error", F.when(F.col("_response").isNull(),
                                            F.lit("Client error (status code: 404). Response: Not Found")))
                .drop("_response"))

    return lookup


def enrich(records: DataFrame, lookup, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole job on topic records: returns (enriched, rejected lookups, quarantined records).

    ``lookup`` adds ``outcome``, ``error`` and ``serviceResponse`` to transformed messages
    (``service_lookup`` or ``table_lookup``). Each result is lazy; when more than one is written,
    checkpoint the looked-up rows first so that the service is called once per message.
    """
    keep = keep or ["timestamp"]
    decoded = msg.decode_messages(records, keep=[c for c in keep if c not in ID])
    looked_up = lookup(msg.transform_messages(msg.valid_messages(decoded).select(*ID, "value", *keep)))
    enriched = decode_responses(looked_up).select(*ENRICHED_COLUMNS)
    return enriched, rejected(looked_up), msg.invalid_messages(
        msg.decode_messages(records, keep=["payload_text"]))


# -- the stages of the job, as queries ---------------------------------------------------------

def read_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The input topic as a consumer returns it: every record once, all eight columns as stored."""
    return read_stored_topic(spark, tables).select(*[f.name for f in schemas.TOPIC_RECORD.fields])


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's decoded 32-bit key (null when invalid) and whether the payload is valid."""
    return decoded_records(spark, tables).select(*ID, "timestamp", "value", "valid")


def quarantine_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The records whose payload is not a valid message, with the first rule it breaks."""
    records = read_stored_topic(spark, tables, distinct=False)
    decoded = msg.decode_messages(records, keep=["payload_text"], distinct=False)
    decoded = with_columns_once(decoded.withColumnRenamed("valid", "_valid"), {"valid": F.col("_valid")})
    # Copies are removed among the few invalid records only, as the payloads are wide.
    return distinct_by(msg.invalid_messages(decoded), ID)


def transform_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid message with its ``transformed`` text."""
    return msg.transform_messages(valid_records(spark, tables)).select(*ID, "value", "transformed")


def lookup_service(spark: SparkSession, tables: str) -> DataFrame:
    """The raw answer of each valid message's call: url, status, body and a missed deadline."""
    return lookup_calls(spark, tables).select(*ID, "value", "url", "status", "body", "timed_out")


def classify_responses_query(spark: SparkSession, tables: str) -> DataFrame:
    """The outcome of each call and the error text that the job logs for it."""
    return lookup_calls(spark, tables).select(*ID, "value", "status", "outcome", "error")


def decode_responses_query(spark: SparkSession, tables: str) -> DataFrame:
    """The four response fields of each call whose 2xx body decodes."""
    return decode_responses(lookup_calls(spark, tables)).select(
        *ID, "value", *schemas.RESPONSE_FIELDS)


def lookup_timeout(spark: SparkSession, tables: str) -> DataFrame:
    """The calls dropped because the answer took longer than the deadline."""
    return (lookup_calls(spark, tables).filter(F.col("timed_out"))
            .select(*ID, "value", "answer_id", "answer_delay_ms")
            .withColumnRenamed("answer_delay_ms", "delay_ms"))


def enrich_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill: every valid record whose call succeeded, with the response's four fields."""
    return decode_responses(lookup_calls(spark, tables)).select(*ENRICHED_COLUMNS)


def rejected_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """The records whose lookup failed, with outcome, logged error and the record's trace id."""
    calls = lookup_calls(spark, tables, keep=ID + ["timestamp", "value", "headers"])
    return (rejected(calls)
            .withColumn("trace_id", first_header(F.col("headers"), "trace-id"))
            .select(*ID, "value", "outcome", "error", "trace_id"))


def encode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The output payload of each enriched row: the six fields as compact JSON."""
    return msg.encode_messages(enrich_batch(spark, tables)).select(*ID, "payload")


def pair_with_response(spark: SparkSession, tables: str) -> DataFrame:
    """Each successful call as a pair: the transformed message beside its service response."""
    from streamenrich.operators.responses import pair_with_response as pair, successful

    return pair(successful(lookup_calls(spark, tables))).select(
        *ID, "transformedMessage", "serviceResponse")


def flatten_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs flattened into enriched messages: the two message fields, then the four response
    fields of the row's own response."""
    from streamenrich.operators.responses import flatten_enriched as flat, pair_with_response as pair, successful

    return flat(pair(successful(lookup_calls(spark, tables)))).select(*ENRICHED_COLUMNS)


def sink_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched rows written to a JSON folder sink and read back with the declared schema."""
    from streamenrich.session import new_run_dir
    from streamenrich.sources.sinks import write_folder
    from pyspark.sql import types as T

    folder = new_run_dir(spark, "sink-roundtrip")
    write_folder(enrich_batch(spark, tables), folder, fmt="json")
    schema = T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
         T.StructField("offset", T.LongType()), T.StructField("value", T.IntegerType()),
         T.StructField("transformed", T.StringType())]
        + [T.StructField(f.name, f.dataType) for f in schemas.SERVICE_RESPONSE.fields])
    return spark.read.schema(schema).json(folder)


def backfill_job(spark: SparkSession, tables: str, output: str) -> dict[str, str]:
    """Run the backfill and write its outputs under ``output``: ``enriched`` (rows with their
    six-field payload), ``rejected`` (failed lookups with the logged error) and ``quarantine``
    (invalid records with their reason). The calls are checkpointed first, so each valid record
    is looked up once although two outputs read them. Returns the folders written.
    """
    calls = stored(lookup_calls(spark, tables, keep=ID + ["timestamp", "value", "headers"]))
    folders = {name: f"{output}/{name}" for name in ("enriched", "rejected", "quarantine")}
    msg.encode_messages(decode_responses(calls)).select(*ENRICHED_COLUMNS, "payload") \
        .write.mode("overwrite").parquet(folders["enriched"])
    (rejected(calls).withColumn("trace_id", first_header(F.col("headers"), "trace-id"))
     .select(*ID, "value", "outcome", "error", "trace_id")
     .write.mode("overwrite").parquet(folders["rejected"]))
    quarantine_messages(spark, tables).write.mode("overwrite").parquet(folders["quarantine"])
    return folders
