"""Streaming forms of the job: enrichment, keyed latest state, dimension upkeep and monitors.

Each job is a function that starts a query over a streaming DataFrame of topic records (from
Kafka, or from files replaying a stored topic) and writes to folders under an output root:

* output written in ``foreachBatch`` goes to ``{root}/{table}/batch={id}``, replaced whole when
  a batch is retried, so that a restart from the checkpoint neither repeats nor loses rows;
* what has one row per key (the latest responses, the dimension, the offsets seen so far) is a
  ``KeyedTable``, of which a micro-batch rewrites the buckets that it changes;
* streaming aggregations keep their state in Spark's state store, which is checkpointed with the
  query, so it survives restarts and can be read with the ``statestore`` data source.

No watermark is set: late records must not be dropped. Stored copies of a record are removed by the
offsets seen, which take a bit per record; a Kafka source never returns an offset twice and can skip this
(``distinct=False``). Jobs that count the stream's records remove copies in the state store, with an entry per
record. The latest response of a key is the same with copies, so that job keeps them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamenrich import schemas
from streamenrich.operators import dimension as dim
from streamenrich.operators import messages as msg
from streamenrich.operators.cache import held_answers
from streamenrich.operators.common import distinct_by, tasks_for
from streamenrich.operators.latest import LATEST_COLUMNS, latest_per_key, merge_latest
from streamenrich.operators.responses import decode_responses, rejected
from streamenrich.plans.enrichment import (
    ENRICHED_COLUMNS, cached_lookup, lookup_calls, recorded_service, service_lookup)
from streamenrich.sources.keyed_table import KeyedTable
from streamenrich.streaming.seen import mark_seen, marks_of, not_seen, seen_offsets

ID = schemas.RECORD_ID


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch={batch_id}"


def read_output(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """All batches written so far to one output table of a job."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root}/{table}").drop("batch")


def _start(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str,
           output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .outputMode(output_mode).foreachBatch(fn))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def enrich_stream(records: DataFrame, tables: str | None, root: str, checkpoint: str,
                  distinct: bool = True, available_now: bool = True, name: str = "enrich",
                  lookup=None, publish=None) -> StreamingQuery:
    """The deployed job: quarantine invalid payloads, enrich valid ones through the service,
    write enriched rows with their six-field payloads and the rejected lookups with their errors,
    and keep each key's latest ok response (``read_latest_state``). Each output is a folder of
    per-batch folders under ``root``, read with ``read_output``.

    The answers of the service are written first, to ``calls``, and all else is derived from that copy:
    whatever is lost or computed again later, a record has one answer and lies in one output.

    ``lookup`` is a lookup step (``plans.enrichment.service_lookup``); by default the recorded
    service of ``tables``. ``publish(payloads, batch_id)``, when given, also sends each batch's
    payloads on, for example to the output topic: rows of topic, partition, offset and ``value`` (the
    payload), with each input partition in one task and in the order of its offsets.
    """
    spark = records.sparkSession
    seen, latest = seen_offsets(spark, f"{root}/seen"), latest_responses(spark, root)
    if lookup is None:
        lookup = service_lookup(recorded_service(spark, tables))

    def batch(df: DataFrame, batch_id: int) -> None:
        def written(rows: DataFrame, table: str) -> DataFrame:
            path = _batch_path(root, table, batch_id)
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        decoded = decoded_batch(df)
        marks = marks_of(decoded).persist()
        new = not_seen(decoded, marks, seen, batch_id) if distinct else decoded
        written(once(msg.invalid_messages(new), distinct), "quarantine")
        valid = msg.transform_messages(once(msg.valid_messages(new).select(*ID, "timestamp", "value"), distinct, decoded.count()))
        calls = written(lookup(valid).select(
            *ID, "timestamp", "value", "transformed", "outcome", "error", "serviceResponse"), "calls")
        if distinct:
            mark_seen(marks, seen, batch_id)
        decoded.unpersist()
        written(rejected(calls).select(*ID, "value", "outcome", "error"), "rejected")
        ok = decode_responses(calls)
        # Enriched rows carry their six-field payload; the payload column is the topic record value.
        enriched = written(msg.encode_messages(ok).select(*ENRICHED_COLUMNS, "payload"), "enriched")
        if publish is not None:
            publish(enriched.select(*ID, F.col("payload").alias("value")).repartition("topic", "partition")
                    .sortWithinPartitions(*ID), batch_id)
        latest.update(latest_per_key(ok), batch_id, merge_latest)

    return _start(records, batch, checkpoint, name, available_now=available_now)


def deploy_enrichment(spark: SparkSession, brokers: str, group_id: str, input_topic: str,
                      output_topic: str, base_url: str, root: str, checkpoint: str,
                      max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Run the job against Kafka and a live HTTP service, publishing payloads to the output topic.

    Kafka returns each offset once, so no copies are removed. Payloads are published at least
    once: a batch retried after a failure sends its payloads again. Needs the
    ``spark-sql-kafka-0-10`` package.
    """
    from streamenrich.operators.service import HttpTransport
    from streamenrich.sources.sinks import write_topic
    from streamenrich.sources.topic import read_kafka_topic

    records = read_kafka_topic(spark, brokers, input_topic, group_id, max_offsets_per_trigger)
    lookup = service_lookup(base_url=base_url, transport=HttpTransport(pool_size=100))
    return enrich_stream(records, None, root, checkpoint, distinct=False, available_now=False,
                         name=f"enrich-{input_topic}", lookup=lookup,
                         publish=lambda payloads, _id: write_topic(payloads, brokers, output_topic))


def latest_responses(spark: SparkSession, root: str) -> KeyedTable:
    """The table of each key's latest ok response that ``enrich_stream`` keeps under ``root``."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in (
        schemas.TRANSFORMED_MESSAGE["value"], *[schemas.TOPIC_RECORD[c] for c in (*ID, "timestamp")],
        *schemas.SERVICE_RESPONSE.fields)])
    return KeyedTable(spark, f"{root}/latest", schema, ["value"])


def read_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each key's latest ok response over all micro-batches of an ``enrich_stream`` run."""
    return latest_responses(spark, root).read().select(*LATEST_COLUMNS)


def decoded_batch(df: DataFrame) -> DataFrame:
    """The decoded records of a micro-batch, with the payload text of those that are not valid messages.

    They are kept in memory for several readers; if a part is lost, decoding it again gives the same.
    """
    decoded = msg.decode_messages(df, keep=["payload_text"], distinct=False)
    return decoded.withColumn("payload_text", F.when(~F.col("valid"), F.col("payload_text"))).persist()


def once(rows: DataFrame, distinct: bool, records: int = 0) -> DataFrame:
    """One row per record. The number of partitions is set, since Spark would join small ones together and
    leave the lookups that follow to few cores. It grows with ``records``, the number of rows at most."""
    if not distinct:
        return rows
    return distinct_by(rows.repartition(tasks_for(records, rows.sparkSession), *ID), ID)


def latest_response_stream(records: DataFrame, tables: str, root: str, checkpoint: str,
                           available_now: bool = True, name: str = "latest-response") -> StreamingQuery:
    """Keyed state of the job: a streaming ``max_by`` per key over the ok calls.

    The state store holds one entry per key, with no expiry; each batch writes the keys it
    changed, so the last row written for a key is its state. Copies of a record stay in, as they have the
    same response: to remove them would take a further entry for each record.
    """
    spark = records.sparkSession
    decoded = msg.decode_messages(records, distinct=False)
    valid = msg.valid_messages(decoded).select(*ID, "timestamp", "value")
    ok = decode_responses(lookup_calls(spark, tables, messages=valid,
                                       service=recorded_service(spark, tables)))
    state = latest_per_key(ok)

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(root, "state", batch_id))

    return _start(state, batch, checkpoint, name, output_mode="update", available_now=available_now)


def read_state_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest response per key from the rows each batch of the query wrote."""
    return latest_per_key(read_output(spark, root, "state")).select(*LATEST_COLUMNS)


def read_keyed_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state of ``latest_response_stream`` read from its checkpoint.

    Uses Spark's ``state-metadata`` and ``statestore`` sources: the aggregation's state holds one
    entry per key, whose buffer keeps the latest row and its order key.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.filter(F.col("operatorName") == "stateStoreSave").select("operatorId").first()[0]
    st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    latest = st.schema["value"].dataType.fields[0].name
    rest = [c for c in LATEST_COLUMNS if c != "value"]
    return st.select(F.col("key.value").alias("value"),
                     *[F.col(f"value.{latest}.{c}").alias(c) for c in rest])


def enrich_stream_from_table(records: DataFrame, dimension: DataFrame, root: str, checkpoint: str,
                             distinct: bool = True, available_now: bool = True,
                             name: str = "enrich-from-table") -> StreamingQuery:
    """Enrich the stream against a static dimension table (one row per key) instead of the service."""
    seen = seen_offsets(records.sparkSession, f"{root}/seen")
    d = dim.complete_rows(dimension).select("value", *schemas.RESPONSE_FIELDS)

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decoded_batch(df)
        marks = marks_of(decoded).persist()
        new = not_seen(decoded, marks, seen, batch_id) if distinct else decoded
        once(msg.invalid_messages(new), distinct).write.mode("overwrite").parquet(
            _batch_path(root, "quarantine", batch_id))
        m = msg.transform_messages(once(msg.valid_messages(new).select(*ID, "value"), distinct, decoded.count()))
        m.join(d, "value").select(*ID, *schemas.ENRICHED_FIELDS).write.mode("overwrite").parquet(
            _batch_path(root, "enriched", batch_id))
        if distinct:
            mark_seen(marks, seen, batch_id)
        decoded.unpersist()

    return _start(records, batch, checkpoint, name, available_now=available_now)


def dimension_table(spark: SparkSession, root: str) -> KeyedTable:
    """Each key's winning change; deletes stay as tombstones, so that an older upsert cannot undo them."""
    return KeyedTable(spark, f"{root}/dimension", schemas.LOOKUP_CHANGE, ["value"])


def dimension_stream(changes: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                     name: str = "dimension") -> StreamingQuery:
    """Merge a stream of upserts and deletes into the dimension table under ``root``."""
    table = dimension_table(changes.sparkSession, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.update(dim.latest_changes(df), batch_id, dim.merge_changes)

    return _start(changes, batch, checkpoint, name, available_now=available_now)


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The maintained dimension: the keys whose winning change is an upsert."""
    return dimension_table(spark, root).read().filter("op = 'upsert'").select(*dim.DIMENSION_COLUMNS)


def outcome_counts_per_minute(records: DataFrame, tables: str, root: str, checkpoint: str,
                              distinct: bool = True, available_now: bool = True,
                              name: str = "outcomes-per-minute") -> StreamingQuery:
    """Calls per outcome and UTC minute of record time, updated as the stream runs."""
    spark = records.sparkSession
    src = records.dropDuplicates(ID) if distinct else records
    valid = msg.valid_messages(msg.decode_messages(src, distinct=False)).select(*ID, "timestamp", "value")
    calls = lookup_calls(spark, tables, messages=valid)
    counts = (calls.groupBy(F.window("timestamp", "1 minute").alias("w"), "outcome")
              .agg(F.count(F.lit(1)).alias("calls"))
              .select(F.col("w.start").alias("window_start"), "outcome", "calls"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_path(root, "counts", batch_id))

    return _start(counts, batch, checkpoint, name, output_mode="update", available_now=available_now)


def records_per_minute(records: DataFrame, root: str, checkpoint: str, distinct: bool = True,
                       available_now: bool = True, name: str = "records-per-minute") -> StreamingQuery:
    """Records and invalid records per UTC minute of record time, updated as the stream runs."""
    src = records.dropDuplicates(ID) if distinct else records
    decoded = msg.decode_messages(src, distinct=False)
    counts = (decoded.groupBy(F.window("timestamp", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count(F.when(~F.col("valid"), 1)).alias("invalid"))
              .select(F.col("w.start").alias("window_start"), "records", "invalid"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_path(root, "counts", batch_id))

    return _start(counts, batch, checkpoint, name, output_mode="update", available_now=available_now)


def read_final_counts(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The last update of each window written by a monitor: its final count."""
    log = read_output(spark, root, "counts")
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in rest]))


def enrich_cached_stream(records: DataFrame, tables: str | None, root: str, checkpoint: str,
                         ttl_seconds: float = 60.0, distinct: bool = True,
                         available_now: bool = True, lookup=None,
                         name: str = "enrich-cached") -> StreamingQuery:
    """Enrichment behind a per-key response cache that lasts from one micro-batch to the next.

    Each batch writes the answers of its messages to ``calls``, those that were enriched to ``cached``,
    and what the cache holds at its end, one row per key, to ``held``. The next batch starts from there.
    Messages are taken in order within a batch; one that comes a batch late is not served by answers
    cached after its own time, so it may call where it would not have in order. ``lookup`` is a
    ``plans.enrichment.cached_lookup``.
    """
    spark = records.sparkSession
    seen = seen_offsets(spark, f"{root}/seen")
    if lookup is None:
        lookup = cached_lookup(recorded_service(spark, tables), ttl_seconds=ttl_seconds)

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(df, distinct=False).persist()
        marks = marks_of(decoded).persist()
        new = not_seen(decoded, marks, seen, batch_id) if distinct else decoded
        valid = once(msg.valid_messages(new).select(*ID, "timestamp", "value"), distinct, decoded.count())
        held = spark.read.parquet(_batch_path(root, "held", batch_id - 1)) if batch_id else None
        path = _batch_path(root, "calls", batch_id)
        lookup(msg.transform_messages(valid), held).select(
            *ID, "timestamp", "value", "transformed", "status", "body", "outcome", "serviceResponse",
            "from_cache", "called").write.mode("overwrite").parquet(path)
        calls = spark.read.parquet(path)
        decode_responses(calls).select(*ENRICHED_COLUMNS, "from_cache").write.mode("overwrite").parquet(
            _batch_path(root, "cached", batch_id))
        held_answers(calls, held, ttl_seconds).write.mode("overwrite").parquet(_batch_path(root, "held", batch_id))
        if distinct:
            mark_seen(marks, seen, batch_id)
        decoded.unpersist()

    return _start(records, batch, checkpoint, name, available_now=available_now)
