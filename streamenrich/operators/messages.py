"""Message steps: decode payloads, set invalid ones aside, transform, and encode the output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich import schemas
from streamenrich.functions.payloads import (
    message_code, message_facts, parsed_payload, reason_of, transformed_text, usual_key)
from streamenrich.operators.common import distinct_by, with_columns_once


def decode_messages(records: DataFrame, keep: list[str] | None = None, distinct: bool = True,
                    payload: str = "value", partitions: int | None = None) -> DataFrame:
    """Decode each record's payload into its key; one row per record.

    Output: the record id, ``timestamp``, ``value`` (the key, null when invalid), ``valid``,
    ``reason`` (null when valid) and the ``keep`` columns of the record. ``payload_text`` (the
    bytes as UTF-8 text) and ``payload_bytes`` (their length) may be named in ``keep``.

    The payload is decoded before copies of a record are removed: the decoded row is a few
    fixed-width columns, much smaller than the payload, so the shuffle that removes copies moves
    less data. Copies decode alike, so removing them afterwards gives the same rows. ``partitions`` is the number
    of tasks that do so (by default the session's setting).
    """
    keep = [c for c in (keep or []) if c not in ("value", "valid", "reason")]
    derived = {
        "payload_text": F.col(payload).cast("string"),
        "payload_bytes": F.octet_length(F.col(payload)),
    }
    base = [c for c in schemas.RECORD_ID + ["timestamp"] if c not in keep]
    cols = [F.col(c) for c in base + [k for k in keep if k not in derived]]
    cols += [derived[k].alias(k) for k in keep if k in derived]
    key = usual_key(payload)
    rest = F.when(key.isNull(), F.col(payload))  # the few payloads that need a closer look
    once = with_columns_once(records, {"_key": key, "_rest": rest, "_parsed": parsed_payload(rest)})
    facts = message_facts(F.col("_rest"), F.col("_parsed"))
    decoded = once.select(*cols, "_key", *[c.alias(n) for n, c in facts.items()])
    code = F.when(F.col("_key").isNotNull(), 0).otherwise(message_code()).cast("tinyint")
    decoded = decoded.select(*[x for x in decoded.columns if x not in facts and x != "_key"],
                             F.coalesce("_key", F.when(message_code() == 0, F.col("_f_int"))).cast("int").alias("value"),
                             code.alias("_code"))
    if distinct:
        if partitions:
            decoded = decoded.repartition(partitions, *schemas.RECORD_ID)
        decoded = distinct_by(decoded, schemas.RECORD_ID)
    return (decoded.withColumn("valid", F.col("_code") == 0)
            .withColumn("reason", reason_of(F.col("_code")))
            .drop("_code"))


def valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("valid"))


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """The records to quarantine, with the payload text and the reason it was rejected."""
    return (decoded.filter(~F.col("valid"))
            .select(*schemas.RECORD_ID, "timestamp", F.col("payload_text").alias("payload"), "reason"))


def transform_messages(messages: DataFrame, key: str = "value", prefix: str = "transformed-") -> DataFrame:
    """Add ``transformed``: the prefix followed by the key in decimal, sign kept."""
    return messages.withColumn("transformed", transformed_text(F.col(key), prefix))


def encode_messages(enriched: DataFrame) -> DataFrame:
    """Add ``payload``: compact JSON of exactly the six enriched-message fields, in order.

    Every field is required; a null would be left out of the JSON, so it fails the query instead.
    """
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.ENRICHED_FIELDS])
    checked = F.when(missing.isNull(), F.to_json(F.struct(*schemas.ENRICHED_FIELDS))).otherwise(
        F.raise_error(F.concat(F.lit("enriched message lacks field "), missing)))
    return enriched.withColumn("payload", checked)


def top_level_fields(decoded: DataFrame) -> DataFrame:
    """Add ``fields``: the distinct top-level names of a valid payload, sorted by code point."""
    return decoded.withColumn(
        "fields", F.array_sort(F.array_distinct(F.json_object_keys(F.col("payload_text")))))
