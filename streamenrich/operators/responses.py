"""Classify service answers, decode successful bodies and split successes from rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.functions.payloads import body_facts, error_text, is_plain, parsed_body, response_from
from streamenrich.operators.common import with_columns_once
from streamenrich.schemas import RESPONSE_FIELDS

OUTCOMES = ["ok", "bad_body", "client_error", "server_error", "unexpected_status", "timeout",
            "transport_error"]
RETRYABLE = ["timeout", "transport_error", "server_error"]


def outcome_of(status, body, timed_out, decoded) -> "F.Column":
    """The outcome of one call, from its status, whether it timed out and its decoded body."""
    return (F.when(timed_out, F.lit("timeout"))
            .when(status.isNull(), F.lit("transport_error"))
            .when(status.between(200, 299),
                  F.when(decoded.isNotNull(), F.lit("ok")).otherwise(F.lit("bad_body")))
            .when(status.between(400, 499), F.lit("client_error"))
            .when(status >= 500, F.lit("server_error"))
            .otherwise(F.lit("unexpected_status")))


def classify_responses(calls: DataFrame) -> DataFrame:
    """Add ``outcome``, ``error`` and ``serviceResponse`` (the decoded body, null unless ok).

    Only a successful call that came in time has a body to decode. Each is parsed in a projection of its own, as
    the facts about it all read the result. They are carried past later filters, so that selecting the
    successful calls does not parse it again.
    """
    status = F.col("status")
    timed_out = F.coalesce(F.col("timed_out"), F.lit(False))
    parsed = with_columns_once(calls, {
        "_parsed": parsed_body(F.when(~timed_out & status.between(200, 299), F.col("body")))})
    plain = F.coalesce(is_plain(F.col("_parsed")), F.lit(False))
    rest = F.when(~plain & ~timed_out & status.between(200, 299), F.col("body"))
    facts = body_facts("_rest")
    with_facts = with_columns_once(parsed.withColumn("_rest", rest), facts)
    decoded = F.when(plain, F.col("_parsed")).otherwise(response_from({n: F.col(n) for n in facts}))
    return (with_facts
            .withColumn("serviceResponse", decoded)
            .withColumn("outcome", outcome_of(status, F.col("body"), timed_out, F.col("serviceResponse")))
            .withColumn("error", F.when(~timed_out, error_text(status, F.col("body"))))
            .drop("_parsed", "_rest", *facts))


def decode_responses(classified: DataFrame) -> DataFrame:
    """The successful calls with the four response fields as columns."""
    return (classified.filter(F.col("outcome") == "ok")
            .select("*", *[F.col("serviceResponse")[f].alias(f) for f in RESPONSE_FIELDS]))


def successful(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "ok")


def rejected(classified: DataFrame) -> DataFrame:
    """The calls the job drops, each with the error it logs."""
    return classified.filter(F.col("outcome") != "ok")


def pair_with_response(ok_calls: DataFrame) -> DataFrame:
    """Nest each message beside its response: ``transformedMessage`` and ``serviceResponse``."""
    return ok_calls.withColumn("transformedMessage", F.struct("value", "transformed"))


def flatten_enriched(pairs: DataFrame) -> DataFrame:
    """The two message fields, then the four fields of the row's own response."""
    return pairs.select(
        "*", *[F.col("serviceResponse")[f].alias(f) for f in RESPONSE_FIELDS]
    ).drop("serviceResponse", "transformedMessage")
