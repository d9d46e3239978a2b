"""Strict decoding of message payloads and service bodies, and the job's texts.

``from_json`` turns missing fields into nulls, coerces values to the type asked for and takes the last of
repeated names. The checks here therefore read the fields as variants, which keep each value's own JSON
type, count the names of required fields, and allow the standard grammar only.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that a JSON integer literal (no fraction, no exponent) parses to.
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Required fields of a service body.
INTEGERS = ("someIntData1", "someIntData2")
TEXTS = ("someStringData1", "someStringData2")

# Only what the JSON standard allows; a text that breaks it is kept in the column ``_broken``.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_broken"}

# Reasons for an invalid message, in the order they are tested.
REASONS = ["null", "empty", "not_object", "missing_value", "bad_value"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_int32(v: Column) -> Column:
    """True when the variant ``v`` holds a JSON integer literal that fits in 32 bits."""
    return F.schema_of_variant(v).isin(_INTEGRAL) & F.try_variant_get(v, "$", "int").isNotNull()


def _is_text(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


# Parts of a pattern for the usual layouts of JSON. Its quantifiers never give back what they took, so a text is
# read once from left to right. What is escaped, nested deeper or very long is left to the JSON parser.
_SPACE = r"[ \t\r\n]*+"
_NAME = r"[ !#-\[\]-~]{0,999}+\""
_ATOM = rf'(?:"{_NAME}|-?(?:0|[1-9][0-9]{{0,15}}+)(?:\.[0-9]{{1,15}}+)?+|true|false|null){_SPACE}'
_LIST = rf"\[{_SPACE}(?:{_ATOM}(?:,{_SPACE}{_ATOM})*+)?+\]{_SPACE}"
_OTHER = rf'"(?!value"){_NAME}{_SPACE}:{_SPACE}(?:{_ATOM}|{_LIST})'
_MESSAGE = (rf'^{_SPACE}\{{{_SPACE}(?:{_OTHER},{_SPACE})*+"value"{_SPACE}:{_SPACE}(0|-?[1-9][0-9]{{0,8}}+){_SPACE}'
            rf"(?:,{_SPACE}{_OTHER})*+\}}[\x00-\x7F]*+\z")


def usual_key(payload: Column | str) -> Column:
    """The key of a valid message in a usual layout, else null: for valid messages too, if they are laid out otherwise.

    This takes a fraction of the time of a JSON parser. Only payloads without a usual key need ``message_facts``.
    """
    found = F.regexp_extract(_col(payload).cast("string"), _MESSAGE, 1)
    return F.when(found != "", found.cast("int"))


def parsed_payload(payload: Column | str) -> Column:
    """The payload as a variant; null if it is not well-formed, or repeats a name in an object."""
    return F.try_parse_json(_col(payload).cast("string"))


def message_facts(payload: Column | str, parsed: Column | None = None) -> dict[str, Column]:
    """The costly facts about a payload that the validity rules read, each computed once.

    ``parsed`` is a column that holds ``parsed_payload``, which takes most of the time.

    Put them in one projection and apply ``message_code`` in the next: a projection shares
    subexpressions (the payload is parsed once), and Catalyst keeps the two projections apart
    because the facts are read several times.
    """
    raw = _col(payload)
    text = raw.cast("string")
    # Most payloads are read once, as a variant. That fails for what is not well-formed, and for an object that
    # repeats a name, which a variant cannot hold: only these, ``rest``, are looked at more closely.
    whole = parsed if parsed is not None else parsed_payload(raw)
    rest = F.when(whole.isNull(), text)
    read = F.from_json(rest, "value variant, _broken string", _STRICT)
    names = F.filter(F.json_object_keys(rest), lambda k: k == "value")
    # What only fails for a repeated name inside ``value`` is well-formed, and its ``value`` is an object or array.
    usable = whole.isNotNull() | (read.isNotNull() & read["_broken"].isNull())
    as_text = F.from_json(rest, "value string, _broken string", _STRICT)
    value = F.coalesce(F.try_variant_get(whole, "$.value", "variant"), read["value"])
    return {
        "_f_null": raw.isNull(),
        "_f_blank": F.coalesce(F.regexp_like(rest, F.lit(r"^[ \t\r\n]*$")), F.lit(False)),
        "_f_utf8": F.is_valid_utf8(raw),
        "_f_parsed": F.when(usable, True).otherwise(as_text["_broken"].isNull()),
        "_f_object": F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")),
        "_f_names": F.when(whole.isNull(), F.size(names)).otherwise(1),
        "_f_type": F.when(usable, F.schema_of_variant(value)).otherwise("OBJECT"),
        "_f_int": F.try_variant_get(value, "$", "int"),
    }


_FACTS = ["null", "blank", "utf8", "parsed", "object", "names", "type", "int"]


def message_code(facts_prefix: str = "_f_") -> Column:
    """The validity code of ``message_facts`` columns: 0 when valid, else ``REASONS`` index + 1."""
    return message_code_from({"_f_" + n: F.col(facts_prefix + n) for n in _FACTS})


def message_key(payload: Column | str) -> Column:
    """Decode a binary message payload into ``struct<value INT, code TINYINT>``.

    A payload is valid when it is UTF-8 text that, after optional white space, starts with one
    well-formed JSON object whose field ``value`` (case matters) appears once and holds a JSON
    integer literal in the 32-bit range. Anything after the object's closing brace is ignored.
    JSON nested more than 1,000 levels deep counts as not well-formed.
    ``code`` is 0 for a valid payload, else the position in ``REASONS`` plus one of the first
    rule it breaks; ``reason_of`` turns it into text. ``value`` is null unless the payload is valid.

    As a single expression this parses the payload more than once; ``decode_messages`` uses
    ``message_facts`` and ``message_code`` in two projections instead.
    """
    facts = message_facts(payload)
    code = message_code_from(facts)
    return F.struct(F.when(code == 0, facts["_f_int"]).cast("int").alias("value"),
                    code.alias("code"))


def message_code_from(facts: dict[str, Column]) -> Column:
    """``message_code`` over fact expressions instead of fact columns."""
    f = lambda name: facts["_f_" + name]
    return (
        F.when(f("null"), F.lit(1))
        .when(f("blank"), F.lit(2))
        .when(~f("utf8"), F.lit(3))
        .when(~f("parsed") | ~f("object"), F.lit(3))
        .when(f("names") > 1, F.lit(5))
        .when(f("type").isNull() | (f("type") == F.lit("VOID")), F.lit(4))
        .when(~f("type").isin(_INTEGRAL) | f("int").isNull(), F.lit(5))
        .otherwise(F.lit(0))
    ).cast("tinyint")


def reason_of(code: Column | str) -> Column:
    """The reason text of a ``message_key`` code; null for a valid payload."""
    c = _col(code)
    out = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(REASONS, start=1))):
        out = F.when(c == i, F.lit(name)).otherwise(out)
    return out


def _pair(names: tuple[str, ...], value: str) -> str:
    return rf'"(?:{"|".join(names)})"{_SPACE}:{_SPACE}{value}{_SPACE}'


_PAIR = "(?:{}|{})".format(_pair(INTEGERS, r"-?(?:0|[1-9][0-9]{0,9}+)"),
                           _pair(TEXTS, r'"[^"\\{}\[\]\x00-\x1F]{0,9999}+"'))
# Other fields may stand anywhere between those of the response.
_EXTRA = rf'"(?!(?:{"|".join(INTEGERS + TEXTS)})"){_NAME}{_SPACE}:{_SPACE}(?:{_ATOM}|{_LIST})'
_BODY = (rf"^{_SPACE}\{{{_SPACE}(?:{_EXTRA},{_SPACE})*+{_PAIR}"
         rf"(?:(?:,{_SPACE}{_EXTRA})*+,{_SPACE}{_PAIR}){{{len(INTEGERS + TEXTS) - 1}}}+"
         rf"(?:,{_SPACE}{_EXTRA})*+\}}{_SPACE}\z")
_RESPONSE = ", ".join([*[f"{n} int" for n in INTEGERS], *[f"{n} string" for n in TEXTS]])


def parsed_body(body: Column | str) -> Column:
    """The response fields of a body that has as many of them as a response, each of the right type, else null.

    If one is repeated, another is null.
    """
    return F.from_json(F.when(F.regexp_like(_col(body), F.lit(_BODY)), _col(body)), _RESPONSE, _STRICT)


def is_plain(parsed: Column) -> Column:
    """Whether a ``parsed_body`` has each of the required fields, and so is the response."""
    return reduce(Column.__and__, [parsed[n].isNotNull() for n in INTEGERS + TEXTS])


def body_facts(body: Column | str) -> dict[str, Column]:
    """The costly facts about a service body that its decoding reads, each computed once.

    Put the facts in one projection and build the response with ``response_from`` in the next. Most bodies
    are plain (``is_plain``) and need no facts.
    """
    b = _col(body)
    names = [*INTEGERS, *TEXTS]
    response = "struct<" + ",".join(n + ":variant" for n in names) + ">"
    # The body must hold one value and nothing else. It is read once as an array's only element and once as an
    # object's only field: what closes or continues one of them early is an error in the other.
    listed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{response}>", _STRICT)
    inside = F.from_json(F.concat(F.lit('{"body":'), b, F.lit("}")), f"body {response}, _broken string", _STRICT)
    facts = {
        "_b_single": ((F.size(listed) == 1) & inside["_broken"].isNull()
                      & F.regexp_like(b, F.lit(r"^[ \t\r\n]*\{"))),
        "_b_once": F.size(F.filter(F.json_object_keys(b), lambda k: k.isin(names))) == len(names),
    }
    for name in names:
        v = inside["body"][name]
        facts["_b_t_" + name] = F.schema_of_variant(v)
        facts["_b_v_" + name] = F.try_variant_get(v, "$", "int" if name in INTEGERS else "string")
    return facts


def response_from(facts: dict[str, Column]) -> Column:
    """The decoded response of ``body_facts``, or null when the body does not decode.

    The body must be one JSON object with only white space around it, holding ``someIntData1`` and
    ``someIntData2`` as 32-bit integer literals and ``someStringData1`` and ``someStringData2`` as
    strings, each name once and with its exact case. Extra fields and field order do not matter.
    Strings keep their exact unescaped text. (A non-object has none of the four fields.)
    """
    ok = facts["_b_single"] & facts["_b_once"]
    for name in INTEGERS:
        ok = ok & facts["_b_t_" + name].isin(_INTEGRAL) & facts["_b_v_" + name].isNotNull()
    for name in TEXTS:
        ok = ok & (facts["_b_t_" + name] == F.lit("STRING")) & facts["_b_v_" + name].isNotNull()
    return F.when(ok, F.struct(*[facts["_b_v_" + n].alias(n) for n in [*INTEGERS, *TEXTS]]))


def response_body(body: Column | str) -> Column:
    """Decode a service body into the four response fields, or null (see ``response_from``).

    As one expression this reads the parsed body several times; ``classify_responses`` computes
    ``body_facts`` in a projection of its own instead.
    """
    return response_from(body_facts(body))


class _Fields(list):
    """The names and values of a JSON object, repeats included."""


def is_response(body: str | None) -> bool:
    """Whether ``response_from`` decodes ``body``, for steps that have to know it between two calls."""

    def refuse(constant: str):
        raise ValueError(constant)

    try:
        found = json.loads(body or "", object_pairs_hook=_Fields, parse_constant=refuse)
    except (ValueError, RecursionError):
        return False
    if not isinstance(found, _Fields):
        return False
    required = [(name, v) for name, v in found if name in INTEGERS + TEXTS]
    fields = dict(required)
    return (len(required) == len(fields) == len(INTEGERS + TEXTS)
            and all(type(fields[n]) is int and -2**31 <= fields[n] < 2**31 for n in INTEGERS)
            and all(type(fields[n]) is str for n in TEXTS))


def transformed_text(key: Column | str, prefix: str = "transformed-") -> Column:
    """The transform step's text: the prefix, then the key in decimal with its sign."""
    return F.concat(F.lit(prefix), _col(key).cast("string"))


def service_url(base_url: str, key: Column | str) -> Column:
    """``{base_url}/value/{key}``, the one request the job makes for a message."""
    return F.concat(F.lit(base_url.rstrip("/") + "/value/"), _col(key).cast("string"))


def error_text(status: Column | str, body: Column | str) -> Column:
    """The error the job logs for a non-2xx answer, null for other statuses.

    The three texts are the lookup client's own: client errors (4xx), server errors (5xx and
    above) and any other unexpected status.
    """
    s, b = _col(status), _col(body)
    shown = F.coalesce(b, F.lit(""))
    return (
        F.when(s.between(400, 499),
               F.format_string("Client error (status code: %d). Response: %s", s, shown))
        .when(s >= 500, F.format_string("Server error (status code: %d). Response: %s", s, shown))
        .when(s.isNotNull() & ~s.between(200, 299),
              F.concat(F.lit("Unexpected HTTP response status: "), s.cast("string")))
    )


def first_header(headers: Column | str, name: str) -> Column:
    """UTF-8 text of the value of the first header called exactly ``name``, else null."""
    matches = F.filter(_col(headers), lambda h: h["key"] == F.lit(name))
    return F.get(matches, 0)["value"].cast("string")


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC interval of ``seconds`` holding ``ts``, whatever the session time zone."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(us)).cast("long") * F.lit(us))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
