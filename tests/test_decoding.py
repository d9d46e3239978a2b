"""Payload and body decoding on made-up edge cases and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from streamenrich.functions.payloads import is_response, message_key, reason_of, response_body
from tests import plain
from tests.conftest import odd_tables

# Made-up payloads covering each rule of a valid message.
PAYLOADS = [
    b'{"value":7}', b' {"value":-3} x', b'{"value":1,"x":2}', b'{"value":2147483647}',
    b'{"value":-2147483648}', b'{"value":2147483648}', b'{"value":"1"}', b'{"value":1.0}',
    b'{"value":1.5}', b'{"value":1e2}', b'nope', b'[{"value":1}]', b'{}', b'{"value":null}',
    b'{"Value":1}', b"{'value':1}", b'', b'   ', b'\n\t', b'{"value":1,"value":2}', b'{"value":1',
    b'{"value":01}', b'{"value":1}\n', b'{"a":{"value":1}}', b'{"value":-0}',
    b'{"value":1,"b":[1,2', '{"b":"é","value":5}'.encode(), b'{"value":true}',
    b'\xff\xfe{"value":1}', b'{"value":10000000000000000000000}', None,
]

# Made-up service bodies: valid ones in any field order and with extras, and broken ones.
BODIES = [
    '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    ' {"someStringData2":" B ","someIntData2":-2,"x":[1],"someIntData1":0,"someStringData1":""} ',
    '{"someIntData1":1,"someIntData2":2,"someStringData1":"a"}',
    '{"someIntData1":null,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":"1","someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":1.0,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":1e1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":1,"someIntData2":2,"someStringData1":5,"someStringData2":"b"}',
    '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"} x',
    '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"',
    '{"someIntData1":1,"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":2147483648,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '{"someIntData1":1,"someIntData2":2,"someStringData1":"\\u00e9\\n","someStringData2":"b"}',
    '{"someintdata1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}',
    '', 'Not Found', None, '[]', '{"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"}]',
]


# Made-up payloads and what the rules say of them: other fields do not matter, even repeated; texts that
# are not standard JSON are no objects.
STATED = [
    (b'{"value":1,"a":1,"a":2}', 1, None), (b'{"value":1,"o":{"a":1,"a":2}}', 1, None),
    (b'{"value":1,"value":1}', None, "bad_value"), (b'{"value":\'1\'}', None, "not_object"),
    (b'{"a":1,\'value\':2}', None, "not_object"), (b'{"o":{"value":2}}', None, "missing_value"),
    (b'{"value":{"a":1,"a":2}}', None, "bad_value"), (b'{"value":[{"a":1,"a":2}]}', None, "bad_value"),
    (b'{"value":{"a":1,"a":2}', None, "not_object"), (b'{"x":1,"value":{"a":1,"a":2},"value":3}', None, "bad_value"),
]

FIELDS = '"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"'


def test_stated_payloads(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in STATED], "p binary")
    got = df.select("p", message_key(F.col("p")).alias("k")).select(
        "p", "k.value", reason_of("k.code").alias("reason")).collect()
    assert sorted(map(tuple, got)) == sorted(STATED)


def test_stated_bodies(spark):
    """Only white space may surround the object; repeated extra fields do not matter."""
    whole = "{" + FIELDS + "}"
    good = [whole, f" {whole}\n", "{" + FIELDS + ',"x":1,"x":2}', "{" + FIELDS + ',"o":{"x":1,"x":2}}']
    bad = [whole + end for end in ("]}", "] {}", "],[{}", "}", ",{}", ',"x":1', '},{"x":1', " x", "]")]
    df = spark.createDataFrame([(b,) for b in good + bad], "b string")
    got = {r.b for r in df.select("b", response_body("b").alias("r")).filter("r is not null").collect()}
    assert got == set(good) == {b for b in good + bad if is_response(b)}


def test_message_rules_match_plain_python(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "p binary")
    got = df.select("p", message_key(F.col("p")).alias("k")).select(
        "p", "k.value", reason_of("k.code").alias("reason")).collect()
    for row in got:
        assert (row.value, row.reason) == plain.decode_payload(row.p), row.p


def test_body_rules_match_plain_python(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "b string")
    got = df.select("b", response_body(F.col("b")).alias("r")).collect()
    for row in got:
        want = plain.decode_body(row.b)
        have = None if row.r is None else tuple(row.r)
        assert have == want, row.b
        assert is_response(row.b) == (want is not None), row.b


@pytest.mark.parametrize("column", ["value", "reason"])
def test_decode_whole_odd_topic(spark, column):
    from streamenrich.plans.enrichment import decoded_records

    tables = odd_tables()
    got = {(r.topic, r.partition, r.offset): (r.value, r.reason)
           for r in decoded_records(spark, tables).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): plain.decode_payload(r["value"])
            for r in plain.distinct_records(tables)}
    assert got == want


def test_only_flat_bodies_are_read_whole(spark):
    from streamenrich.functions.payloads import is_plain, parsed_body

    # Made-up bodies: plain, with something after it, nested, with a text for a number.
    fields = '"someIntData1":1,"someIntData2":2,"someStringData1":"a","someStringData2":"b"'
    bodies = ["{%s}" % fields, " {%s}\n" % fields, "{%s} x" % fields, "{%s,\"more\":{}}" % fields,
              "{%s}" % fields.replace(":1", ':"1"'), "{%s}" % fields.replace('"a"', '"a}"')]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    read = df.select("i", is_plain(parsed_body("body")).alias("plain"), response_body("body").isNotNull().alias("ok"))
    assert [(r.plain, r.ok) for r in read.orderBy("i").collect()] == [
        (True, True), (True, True), (False, False), (False, True), (False, False), (False, True)]


def test_usual_layouts_need_no_parser(spark):
    from streamenrich.functions.payloads import usual_key
    from streamenrich.operators.messages import decode_messages

    # Made-up payloads: a usual layout with its key, and what looks like one.
    usual = [(b'{"value":7}', 7), (b' { "value" : -3 } x', -3), (b'{"a":"b","n":[1,2.5,"c"],"value":0,"t":true}\n', 0)]
    other = [b'{"value":1,"value":2}', b'{"value":1,"x":{}}', b'{"value":1,}', b'{"value":1} \xff', b'{"value":2147483648}',
             b'{"value":01}', b'{"x":01,"value":1}', b'{"x":"\n","value":1}', b'{"val\\u0075e":1}', b'{"x":"\\"","value":1}',
             b'{"x":[1,],"value":1}', b'{"x":tru,"value":1}', b'{,"value":1}', b'{"x" "value":1}', b'x{"value":1}']
    payloads = [p for p, _ in usual] + other + PAYLOADS + [p for p, _, _ in STATED]
    df = spark.createDataFrame([("t", 0, i, p) for i, p in enumerate(payloads)],
                               "topic string, partition int, offset long, value binary").withColumn("timestamp", F.lit(0).cast("timestamp"))
    keys = [r[0] for r in df.orderBy("offset").select(usual_key("value")).collect()]
    assert keys[:len(usual) + len(other)] == [k for _, k in usual] + [None] * len(other)
    for row in decode_messages(df).collect():
        assert (row.value, row.reason) == plain.decode_payload(payloads[row.offset]), payloads[row.offset]


def test_classified_bodies_match_plain_python(spark):
    from streamenrich.operators.responses import classify_responses

    df = spark.createDataFrame([(i, s, b, late) for i, b in enumerate(BODIES) for s, late in ((200, False), (200, True), (500, False))],
                               "i int, status int, body string, timed_out boolean")
    for row in classify_responses(df).collect():
        want = plain.decode_body(row.body) if row.status == 200 and not row.timed_out else None
        assert (row.serviceResponse and tuple(row.serviceResponse)) == want, row
        assert (row.outcome == "ok") == (want is not None), row


def test_bodies_with_further_fields_are_read_whole(spark):
    from streamenrich.functions.payloads import is_plain, parsed_body

    # Made-up bodies with other fields before, between and after those of the response.
    fields = ['"someIntData1":1', '"someIntData2":2', '"someStringData1":"a"', '"someStringData2":"b"']
    bodies = ["{%s}" % ",".join([*fields, '"etag":"w-1"']), "{%s}" % ' , '.join(['"x":[1,"]"]', *fields[:2], '"y":null', *fields[2:]]),
              "{%s}" % ",".join([*fields[:3], '"etag":"w-1"']), "{%s}" % ",".join([*fields[:3], fields[0], '"etag":"w-1"'])]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    read = df.select("i", is_plain(parsed_body("body")).alias("plain"), response_body("body").isNotNull().alias("ok"))
    assert [(r.plain, r.ok) for r in read.orderBy("i").collect()] == [(True, True), (True, True), (False, False), (False, False)]


def test_copies_in_a_long_topic_are_removed_by_more_tasks(spark, monkeypatch):
    from streamenrich.plans import enrichment

    monkeypatch.setattr(enrichment, "tasks_for", lambda rows, spark: 37 if rows else 8)
    decoded = enrichment.decoded_records(spark, odd_tables())
    assert ", 37" in decoded._jdf.queryExecution().optimizedPlan().toString()
