"""Record schemas of the enrichment job, fixed ahead of time and never inferred."""

from pyspark.sql import types as T

# A record as a Kafka consumer returns it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

RECORD_ID = ["topic", "partition", "offset"]

# The input message: its only field is the key.
INPUT_MESSAGE = T.StructType([T.StructField("value", T.IntegerType(), False)])

TRANSFORMED_MESSAGE = T.StructType([
    T.StructField("value", T.IntegerType(), False),
    T.StructField("transformed", T.StringType(), False),
])

SERVICE_RESPONSE = T.StructType([
    T.StructField("someIntData1", T.IntegerType(), False),
    T.StructField("someIntData2", T.IntegerType(), False),
    T.StructField("someStringData1", T.StringType(), False),
    T.StructField("someStringData2", T.StringType(), False),
])

RESPONSE_FIELDS = ["someIntData1", "someIntData2", "someStringData1", "someStringData2"]

PRE_ENRICHMENT_MESSAGE = T.StructType([
    T.StructField("transformedMessage", TRANSFORMED_MESSAGE, False),
    T.StructField("serviceResponse", SERVICE_RESPONSE, False),
])

# The output message, in payload field order.
ENRICHED_FIELDS = ["value", "transformed"] + RESPONSE_FIELDS

SERVICE_ANSWER = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("delay_ms", T.IntegerType()),
])

LOOKUP_CHANGE = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("someIntData1", T.IntegerType()),
    T.StructField("someIntData2", T.IntegerType()),
    T.StructField("someStringData1", T.StringType()),
    T.StructField("someStringData2", T.StringType()),
])

OFFSET_COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])
