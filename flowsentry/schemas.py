"""Declared schemas. Inputs are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from flowsentry.vocab import EXTENDED_KEYS, FLOW_FIELDS, WIRE_KEYS

# A wire message: ten nullable strings, numbers included.
WIRE_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in WIRE_KEYS])

# An extended record: nineteen nullable strings and an integer class label.
EXTENDED_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in EXTENDED_KEYS] + [T.StructField("label", T.IntegerType(), True)]
)

# The message stream as landed: one row per delivered record.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("topic_offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

# Raw extended records.
EXTENDED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

# Labelled training flows: eight strings, two doubles and an integer class.
LABELLED_SCHEMA = T.StructType(
    [T.StructField("flow_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in FLOW_FIELDS[:8]]
    + [T.StructField(c, T.DoubleType(), True) for c in FLOW_FIELDS[8:]]
    + [T.StructField("label", T.IntegerType(), True)]
)

# Exported training flows: the class comes last, as text.
LABELLED_EXPORT_SCHEMA = T.StructType([*LABELLED_SCHEMA.fields[:-1], T.StructField("class", T.StringType(), True)])

# A replay capture: the ten wire fields as text, in wire order.
CAPTURE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLOW_FIELDS])

# A stored verdict.
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FLOW_FIELDS[:8]]
    + [
        T.StructField("src_rate", T.DoubleType(), True),
        T.StructField("dst_rate", T.DoubleType(), True),
        T.StructField("probability", T.DoubleType(), True),
        T.StructField("prediction", T.IntegerType(), True),
    ]
)

# The zone registry.
ZONE_SCHEMA = T.StructType([
    T.StructField("zone_id", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "flow_messages": MESSAGE_SCHEMA,
    "extended_messages": EXTENDED_MESSAGE_SCHEMA,
    "labelled_flows": LABELLED_SCHEMA,
    "verdicts": VERDICT_SCHEMA,
    "zones": ZONE_SCHEMA,
}
