"""Explicit schemas of every input table and of the typed records.

Nothing is inferred: feeds are dirty, and an inferred schema would change
with the data.
"""

from pyspark.sql import types as T

WIRE_READING = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.StringType()),
])

TAG_READINGS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

TAG_FRAMES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TAG_RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("tag_topic", T.StringType()),
    T.StructField("send_period", T.StringType()),
    T.StructField("send_times", T.IntegerType()),
])

RULE_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("json", T.StringType()),
])

ALERT_CANDIDATES = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("log_ts", T.TimestampType()),
])

FEED_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("int_value", T.IntegerType()),
    T.StructField("str_value", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

LEGACY_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

TABLES = {
    "tag_readings": TAG_READINGS,
    "tag_frames": TAG_FRAMES,
    "tag_rules": TAG_RULES,
    "rule_changes": RULE_CHANGES,
    "alert_candidates": ALERT_CANDIDATES,
    "feed_samples": FEED_SAMPLES,
    "legacy_readings": LEGACY_READINGS,
}

# A rule image inside a change envelope. ``id`` and ``send_times`` are read as
# text because some producers quote numbers; they are cast afterwards.
RULE_IMAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("tag_topic", T.StringType()),
    T.StructField("send_period", T.StringType()),
    T.StructField("send_times", T.StringType()),
])

CHANGE_ENVELOPE = T.StructType([
    T.StructField("before", RULE_IMAGE),
    T.StructField("after", RULE_IMAGE),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("table", T.StringType())])),
])

# An alert candidate's JSON payload; integers may arrive as JSON text.
ALERT_PAYLOAD = T.StructType([
    T.StructField("msg", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("send_period", T.StringType()),
    T.StructField("send_times", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("key", T.StringType()),
])
