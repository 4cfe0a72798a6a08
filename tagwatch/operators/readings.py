"""Validation of wire readings into typed readings.

A complete reading (non-empty name, time and value) is valid when its time is a
real ``yyyyMMddHHmmss`` UTC time and its value is boolean text or an accepted
number. Everything is column expressions, so validation fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.timefmt import parse_wire_time
from tagwatch.functions.values import str_value, typed_value

READING_ID = ["topic", "log_offset", "pos"]
# Readings of a frame share topic and times, so they take less room where they stay together.
FRAME_ID = ["topic", "log_offset"]


def distinct_readings(raw: DataFrame) -> DataFrame:
    """Collapse redelivered copies. Rows equal in (topic, log_offset, pos) are
    exact copies, so a distinct over all columns keeps one of each: a hash
    aggregate that reuses a partitioning on the identity columns, where a
    keep-first de-duplication would sort."""
    return raw.distinct()


def is_complete(name: Column, time: Column, value: Column) -> Column:
    return (name != "") & (time != "") & (value != "")


def classify(wire: DataFrame) -> DataFrame:
    """Add ``ts``, ``value_dec``, ``str_value`` and ``status``:
    ``incomplete``, ``bad_time``, ``bad_value`` or ``valid`` (time checked first)."""
    ts = parse_wire_time(F.col("time"))
    dec = typed_value(F.col("value"))
    out = wire.withColumn("ts", ts).withColumn("value_dec", dec) \
        .withColumn("str_value", str_value(F.col("value")))
    status = (
        F.when(~F.coalesce(is_complete(F.col("name"), F.col("time"), F.col("value")), F.lit(False)),
               F.lit("incomplete"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("value_dec").isNull(), F.lit("bad_value"))
        .otherwise(F.lit("valid"))
    )
    return out.withColumn("status", status)


def typed(classified: DataFrame, extra: list[str]) -> DataFrame:
    """Valid rows of a classified table as typed readings."""
    return classified.filter(F.col("status") == "valid").select(
        "topic", "name", "time", "ts", F.col("value_dec").alias("value"), "str_value", *extra)


def valid_readings(raw: DataFrame) -> DataFrame:
    """Typed readings of the landed reading table, one per (topic, log_offset, pos)."""
    return typed(classify(distinct_readings(raw)), ["log_offset", "pos", "arrival_ts"])


def reading_rejects(raw: DataFrame) -> DataFrame:
    """Complete readings whose time or value fails, with reason; strings unchanged."""
    c = classify(distinct_readings(raw))
    return c.filter(F.col("status").isin("bad_time", "bad_value")).select(
        "topic", "log_offset", "pos", "name", "time", "value", "arrival_ts",
        F.col("status").alias("reason"))
