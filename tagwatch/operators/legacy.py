"""Readings exported from an older historian: event times and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.timefmt import parse_text_time, wire_time
from tagwatch.functions.values import str_value, typed_value


def backfill_event_time(legacy: DataFrame) -> DataFrame:
    parsed = parse_text_time(F.col("time"))
    ts = (F.when(F.col("ts_ms").isNotNull(), F.timestamp_millis("ts_ms"))
          .when(F.col("time").isNotNull(), F.coalesce(parsed, F.timestamp_seconds(F.lit(0)))))
    source = (F.when(F.col("ts_ms").isNotNull(), F.lit("ts_ms"))
              .when(parsed.isNotNull(), F.lit("time"))
              .when(F.col("time").isNotNull(), F.lit("epoch")))
    return legacy.select("reading_id", "topic", "name", "time", ts.alias("ts"),
                         source.alias("ts_source"))


def normalize_wire_times(legacy: DataFrame) -> DataFrame:
    wt = F.coalesce(wire_time(parse_text_time(F.col("time"))), F.lit(""))
    return legacy.select("reading_id", "topic", "name", wt.alias("wire_time"), "value")


def legacy_to_readings(legacy: DataFrame) -> DataFrame:
    n = legacy.select("reading_id", "topic", "name", "value", "ts_ms",
                      F.coalesce(wire_time(parse_text_time(F.col("time"))), F.lit("")).alias("wire_time"))
    kept = n.filter((F.col("name") != "") & (F.col("wire_time") != "") & (F.col("value") != "")
                    & typed_value(F.col("value")).isNotNull())
    ts = F.try_to_timestamp(F.col("wire_time"), F.lit("yyyyMMddHHmmss"))
    return kept.select(
        "reading_id", "topic", "name", ts.alias("ts"),
        typed_value(F.col("value")).alias("value"), str_value(F.col("value")).alias("str_value"),
        (F.col("ts_ms") - F.unix_millis(ts)).alias("mismatch_ms"))
