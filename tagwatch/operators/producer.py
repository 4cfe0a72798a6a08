"""Producer side: samples to wire rows, one-second batches and frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.timefmt import floor_second_ms, wire_time
from tagwatch.sources.frames import encode_batches


def wire_rows(samples: DataFrame) -> DataFrame:
    """Render samples as wire readings. Nothing is filtered."""
    value = F.coalesce(F.col("str_value"), F.col("int_value").cast("string"), F.lit(""))
    return samples.select(
        "sample_id", "topic", "ts_ms", F.col("tag_name").alias("name"),
        wire_time(floor_second_ms(F.col("ts_ms"))).alias("time"), value.alias("value"))


def batch_by_arrival(rows: DataFrame, size_seconds: int = 1) -> DataFrame:
    """One batch per topic and epoch-aligned window of ``ts_ms``, readings
    ordered by ts_ms then sample_id, repeats kept."""
    w = F.window(F.timestamp_millis("ts_ms"), f"{int(size_seconds)} seconds")
    grouped = rows.groupBy("topic", w.alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("ts_ms", "sample_id", "name", "time", "value")))
        .alias("items"))
    readings = F.transform("items", lambda x: F.struct(
        x["name"].alias("name"), x["time"].alias("time"), x["value"].alias("value")))
    return grouped.select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.size("items").alias("n_readings"), readings.alias("readings"))


def encode(batches: DataFrame) -> DataFrame:
    """Encode each batch's readings as one frame; adds ``value`` and ``n_bytes``."""
    return encode_batches(batches.select("topic", "window_start", "readings"))
