"""The producer jobs and the legacy-historian migration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import legacy as L
from tagwatch.operators.producer import batch_by_arrival, encode, wire_rows
from tagwatch.plans.common import output_dir
from tagwatch.session import write_table
from tagwatch.sinks.records import write_log
from tagwatch.sources.tables import read_table


def samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_samples")


def wire_rows_from_samples(spark: SparkSession, base: str) -> DataFrame:
    return wire_rows(samples(spark, base))


def batch_readings_by_arrival(spark: SparkSession, base: str, size_seconds: int = 1) -> DataFrame:
    return batch_by_arrival(wire_rows(samples(spark, base)), size_seconds)


def encode_frames(spark: SparkSession, base: str) -> DataFrame:
    return encode(batch_by_arrival(wire_rows(samples(spark, base)))).select(
        "topic", "window_start", F.col("n_bytes").cast("int").alias("n_bytes"), "value")


def encode_feed_frames(spark: SparkSession, base: str, out_dir: str | None = None,
                       kafka_servers: str | None = None) -> DataFrame:
    """Samples to frames, written as keyless records routed by topic.

    The frames are staged as a table first (a committed write, so a restart
    loses no batch), then appended to the log; returns the written records.
    """
    out = output_dir(spark, "feed_frames", out_dir)
    frames = encode(batch_by_arrival(wire_rows(samples(spark, base)))).select(
        "topic", "window_start", F.lit(None).cast("binary").alias("key"), "value")
    staged = write_table(frames, f"{out}/staged")
    write_log(staged, f"{out}/log", kafka_servers=kafka_servers)
    return staged


def legacy(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "legacy_readings")


def backfill_event_time(spark: SparkSession, base: str) -> DataFrame:
    return L.backfill_event_time(legacy(spark, base))


def normalize_wire_times(spark: SparkSession, base: str) -> DataFrame:
    return L.normalize_wire_times(legacy(spark, base))


def legacy_to_readings(spark: SparkSession, base: str) -> DataFrame:
    return L.legacy_to_readings(legacy(spark, base))
