"""Shared pieces of the named jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import readings as R
from tagwatch.operators.presence import DEFAULT_WINDOW_SECONDS, presence
from tagwatch.operators.rules import rules_in_force
from tagwatch.operators.detect import attach, explode_missing
from tagwatch.session import run_dir
from tagwatch.sources.tables import read_table, spread_by, task_count


def readings(spark: SparkSession, base: str, by: list[str | Column] = R.FRAME_ID) -> DataFrame:
    return spread_by(read_table(spark, base, "tag_readings"), by)


def reading_tasks(spark: SparkSession, base: str) -> int:
    """Into how many tasks steps that hold all readings share them out."""
    return task_count(read_table(spark, base, "tag_readings"))


def rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_rules")


def valid_with_copies(spark: SparkSession, base: str, by: list[str | Column] = R.FRAME_ID) -> DataFrame:
    """Valid readings before de-duplication: for aggregations that count
    distinct (log_offset, pos) themselves and so need no extra shuffle."""
    return R.typed(R.classify(readings(spark, base, by)), ["log_offset", "pos", "arrival_ts"])


def window_presence(spark: SparkSession, base: str,
                    size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return presence(valid_with_copies(spark, base), size_seconds)


def checked_windows(spark: SparkSession, base: str,
                    size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Presence rows of topics with a rule in force, with the rule fields."""
    return attach(window_presence(spark, base, size_seconds), rules_in_force(rules(spark, base)))


def missing_with_rules(spark: SparkSession, base: str,
                       size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Missing items under the rules in force, carrying the rule fields."""
    checked = checked_windows(spark, base, size_seconds)
    return explode_missing(checked, [
        "topic", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "rule_id", "send_period", "send_times",
        "period_ms"])


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)
