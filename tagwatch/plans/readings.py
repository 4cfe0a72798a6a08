"""Jobs over the landed reading table: validation, presence and detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import readings as R
from tagwatch.operators.alerts import build_alerts as _build_alerts, payload_json
from tagwatch.operators.detect import attach
from tagwatch.operators.presence import DEFAULT_WINDOW_SECONDS, flatten_presence, presence_counts
from tagwatch.operators.rules import expand_items, rules_in_force, rule_periods as _rule_periods
from tagwatch.operators.rules import rule_validation_report as _rule_validation_report
from tagwatch.operators.throttle import throttle
from tagwatch.plans.common import (missing_with_rules, output_dir, reading_tasks, readings, rules,
                                   valid_with_copies, window_presence)
from tagwatch.session import write_table


def land_readings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate the landed readings once and write them partitioned by status:
    ``status=valid`` is the typed readings table, ``bad_time`` and
    ``bad_value`` the quarantine, ``incomplete`` the silently dropped rows."""
    out = output_dir(spark, "readings", out_dir)
    return write_table(R.classify(R.distinct_readings(readings(spark, base))),
                       f"{out}/classified", partition_by="status")


def valid_readings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return land_readings(spark, base, out_dir).filter(F.col("status") == "valid").select(
        "topic", "name", "time", "ts", F.col("value_dec").alias("value"), "str_value",
        "log_offset", "pos", "arrival_ts")


def reading_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return land_readings(spark, base, out_dir).filter(F.col("status").isin("bad_time", "bad_value")).select(
        "topic", "log_offset", "pos", "name", "time", "value", "arrival_ts",
        F.col("status").alias("reason"))


def tag_presence(spark: SparkSession, base: str,
                 size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return flatten_presence(presence_counts(valid_with_copies(spark, base), size_seconds,
                                            reading_tasks(spark, base)))


def rule_periods(spark: SparkSession, base: str) -> DataFrame:
    return _rule_periods(rules(spark, base)).select(
        "id", "tag_topic", "send_period", "period_ms", "status")


def expected_tags(spark: SparkSession, base: str) -> DataFrame:
    return expand_items(rules_in_force(rules(spark, base)))


def rule_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return _rule_validation_report(rules(spark, base))


def attach_rules(spark: SparkSession, base: str,
                 size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    p = window_presence(spark, base, size_seconds)
    return attach(p, rules_in_force(rules(spark, base))).select(
        "topic", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "seen", "rule_id", "tag_name",
        "send_period", "send_times", "period_ms")


def missing_tags(spark: SparkSession, base: str,
                 size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return missing_with_rules(spark, base, size_seconds).select(
        "topic", "window_start", "window_end", "tag_pos", "tag", "rule_id")


def _alerts(spark: SparkSession, base: str, size_seconds: int, msg_suffix: str | None):
    m = missing_with_rules(spark, base, size_seconds)
    return _build_alerts(m, msg_suffix) if msg_suffix is not None else _build_alerts(m)


ALERT_COLUMNS = ["topic", "window_start", "tag_pos", "tag", "send_period", "send_times",
                 "msg", "ts", "time", "key"]


def build_alerts(spark: SparkSession, base: str, size_seconds: int = DEFAULT_WINDOW_SECONDS,
                 msg_suffix: str | None = None) -> DataFrame:
    return _alerts(spark, base, size_seconds, msg_suffix).select(*ALERT_COLUMNS)


def alert_payloads(spark: SparkSession, base: str,
                   size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    a = _alerts(spark, base, size_seconds, None)
    return a.select("topic", "window_start", "tag_pos", "key", payload_json().alias("payload"))


def missing_tag_alerts_from_readings(spark: SparkSession, base: str,
                                     out_dir: str | None = None,
                                     size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Missing tags under the rules in force, alerted and throttled per key;
    the sent alerts are written as a table."""
    a = _alerts(spark, base, size_seconds, None)
    sent = throttle(a, "key", "ts", "period_ms", ["topic", "tag_pos"]) \
        .filter("sent").select(*ALERT_COLUMNS)
    out = output_dir(spark, "alerts_from_readings", out_dir)
    return write_table(sent, f"{out}/sent_alerts")
