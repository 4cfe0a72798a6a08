"""Jobs that replay landed readings as the running alert job met them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.rules import period_ms
from tagwatch.operators import readings as R
from tagwatch.operators.alerts import build_alerts
from tagwatch.operators.changelog import rule_versions
from tagwatch.operators.detect import explode_missing, rules_as_of
from tagwatch.operators.lateness import DELAY_MS, arrivals, closing_times, frames, mark_dropped
from tagwatch.operators.presence import DEFAULT_WINDOW_SECONDS
from tagwatch.operators.throttle import throttle_written
from tagwatch.session import run_dir, write_table
from tagwatch.sinks.console import print_rows
from tagwatch.sources.tables import read_table, spread_by, task_count

MAX_TAGS = 1 << 24  # in one rule


def _arrived(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Valid readings by frame, written once, and what led at each arrival."""
    framed = write_table(frames(R.distinct_readings(timed_readings(spark, base))), run_dir(spark, "valid_readings"))
    return framed, arrivals(framed)


def timed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with copies, without their values, shared out by frame. They are
    validated first, so that the texts of times and values aren't sent along."""
    raw = read_table(spark, base, "tag_readings")
    valid = R.typed(R.classify(raw), ["log_offset", "pos", "arrival_ts"])
    return spread_by(valid.select("topic", "name", "ts", "log_offset", "pos", "arrival_ts"), R.FRAME_ID, task_count(raw))


def late_drop_causes(spark: SparkSession, base: str, delay_ms: int = DELAY_MS,
                     size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Which sensors run ahead of time and so make the alert job drop other readings as late:
    for each of them, the readings that it cost every topic and how far ahead it was."""
    ahead = (-F.col("leader.minus_ts") - F.unix_micros("leader.arrival_ts")) / 1e6
    return (mark_dropped(*_arrived(spark, base), delay_ms, size_seconds, ("ts",)).where("dropped")
            .groupBy(F.col("leader.topic").alias("cause_topic"), F.col("leader.name").alias("cause_name"), "topic")
            .agg(F.count(F.lit(1)).alias("n_dropped"), F.max(ahead).alias("max_ahead_s")))


def alert_replay(spark: SparkSession, base: str, delay_ms: int = DELAY_MS,
                 size_seconds: int = DEFAULT_WINDOW_SECONDS,
                 emit: Callable[[str], None] = print) -> DataFrame:
    """The alerts that the running job sent over the same history, each printed.

    Late readings are dropped as they were then, and a window is checked when the watermark
    reaches its end: that moment picks the rule version and stamps the alert. ``false_alarm``
    marks alerts for a tag that had reported in the window, but too late to be seen.
    """
    framed, arrived = _arrived(spark, base)
    marked = mark_dropped(framed, arrived, delay_ms, size_seconds)
    windows = write_table(marked.groupBy("topic", "window").agg(
        F.sort_array(F.collect_set(F.when(~F.col("dropped"), F.col("name")))).alias("seen"),
        F.collect_set(F.when(F.col("dropped"), F.col("name"))).alias("late")).where(F.size("seen") > 0),
        run_dir(spark, "replayed_windows"))
    closed = closing_times(windows.select(F.col("window.end").alias("window_end")), arrived, delay_ms)
    clock = F.timestamp_millis(F.unix_millis("closed_at"))
    checked = windows.join(closed, F.col("window.end") == F.col("window_end")).select(
        "topic", F.struct(F.col("window.start").alias("start"), clock.alias("end")).alias("window"), "seen", "late")
    missing = explode_missing(rules_as_of(checked, rule_versions(read_table(spark, base, "rule_changes"))), [
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "send_period", "send_times", "late"])
    alerts = build_alerts(missing).select(
        "topic", "window_start", "tag_pos", "tag", "ts", "time", "key",
        F.array_contains("late", F.col("tag")).alias("false_alarm"),
        period_ms(F.col("send_period")).alias("period_ms"),
        (F.unix_seconds("window_start") * MAX_TAGS + F.col("tag_pos")).alias("place"))
    judged = throttle_written(write_table(alerts, run_dir(spark, "replayed_alerts")),
                              "key", "ts", "period_ms", ["topic", "place"])
    sent = write_table(judged.where("sent").drop("sent", "period_ms", "place"), run_dir(spark, "replayed_sent"))
    print_rows(sent, emit)
    return sent
