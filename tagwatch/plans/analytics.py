"""Monitoring and audit jobs over the landed readings.

Aggregations count distinct (log_offset, pos) instead of de-duplicating
first wherever that is exact, so redelivered copies cost no extra shuffle.
Per-series and per-topic windows only ever run over rows already reduced to
one per second or per window, so their size is bounded by time, not volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwatch.functions.rules import tag_items
from tagwatch.operators import readings as R
from tagwatch.operators.detect import missing_items
from tagwatch.operators.joins import broadcast_if_small
from tagwatch.operators.presence import DEFAULT_WINDOW_SECONDS, window_col
from tagwatch.operators.rules import expand_items, rule_periods, rules_in_force
from tagwatch.operators.runs import equal_runs
from tagwatch.operators.sequences import consecutive_pairs
from tagwatch.plans.common import (checked_windows, missing_with_rules, output_dir, reading_tasks, readings, rules,
                                   valid_with_copies, window_presence)
from tagwatch.session import run_dir, write_table

READING_KEY = ["log_offset", "pos"]


def distinct_series(spark: SparkSession, base: str) -> DataFrame:
    return valid_with_copies(spark, base).groupBy("topic", "name").agg(
        F.count_distinct(*READING_KEY).alias("n_readings"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _series_counts(spark: SparkSession, base: str) -> DataFrame:
    return valid_with_copies(spark, base).groupBy("topic", "name").agg(
        F.count_distinct(*READING_KEY).alias("n_readings"))


def _rule_items(spark: SparkSession, base: str) -> DataFrame:
    """Rules in force as (topic, items array), one row per topic."""
    return rules_in_force(rules(spark, base)).select(
        F.col("tag_topic").alias("topic"), "items")


def unexpected_tags(spark: SparkSession, base: str) -> DataFrame:
    items = broadcast_if_small(_rule_items(spark, base))
    s = _series_counts(spark, base).join(items, "topic")
    return s.filter(~F.array_contains("items", F.col("name"))).select(
        "topic", "name", "n_readings",
        F.exists("items", lambda x: F.lower(x) == F.lower(F.col("name"))).alias("case_match"))


def _occupied_windows(spark: SparkSession, base: str, size_seconds: int) -> DataFrame:
    return valid_with_copies(spark, base).select(
        "topic", window_col("ts", size_seconds).start.alias("window_start")).distinct()


DAY_US = 86_400 * 1_000_000


def silent_topics(spark: SparkSession, base: str,
                  size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Runs of empty windows between a ruled topic's first and last window,
    from consecutive occupied windows paired day by day."""
    ruled = broadcast_if_small(_rule_items(spark, base).select("topic"))
    occ = _occupied_windows(spark, base, size_seconds).join(ruled, "topic") \
        .withColumn("w_us", F.unix_micros("window_start"))
    pairs = consecutive_pairs(occ, ["topic"], "w_us", F.floor(F.col("w_us") / F.lit(DAY_US)))
    size_us = int(size_seconds) * 1_000_000
    n = ((F.col("next") - F.col("prev")) / F.lit(size_us)).cast("bigint") - 1
    return pairs.withColumn("n_windows", n).filter(F.col("n_windows") > 0).select(
        "topic", F.timestamp_micros(F.col("prev") + F.lit(size_us)).alias("silence_start"),
        F.timestamp_micros("next").alias("silence_end"), "n_windows")


def _numbered_windows(checked: DataFrame) -> DataFrame:
    """Number each topic's checked windows in time order (``idx``): within a day,
    plus the windows of earlier days, so no step sorts a whole topic."""
    days = checked.groupBy("topic", "day").count()
    earlier = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("topic", "day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    in_day = Window.partitionBy("topic", "day").orderBy("window_start")
    return checked.withColumn("place", F.row_number().over(in_day)).join(starts, ["topic", "day"]) \
        .withColumn("idx", F.col("start") + F.col("place")).drop("start", "place")


def tag_outage_intervals(spark: SparkSession, base: str,
                         size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Runs of consecutive checked windows in which a tag stayed missing: found day
    by day, then joined where one day's run continues the last one's."""
    checked = checked_windows(spark, base, size_seconds).select(
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.to_date("window.start").alias("day"),
        missing_items(tag_items(F.col("tag_name")), F.col("seen")).alias("missing"))
    checked = write_table(checked, run_dir(spark, "checked_windows"))
    missing = _numbered_windows(checked).select("topic", "day", "window_start", "window_end", "idx",
                                                F.inline("missing"))
    series = ["topic", "tag_pos"]
    in_day = F.row_number().over(Window.partitionBy(*series, "day").orderBy("idx"))
    runs = missing.withColumn("run", F.col("idx") - in_day).groupBy(*series, "day", "run").agg(
        F.first("tag").alias("tag"), F.min("window_start").alias("first_missing"),
        F.max("window_end").alias("last_missing"), F.count(F.lit(1)).alias("n_windows"),
        F.min("idx").alias("from"), F.max("idx").alias("to"))
    order = Window.partitionBy(*series).orderBy("from")
    fresh = F.coalesce(F.lag("to").over(order) + 1 != F.col("from"), F.lit(True))
    return runs.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order)) \
        .groupBy(*series, "run").agg(
            F.first("tag").alias("tag"), F.min("first_missing").alias("first_missing"),
            F.max("last_missing").alias("last_missing"), F.sum("n_windows").alias("n_windows")).drop("run")


def tag_availability_daily(spark: SparkSession, base: str,
                           size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    checked = _occupied_windows(spark, base, size_seconds) \
        .withColumn("day", F.to_date("window_start")) \
        .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_checked"))
    items = broadcast_if_small(expand_items(rules_in_force(rules(spark, base)))
                               .withColumnRenamed("tag_topic", "topic"))
    base_rows = checked.join(items, "topic")
    missing = missing_with_rules(spark, base, size_seconds) \
        .withColumn("day", F.to_date("window_start")) \
        .groupBy("topic", "tag_pos", "day").agg(F.count(F.lit(1)).alias("n_missing"))
    out = base_rows.join(missing, ["topic", "tag_pos", "day"], "left") \
        .withColumn("n_missing", F.coalesce("n_missing", F.lit(0)).cast("bigint"))
    return out.select("topic", "tag_pos", "tag", "day", "n_checked", "n_missing",
                      (F.lit(1.0) - F.col("n_missing") / F.col("n_checked")).alias("availability"))


LAST_VALUE_COLUMNS = ["topic", "name", "last_ts", "value", "str_value", "arrival_ts",
                      "log_offset", "pos"]


def last_values(valid: DataFrame) -> DataFrame:
    """The latest reading per series: largest ts, then arrival_ts, log_offset,
    pos. An associative aggregate, so partial aggregation absorbs hot series
    and upserting batches equals one run."""
    pick = F.max_by(F.struct("ts", "value", "str_value", "arrival_ts", "log_offset", "pos"),
                    F.struct("ts", "arrival_ts", "log_offset", "pos"))
    return valid.groupBy("topic", "name").agg(pick.alias("r")).select(
        "topic", "name", F.col("r.ts").alias("last_ts"), "r.value", "r.str_value",
        "r.arrival_ts", "r.log_offset", "r.pos")


def upsert_last_values(current: DataFrame | None, valid_batch: DataFrame) -> DataFrame:
    """Merge a batch of valid readings into the current-value table."""
    fresh = last_values(valid_batch)
    if current is None:
        return fresh
    as_rows = current.select("topic", "name", F.col("last_ts").alias("ts"), "value", "str_value",
                             "arrival_ts", "log_offset", "pos")
    return last_values(as_rows.unionByName(
        fresh.select("topic", "name", F.col("last_ts").alias("ts"), "value", "str_value",
                     "arrival_ts", "log_offset", "pos")))


def series_last_value(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the valid readings into the current-value table at ``out_dir``
    (a new table when absent) and return the new current version."""
    from tagwatch.sinks.versioned import VersionedTable
    table = VersionedTable(spark, f"{output_dir(spark, 'series_last_value', out_dir)}/current")
    # An hour of a series in one task: little is left of it to send on.
    by = ["topic", "name", F.date_trunc("hour", "arrival_ts")]
    merged = upsert_last_values(table.current(), valid_with_copies(spark, base, by))
    return table.commit(merged.select(*LAST_VALUE_COLUMNS))


def topic_tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    names = valid_with_copies(spark, base).select("topic", "name").distinct()
    items = expand_items(rules_in_force(rules(spark, base))).select(
        F.col("tag_topic").alias("topic"), "tag").distinct()
    small_items = broadcast_if_small(items)
    seen_items = names.join(small_items, (names.topic == small_items.topic)
                            & (names.name == small_items.tag)) \
        .select(names.topic, small_items.tag, F.lit(True).alias("seen"))
    ruled = _rule_items(spark, base).select("topic", F.lit(True).alias("has_rule"))
    per_item = items.join(seen_items, ["topic", "tag"], "left").groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("n_expected"),
        F.count(F.when(F.col("seen"), 1)).cast("int").alias("n_expected_seen"),
        F.sort_array(F.collect_list(F.when(F.col("seen").isNull(), F.col("tag")))).alias("never_seen"))
    rule_side = ruled.join(per_item, "topic", "left").select(
        "topic", "has_rule",
        F.coalesce("n_expected", F.lit(0)).alias("n_expected"),
        F.coalesce("n_expected_seen", F.lit(0)).alias("n_expected_seen"),
        F.coalesce("never_seen", F.array().cast("array<string>")).alias("never_seen"))
    seen_side = names.groupBy("topic").agg(F.count(F.lit(1)).cast("int").alias("n_seen"))
    both = rule_side.join(seen_side, "topic", "full")
    has_rule = F.coalesce("has_rule", F.lit(False))
    return both.select(
        "topic", has_rule.alias("has_rule"),
        F.when(has_rule, F.col("n_expected")).alias("n_expected"),
        F.coalesce("n_seen", F.lit(0)).alias("n_seen"),
        F.when(has_rule, F.col("n_expected_seen")).alias("n_expected_seen"),
        F.when(has_rule, F.col("never_seen")).alias("never_seen"))


def unruled_topics(spark: SparkSession, base: str) -> DataFrame:
    counts = valid_with_copies(spark, base).groupBy("topic").agg(
        F.count_distinct(*READING_KEY).alias("n_readings"))
    all_rules = rule_periods(rules(spark, base))
    in_force = all_rules.filter(F.col("status") == "ok").select(F.col("tag_topic").alias("topic"))
    any_row = all_rules.select(F.col("tag_topic").alias("topic")).distinct()
    stripped = all_rules.select(
        F.regexp_replace("tag_topic", r"(?U)^\s+|\s+$", "").alias("topic"),
        "tag_topic").filter(F.col("topic") != F.col("tag_topic")) \
        .select("topic", F.lit(True).alias("near_match")).distinct()
    out = counts.join(broadcast_if_small(in_force.distinct()), "topic", "left_anti") \
        .join(broadcast_if_small(any_row.withColumn("has_row", F.lit(True))), "topic", "left") \
        .join(broadcast_if_small(stripped), "topic", "left")
    return out.select(
        "topic",
        F.when(F.col("has_row").isNull(), F.lit("no_row")).otherwise(F.lit("not_in_force")).alias("reason"),
        "n_readings", F.coalesce("near_match", F.lit(False)).alias("near_match"))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    c = R.classify(readings(spark, base)).withColumn("day", F.to_date("arrival_ts"))
    return c.groupBy("topic", "day", "status").agg(F.count_distinct(*READING_KEY).alias("n"))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base).withColumn("day", F.to_date("arrival_ts"))
    return r.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*READING_KEY).alias("n_distinct")
    ).withColumn("n_redelivered", F.col("n_rows") - F.col("n_distinct"))


def _lag_seconds() -> F.Column:
    return (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1e6)


def late_arrivals(spark: SparkSession, base: str, threshold_s: float = 60.0) -> DataFrame:
    v = R.valid_readings(readings(spark, base)).withColumn("lag_s", _lag_seconds())
    return v.groupBy("topic", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lag_s") > F.lit(threshold_s), 1)).alias("n_late"),
        F.max("lag_s").cast("double").alias("max_lag_s"))


def reading_rate_per_series(spark: SparkSession, base: str) -> DataFrame:
    v = R.valid_readings(readings(spark, base))
    out = v.groupBy("topic", "name", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("ts").alias("n_seconds"))
    return out.withColumn("n_repeats", F.col("n_readings") - F.col("n_seconds"))


def approx_distinct_series_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketch per (topic, day); 1% relative standard deviation."""
    v = valid_with_copies(spark, base)
    return v.groupBy("topic", F.to_date("ts").alias("day")).agg(
        F.greatest(F.approx_count_distinct("name", rsd).cast("double"), F.lit(1.0))
        .alias("n_series_est"))


def approx_top_series(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Most active series. Counting per series is one partially aggregated
    pass, exact, and the top k is a per-partition take-ordered merge."""
    counts = _series_counts(spark, base)
    top = counts.orderBy(F.col("n_readings").desc(), "topic", "name").limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_readings").desc(), "topic", "name"))
        .cast("int").alias("rank"),
        "topic", "name", F.col("n_readings").cast("double").alias("n_est"))


def approx_arrival_lag_quantiles(spark: SparkSession, base: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per topic (rank error 1/accuracy)."""
    v = R.valid_readings(readings(spark, base)).withColumn("lag_s", _lag_seconds())
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return v.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def sampled_reading_audit(spark: SparkSession, base: str, fraction: float = 0.001,
                          seed: int = 17) -> DataFrame:
    """Bernoulli sample keyed on the reading identity: a reading is kept when
    a seeded hash of (topic, log_offset, pos) falls below ``fraction``. The
    same seed gives the same sample whatever the partitioning, and copies of
    one reading are kept or dropped together, so de-duplication runs on the
    sample only."""
    r = readings(spark, base)
    u = (F.xxhash64(F.lit(int(seed)), "topic", "log_offset", "pos")
         .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))
    return r.filter(u < F.lit(float(fraction))).dropDuplicates(R.READING_ID).select(
        "topic", "name", "time", "value", "log_offset", "pos", "arrival_ts")


def learned_expected_tags(spark: SparkSession, base: str, share: float = 0.9,
                          size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    p = window_presence(spark, base, size_seconds)
    checked = p.groupBy("topic").agg(F.count(F.lit(1)).alias("n_checked"))
    per_name = p.select("topic", F.explode("seen").alias("name")) \
        .groupBy("topic", "name").agg(F.count(F.lit(1)).alias("n_windows"))
    out = per_name.join(checked, "topic").withColumn(
        "presence", F.col("n_windows") / F.col("n_checked"))
    return out.filter(F.col("presence") >= F.lit(float(share))).select(
        "topic", "name", "n_windows", "n_checked", "presence")


def learned_silence_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Median reporting gap per series from a histogram of gaps. Gaps are
    pairs of consecutive distinct seconds, paired day by day so no window
    spans a whole series, and the median needs only (series, gap) counts."""
    v = write_table(valid_with_copies(spark, base).select("topic", "name", "ts"), run_dir(spark, "reading_times")) \
        .withColumn("s", F.unix_seconds("ts"))
    pairs = consecutive_pairs(v, ["topic", "name"], "s", F.floor(F.col("s") / F.lit(86_400)),
                              reading_tasks(spark, base))
    gaps = pairs.select("topic", "name", (F.col("next") - F.col("prev")).alias("gap"))
    hist = gaps.groupBy("topic", "name", "gap").agg(F.count(F.lit(1)).alias("c"))
    series = Window.partitionBy("topic", "name")
    cum = hist.withColumn("cum", F.sum("c").over(series.orderBy("gap"))) \
        .withColumn("n_gaps", F.sum("c").over(series))
    median = cum.filter(F.col("cum") >= F.ceil(F.col("n_gaps") / 2)).groupBy("topic", "name").agg(
        F.min("gap").alias("median_gap_s"), F.first("n_gaps").alias("n_gaps"))
    last = v.groupBy("topic", "name").agg(F.max("ts").alias("last_ts"))
    end = v.select(F.max("ts")).scalar()
    out = median.filter(F.col("n_gaps") >= 2).join(last, ["topic", "name"]) \
        .withColumn("threshold_s", F.greatest(F.lit(10), F.lit(3) * F.col("median_gap_s")).cast("bigint"))
    return out.select(
        "topic", "name", F.col("n_gaps").cast("bigint").alias("n_gaps"),
        F.col("median_gap_s").cast("bigint").alias("median_gap_s"), "threshold_s", "last_ts",
        ((F.unix_seconds(end) - F.unix_seconds("last_ts")) > F.col("threshold_s")).alias("overdue"))


def stuck_series(spark: SparkSession, base: str, min_span: int = 600) -> DataFrame:
    """Sensors that went on reporting one frozen value for ``min_span`` seconds or more, which
    the missing-tag check takes for healthy. Booleans, which often stay the same, don't count."""
    numbers = R.valid_readings(readings(spark, base)).where("str_value is null")
    runs = equal_runs(numbers, ["topic", "name"], min_span)
    span = F.unix_micros("last_ts") - F.unix_micros("first_ts")
    return runs.where(span >= 1_000_000 * min_span).select(
        "topic", "name", "first_ts", "last_ts", "value", "n_readings")
