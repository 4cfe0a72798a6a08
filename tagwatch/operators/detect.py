"""Missing-tag detection: presence rows checked against the rules.

Presence rows stay partitioned by (topic, window) from their aggregation. The
rule side is small and bounded by the configuration, so it is broadcast after
a row-count check, and every step after the join is narrow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.rules import tag_items
from tagwatch.operators.joins import broadcast_if_small


def attach(presence: DataFrame, rules: DataFrame) -> DataFrame:
    """Inner join of presence rows and rules in force on topic, exact text.

    ``rules`` holds ``tag_topic, id, tag_name, send_period, send_times,
    period_ms`` (one row per topic).
    """
    r = rules.select(F.col("tag_topic").alias("topic"), F.col("id").alias("rule_id"),
                     "tag_name", "send_period", "send_times", "period_ms")
    return presence.join(broadcast_if_small(r), "topic")


def missing_items(items: Column, seen: Column) -> Column:
    """Array of ``(tag_pos, tag)`` of the items that are not in ``seen``.

    ``array_except`` builds a hash set of ``seen`` (linear), so the per-item
    membership test only runs against the names actually missing, which keeps
    wide topics with thousands of tags cheap. A lambda works out what it names
    anew for each element, so both lists are bound first, as lambda arguments.
    """
    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def numbered(items: Column) -> Column:
        return F.arrays_zip(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1))).alias("tag_pos"),
                            items.alias("tag"))

    return bound(items, lambda i: bound(F.array_except(i, seen), lambda absent: F.filter(
        numbered(i), lambda x: x["tag"].isNotNull() & F.array_contains(absent, x["tag"]))))


def explode_missing(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per missing item of each checked (topic, window) row."""
    return checked.select(
        *keep, F.inline(missing_items(tag_items(F.col("tag_name")), F.col("seen"))))


def rules_as_of(presence: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair each presence row with the version in force at its window end:
    ``valid_from <= end < valid_to`` in epoch ms (null bounds open); the
    largest seq wins when several qualify."""
    bounds = versions.groupBy(F.col("tag_topic").alias("topic")).agg(
        F.sort_array(F.collect_list(F.struct("seq", "valid_from", "valid_to")), asc=False).alias("_versions"))
    rules = versions.select(F.col("tag_topic").alias("topic"), "seq", F.col("id").alias("rule_id"),
                            "tag_name", "send_period", "send_times")
    end_ms = F.unix_millis(F.col("window.end"))
    in_force = F.filter("_versions", lambda v: (
        (v["valid_from"].isNull() | (v["valid_from"] <= end_ms))
        & (v["valid_to"].isNull() | (end_ms < v["valid_to"]))))
    # The version is picked inside the row, so a row is never multiplied.
    picked = presence.join(broadcast_if_small(bounds), "topic") \
        .withColumn("seq", F.get(in_force, F.lit(0))["seq"]).drop("_versions")
    return picked.join(broadcast_if_small(rules), ["topic", "seq"])


def version_first_use(presence: DataFrame, versions: DataFrame) -> DataFrame:
    """For every rule version, the first window checked under it and how long
    after its capture that window closed.

    Each presence row is paired with the version in force at its end (as in
    ``rules_as_of``); a partial aggregate per (topic, seq) then reduces the
    checked windows to one row per version before the only small exchange.
    Versions no window used keep ``windows_checked = 0`` and null times; a
    snapshot version (null ``valid_from``) has no capture time and so no lag.
    The final join pairs two tables the size of the change log; adaptive
    execution broadcasts it at run time when it is small.
    """
    used = rules_as_of(presence, versions).groupBy("topic", "seq").agg(
        F.min(F.col("window.end")).alias("first_window_end"),
        F.count(F.lit(1)).alias("windows_checked"))
    v = versions.select(F.col("tag_topic").alias("topic"), "seq", F.col("id").alias("rule_id"),
                        F.col("valid_from").alias("captured_ms"), "valid_to")
    return v.join(used, ["topic", "seq"], "left").select(
        "topic", "seq", "rule_id", "captured_ms", "valid_to", "first_window_end",
        (F.unix_millis(F.col("first_window_end")) - F.col("captured_ms")).alias("lag_ms"),
        F.coalesce(F.col("windows_checked"), F.lit(0)).cast("bigint").alias("windows_checked"))
