"""The rule table: validation, rules in force and their expected tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.functions.rules import period_ms, tag_items


def rule_periods(rules: DataFrame) -> DataFrame:
    """Every rule row with ``period_ms`` and ``status``: the first failing
    check of null_topic, null_tags, bad_period and shadowed (a larger id
    passing the first three checks has the same topic), else ok."""
    r = rules.withColumn("period_ms", period_ms(F.col("send_period")))
    first3 = (
        F.when(F.col("tag_topic").isNull(), F.lit("null_topic"))
        .when(F.col("tag_name").isNull(), F.lit("null_tags"))
        .when(F.col("period_ms").isNull(), F.lit("bad_period"))
    )
    r = r.withColumn("_pre", first3)
    best = F.max(F.when(F.col("_pre").isNull(), F.col("id"))).over(Window.partitionBy("tag_topic"))
    status = F.coalesce(
        F.col("_pre"),
        F.when(F.col("id") < best, F.lit("shadowed")),
        F.lit("ok"))
    return r.withColumn("status", status).drop("_pre")


def rules_in_force(rules: DataFrame) -> DataFrame:
    """Rules with status ok, one per topic, with ``period_ms`` and ``items``."""
    return (rule_periods(rules).filter(F.col("status") == "ok")
            .withColumn("items", tag_items(F.col("tag_name")))
            .drop("status"))


def expand_items(rules: DataFrame, topic_col: str = "tag_topic", id_col: str = "id") -> DataFrame:
    """One row per item of each rule: ``tag_pos`` (1-based) and ``tag``."""
    return rules.select(
        F.col(topic_col).alias("tag_topic"), F.col(id_col).alias("rule_id"),
        F.posexplode(tag_items(F.col("tag_name"))).alias("p", "tag"),
    ).select("tag_topic", "rule_id", (F.col("p") + 1).alias("tag_pos"), "tag")


def expected_tags(rules: DataFrame) -> DataFrame:
    return expand_items(rules_in_force(rules))


def _earlier(items, i):
    """Items before 1-based position ``i``."""
    return F.slice(items, 1, i - 1)


def rule_validation_report(rules: DataFrame) -> DataFrame:
    """Per rule row, defects of its tag list that change which tags get checked.

    Rule lists are configuration, tens of items, so the pairwise comparisons
    inside one row are cheap.
    """
    items = tag_items(F.col("tag_name"))
    idx = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)))

    def item(i):
        return F.element_at(items, i)

    def repeated(i):
        return (i > 1) & F.array_contains(_earlier(items, i), item(i))

    def case_clash(i):
        lowered = F.transform(_earlier(items, i), F.lower)
        return (i > 1) & (i <= F.size(items)) & ~repeated(i) \
            & F.array_contains(lowered, F.lower(item(i)))

    nonnull = F.col("tag_name").isNotNull()

    def count_items(pred):
        return F.when(nonnull, F.size(F.filter(items, pred)))

    def count_positions(pred):
        return F.when(nonnull, F.size(F.filter(idx, lambda i: (i <= F.size(items)) & pred(i))))

    return rules.select(
        "id", "tag_topic",
        F.when(nonnull, F.size(items)).alias("n_items"),
        count_items(lambda x: x == "").alias("n_empty"),
        count_items(lambda x: x.rlike(r"(?U)^\s|\s$")).alias("n_padded"),
        count_positions(repeated).alias("n_repeated"),
        count_positions(case_clash).alias("n_case_clash"),
        F.when(nonnull, F.col("tag_name").endswith(",")).alias("trailing_comma"),
    )
