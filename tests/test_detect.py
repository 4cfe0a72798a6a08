"""Missing items of rules of any width."""

import time

from pyspark.sql import functions as F

from tagwatch.operators.detect import missing_items


def test_positions_repeats_and_nulls(spark):
    rows = spark.createDataFrame([(1, ["a", "b", "a", "c"], ["b"]), (2, ["a"], ["a"]), (3, None, ["a"])],
                                 "id int, items array<string>, seen array<string>")
    got = rows.select("id", F.inline(missing_items(F.col("items"), F.col("seen")))).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "a"), (1, 3, "a"), (1, 4, "c")]


def test_wide_rules_take_time_by_their_width(spark):
    names = F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda i: i.cast("string"))
    windows = spark.range(0, 400, 1, 4).select(names.alias("items"), F.slice(names, 2, 3999).alias("seen")).localCheckpoint()
    begun = time.monotonic()
    missing = windows.select(F.inline(missing_items(F.col("items"), F.col("seen"))))
    assert missing.groupBy("tag_pos", "tag").count().collect() == [(1, "1", 400)]
    assert time.monotonic() - begun < 15  # over a minute if the lists are compared for each item
