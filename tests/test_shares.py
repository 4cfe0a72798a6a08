"""Steps that hold all readings share them out, so a task's part doesn't grow with the log."""

import pytest
from pyspark.sql import functions as F

from tagwatch.operators.sequences import consecutive_pairs
from tagwatch.plans import analytics, common, readings, replay
from tagwatch.sources import tables


@pytest.fixture
def base(spark, out, monkeypatch):
    """2000 readings of ten made-up sensors, one a second each, and tasks of about 50 readings."""
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    at = "timestamp_seconds(1700000000 + id div 10)"
    spark.range(0, 2000, 1, 1).selectExpr(
        "'t' AS topic", "concat('n', id % 10) AS name", f"date_format({at}, 'yyyyMMddHHmmss') AS time", "'1' AS value",
        "id div 10 AS log_offset", "CAST(id % 10 AS int) AS pos", f"{at} AS arrival_ts",
    ).write.parquet(f"{out}/tag_readings.parquet")
    return out


def shares(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


def test_validation(spark, base):
    got = shares(common.readings(spark, base))
    assert sum(got) == 2000 and max(got) < 250


def test_last_values(spark, base):
    by_hour = ["topic", "name", F.date_trunc("hour", "arrival_ts")]
    assert len(shares(common.valid_with_copies(spark, base, by_hour))) > 4
    rows = analytics.series_last_value(spark, base, f"{base}/out").collect()
    assert {(r.name, r.log_offset, r.pos) for r in rows} == {(f"n{i}", 199, i) for i in range(10)}


def test_presence(spark, base):
    windows = readings.tag_presence(spark, base)
    assert len(shares(windows)) > 8
    assert {(r.n_seen, r.n_readings) for r in windows.collect()} == {(10, 100)}


def test_pairs(spark):
    numbers = spark.range(400).selectExpr("id AS v", "id div 200 AS g")
    pairs = consecutive_pairs(numbers, ["g"], "v", F.floor(F.col("v") / 10), tasks=40)
    assert len(shares(pairs.where("prev % 10 < 9"))) > 8
    assert sorted((r.prev, r.next) for r in pairs.collect()) == [(i, i + 1) for i in range(399) if i != 199]


def test_values_stay_behind_when_only_times_count(spark, base):
    sent = replay.timed_readings(spark, base)
    plan = sent._jdf.queryExecution().optimizedPlan()
    assert "RepartitionByExpression" in plan.toString().splitlines()[0]
    assert {c for c in ("time", "value") if f"{c}#" in plan.output().mkString(" ")} == set()
    assert sent.count() == 2000 and max(shares(sent)) < 250
