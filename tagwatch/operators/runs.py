"""Runs of equal values in series of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["ts", "arrival_ts", "log_offset", "pos"]
STRETCH_S = 3600


def equal_runs(readings: DataFrame, series: list[str], max_gap_s: int,
               stretch_s: int = STRETCH_S) -> DataFrame:
    """``first_ts``, ``last_ts``, ``value`` and ``n_readings`` of each maximal run of consecutive
    readings of a series with the same value, none over ``max_gap_s`` seconds after the one before.

    Runs are found within stretches of time first, so a busy series is shared among many tasks.
    Only the first and the last run of a stretch can go on in another, and just these are joined.
    """
    gap_us = 1_000_000 * max_gap_s
    at = F.unix_seconds("ts")
    rows = readings.withColumn("stretch", at - F.pmod(at, F.lit(stretch_s)))
    within = Window.partitionBy(*series, "stretch").orderBy(*ORDER)
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    same = ((F.lag("value").over(within) == F.col("value"))
            & (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(within)) <= gap_us))
    runs = (rows.withColumn("begins", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("begins").over(so_far))
            .groupBy(*series, "stretch", "run").agg(
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.first("value").alias("value"),
                F.count(F.lit(1)).alias("n_readings"))
            .withColumn("runs", F.max("run").over(Window.partitionBy(*series, "stretch"))))
    inner = (F.col("run") > 1) & (F.col("run") < F.col("runs"))

    in_order = Window.partitionBy(*series).orderBy("stretch", "run")
    goes_on = ((F.lag("stretch").over(in_order) < F.col("stretch"))
               & (F.lag("value").over(in_order) == F.col("value"))
               & (F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order)) <= gap_us))
    joined = (runs.where(~inner).withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("whole", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*series, "whole").agg(
                  F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                  F.first("value").alias("value"), F.sum("n_readings").alias("n_readings")).drop("whole"))
    return joined.unionByName(runs.where(inner).select(*joined.columns))
