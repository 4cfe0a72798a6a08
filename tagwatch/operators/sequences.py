"""Consecutive pairs in ordered sequences, without a window over a whole group.

A group (a topic, a series, a log partition) may hold a large share of all
rows. Rows are split into buckets of the ordering value; pairs inside a
bucket come from a window over that bucket alone, and the pair that crosses
each bucket boundary from a window over one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, group: list[str], value: str, bucket: Column,
                      tasks: int | None = None) -> DataFrame:
    """``group`` columns plus ``prev`` and ``next``: each pair of consecutive
    distinct values of ``value`` within a group. ``bucket`` must be a
    non-decreasing function of ``value``. With ``tasks``, so many share the buckets."""
    rows = df.select(*group, value).withColumn("_b", bucket)
    rows = (rows.repartition(tasks, *group, "_b") if tasks else rows).distinct()
    inner = rows.withColumn("prev", F.lag(value).over(
        Window.partitionBy(*group, "_b").orderBy(value))) \
        .filter(F.col("prev").isNotNull()) \
        .select(*group, "prev", F.col(value).alias("next"))
    ends = rows.groupBy(*group, "_b").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    across = ends.withColumn("prev", F.lag("hi").over(Window.partitionBy(*group).orderBy("_b"))) \
        .filter(F.col("prev").isNotNull()) \
        .select(*group, "prev", F.col("lo").alias("next"))
    return inner.unionByName(across)


def running_least(df: DataFrame, at: str, value: str, name: str, width: int,
                  inclusive: bool = False) -> DataFrame:
    """Add ``name``: the least ``value`` of all rows whose bigint ``at`` is smaller than the
    row's own (or equal, if ``inclusive``); null where there is none.

    A prefix scan in two levels: within stretches of ``width`` in parallel, and over one row for
    each stretch. ``value`` may be a struct, which settles ties by its later fields.
    """
    rows = df.withColumn("_b", F.col(at) - F.pmod(F.col(at), F.lit(width)))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("_b").agg(F.min(value).alias("_low"))
               .select("_b", F.min("_low").over(earlier).alias("_carried")))
    within = Window.partitionBy("_b").orderBy(at).rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    return (rows.join(carried, "_b")
            .withColumn(name, F.least(F.min(value).over(within), F.col("_carried")))
            .drop("_b", "_carried"))
