"""Tag presence per topic and event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_SECONDS = 10


def window_col(ts: str = "ts", size_seconds: int = DEFAULT_WINDOW_SECONDS):
    """Tumbling, epoch-aligned, half-open event-time window."""
    return F.window(ts, f"{int(size_seconds)} seconds")


def presence(valid: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """One row per (topic, window) with a valid reading: the sorted set of
    names seen. A single exchange on (topic, window) after a map-side partial
    ``collect_set``; redelivered copies add nothing to a set. Keeps the
    ``window`` struct so later steps keyed by (topic, window) reuse this
    partitioning."""
    return (valid.groupBy("topic", window_col("ts", size_seconds).alias("window"))
            .agg(F.sort_array(F.collect_set("name")).alias("seen")))


def presence_counts(valid: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS,
                    tasks: int | None = None) -> DataFrame:
    """Presence rows plus ``n_readings``, the distinct readings per window.

    ``valid`` may hold redelivered copies, which share (topic, log_offset,
    pos) and hence a window. Rows are exchanged once, by (topic, window);
    the per-name distinct count and the per-window roll-up then both run on
    that partitioning without another shuffle, and the hot topic spreads over
    its many windows. ``tasks`` is how many tasks share the rows, as each holds its own
    in memory (the session's number of shuffle partitions by default).
    """
    w = valid.withColumn("window", window_col("ts", size_seconds))
    per_name = (w.repartition(*([tasks] if tasks else []), "topic", "window")
                .groupBy("topic", "window", "name")
                .agg(F.count_distinct("log_offset", "pos").alias("n")))
    return per_name.groupBy("topic", "window").agg(
        F.sort_array(F.collect_list("name")).alias("seen"),
        F.sum("n").alias("n_readings"))


def flatten_presence(p: DataFrame) -> DataFrame:
    return p.select(
        "topic", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "seen",
        F.size("seen").alias("n_seen"), "n_readings")
