"""What a running job drops as late, worked out from landed readings.

The job's watermark follows the largest event time that has arrived, over all topics.
So one sensor whose clock runs ahead makes the readings of others late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.operators.presence import DEFAULT_WINDOW_SECONDS, window_col
from tagwatch.operators.sequences import running_least
from tagwatch.session import run_dir, write_table

DELAY_MS = 1000
STRETCH_US = 60_000_000  # a minute


def frames(valid: DataFrame) -> DataFrame:
    """Valid readings gathered by the frame that brought them, as ``readings``. They arrived together,
    so that later steps sort and send a row for each frame and not for each reading."""
    return (valid.groupBy("topic", "log_offset", "arrival_ts")
            .agg(F.collect_list(F.struct("ts", "name", "pos")).alias("readings")))


def arrivals(framed: DataFrame) -> DataFrame:
    """For each ``arrival_ts`` of ``frames``, the ``leading`` reading: that of the largest ``ts``
    (kept negated, in microseconds), then the first by topic, log_offset and pos. Written as a table."""
    first = F.array_min(F.transform("readings", lambda r: F.struct(
        (-F.unix_micros(r["ts"])).alias("minus_ts"), r["pos"].alias("pos"), r["name"].alias("name"))))
    leading = F.struct("first.minus_ts", "arrival_ts", "topic", "log_offset", "first.pos", "first.name")
    found = framed.withColumn("first", first).groupBy("arrival_ts").agg(F.min(leading).alias("leading"))
    return write_table(found, run_dir(framed.sparkSession, "arrivals"))


def mark_dropped(framed: DataFrame, arrived: DataFrame, delay_ms: int = DELAY_MS,
                 size_seconds: int = DEFAULT_WINDOW_SECONDS, fields: tuple[str, ...] = ("ts", "name")) -> DataFrame:
    """The readings of ``frames`` with their ``window``, the ``leader`` (the reading that first brought the
    largest event time before they arrived) and ``dropped``: the window had closed by then.
    Of their own fields only ``fields`` are sent along, which include ``ts``."""
    leaders = running_least(arrived.withColumn("at", F.unix_micros("arrival_ts")),
                            "at", "leading", "leader", STRETCH_US).select("arrival_ts", "leader")
    kept = F.arrays_zip(*[F.col(f"readings.{field}").alias(field) for field in fields])
    readings = (framed.select("topic", "arrival_ts", kept.alias("readings")).join(leaders, "arrival_ts")
                .select("topic", "arrival_ts", "leader", F.inline("readings")))
    closed = F.unix_micros("window.end") <= -F.col("leader.minus_ts") - 1000 * delay_ms
    return (readings.withColumn("window", window_col("ts", size_seconds))
            .withColumn("dropped", F.coalesce(closed, F.lit(False))))


def closing_times(ends: DataFrame, arrived: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """``window_end`` and ``closed_at``, the first arrival that moves the watermark to that end.
    Windows that nothing closes are left out."""
    def rows(end: Column, at: Column, arrival: Column) -> list[Column]:
        return [end.alias("window_end"), at.alias("at"), arrival.alias("arrival_ts")]

    nothing = F.lit(None).cast("timestamp")
    asked = ends.select("window_end").distinct().select(
        *rows(F.col("window_end"), -F.unix_micros("window_end") - 1000 * delay_ms, nothing))
    brought = arrived.select(*rows(nothing, F.col("leading.minus_ts"), F.col("arrival_ts")))
    return (running_least(brought.unionByName(asked), "at", "arrival_ts", "closed_at", STRETCH_US, inclusive=True)
            .where("window_end is not null and closed_at is not null").select("window_end", "closed_at"))
