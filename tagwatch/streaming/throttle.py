"""The alert throttle on a stream: quiet times kept from one micro-batch to the next.

A key's quiet time is freed once the log has passed it, so what is kept grows with the
keys that are quiet now, not with all keys ever seen. A candidate stamped earlier than
that may still turn up later. Its key's quiet time is then read back from the written
alerts, so it is judged as if nothing had been freed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.rules import period_ms
from tagwatch.operators.throttle import throttle_written
from tagwatch.streaming.batches import BatchState, earlier_batches, write_batch

GRACE_MS = 3_600_000  # how long a passed quiet time is still kept, to read back few
EARLIEST, LATEST = -(1 << 62), 1 << 62


# The row without a key holds how far the log has been read.
QUIET_DDL = "key string, quiet_until bigint"


def _quiet_until() -> Column:
    return F.least(F.coalesce(F.try_add("ts", "period_ms"), F.lit(LATEST)), F.lit(LATEST))


def _last_sent(alerts: DataFrame, order: list[str]) -> DataFrame:
    """Until when the last of each key's sent ``alerts`` keeps it quiet."""
    return alerts.groupBy("key").agg(F.max_by(_quiet_until(), F.struct(*order)).alias("quiet_until"))


def throttle_batch(candidates: DataFrame, batch_id: int, quiet: BatchState, sent_table: str,
                   sent_ddl: str, order: list[str], clock_ms: Column,
                   grace_ms: int = GRACE_MS) -> DataFrame:
    """Judge a micro-batch of ``candidates`` (``key``, ``ts``, ``period_ms`` and the columns of
    ``sent_ddl``), write those to send as a batch of ``sent_table`` and return them.

    A key's candidates are judged in the order of ``ts``, then ``order``, against those sent in
    earlier batches, whose quiet times ``quiet`` holds (``QUIET_DDL``). ``clock_ms`` is when a candidate reached the log. A batch that runs again
    after a stop writes the same alerts.
    """
    spark = candidates.sparkSession
    candidates, kept = candidates.persist(), quiet.before(spark, batch_id).persist()
    read_until = kept.where("key is null").agg(F.max("quiet_until")).first()[0]
    held = kept.where("key is not null")
    if read_until is not None:
        early = (candidates.where(F.col("ts") < F.lit(read_until - grace_ms)).select("key").distinct()
                 .join(held, "key", "left_anti"))
        if not early.isEmpty():
            written = earlier_batches(spark, sent_table, batch_id, sent_ddl).join(early, "key", "left_semi")
            held = held.unionByName(_last_sent(written.withColumn("period_ms", period_ms(F.col("send_period"))),
                                               ["batch_id", "ts", *order]))
    # A kept quiet time takes part as an alert sent before all candidates.
    before = held.select("key", F.lit(EARLIEST).alias("ts"),
                         (F.col("quiet_until") - F.lit(EARLIEST)).alias("period_ms"), F.lit(True).alias("kept"))
    judged = throttle_written(
        candidates.withColumn("kept", F.lit(False)).unionByName(before, allowMissingColumns=True),
        "key", "ts", "period_ms", order).where("sent").persist()
    columns = [c.split()[0] for c in sent_ddl.split(", ")]
    write_batch(judged.where("not kept").select(*columns), sent_table, batch_id)

    now = candidates.agg(F.max(clock_ms)).first()[0]
    now = max([t for t in (now, read_until) if t is not None], default=None)
    clock = spark.createDataFrame([(None, now)], QUIET_DDL)
    armed = _last_sent(judged, ["ts", *order])
    if now is not None:
        armed = armed.where(F.col("quiet_until") > F.lit(now - grace_ms))
    quiet.write(armed.unionByName(clock), batch_id)
    for df in (candidates, kept, judged):
        df.unpersist()
    return spark.read.schema(sent_ddl).parquet(f"{sent_table}/batch_id={int(batch_id)}")
