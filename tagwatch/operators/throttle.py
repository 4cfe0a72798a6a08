"""The alert throttle: per key, send the first candidate, then stay quiet for
the sent candidate's period.

The decision is sequential within a key (each depends on the last *sent*
candidate), so no window function or bucketing expresses it. Candidates are
hash-partitioned by key and sorted within each partition; an Arrow-batched
fold on executors then streams through them keeping only the current key's
``quiet_until``. No key's candidates are gathered into one row or one list.

Size of a key: the key is ``<tag>-<yyyy-MM-dd>``, so it holds one day of
windows (8,640 at 10 s) for each topic that carries that tag name. Keys are
counted first; those above ``large_key_rows`` are split over many tasks and
decided by :mod:`tagwatch.operators.throttle_parallel` (next-send links and
pointer doubling), the rest by the fold. The fold's exchange is a
repartition by column, so adaptive execution may merge small partitions but
never splits a key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.session import run_dir, write_table


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = object()
    quiet_until = None
    for batch in batches:
        keys = batch.column("_tk").to_pylist()
        ts = batch.column("_tts").to_pylist()
        period = batch.column("_tp").to_pylist()
        sent = []
        for k, t, p in zip(keys, ts, period):
            if k != current:
                current = k
                quiet_until = None
            if quiet_until is None or t >= quiet_until:
                sent.append(True)
                quiet_until = t + p
            else:
                sent.append(False)
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in range(batch.num_columns)] + [pa.array(sent, pa.bool_())],
            names=batch.schema.names + ["sent"])


# Keys with more candidates than this go to the parallel path.
LARGE_KEY_ROWS = 5_000_000


def throttle(candidates: DataFrame, key: str, ts: str, period_ms: str,
             order: list[str], num_partitions: int | None = None,
             large_key_rows: int = LARGE_KEY_ROWS) -> DataFrame:
    """Flag each candidate with ``sent``.

    ``order`` names the two tie-breakers after ``ts``: a text column sorted
    nulls first, then a number. A candidate is sent when its ts is at or
    after the last sent ts of its key plus that sent candidate's period;
    suppressed candidates never extend the wait, and a period of zero or less
    suppresses nothing. Keys with more than ``large_key_rows`` candidates are
    decided by :mod:`tagwatch.operators.throttle_parallel` instead of one
    task's fold. The candidates are written first, so that counting keys does
    not compute them twice.
    """
    written = write_table(candidates, run_dir(candidates.sparkSession, "throttle_candidates"))
    return throttle_written(written, key, ts, period_ms, order, num_partitions, large_key_rows)


def throttle_written(candidates: DataFrame, key: str, ts: str, period_ms: str,
                     order: list[str], num_partitions: int | None = None,
                     large_key_rows: int = LARGE_KEY_ROWS) -> DataFrame:
    """``throttle`` for candidates that are cheap to read twice: written or cached ones."""
    df = candidates.withColumn("_tk", F.col(key)).withColumn("_tts", F.col(ts)) \
        .withColumn("_tp", F.col(period_ms))
    large = df.groupBy("_tk").count().filter(F.col("count") > F.lit(int(large_key_rows))) \
        .select("_tk")
    if large.limit(1).count() == 0:
        return _fold_keys(df, order, num_partitions)
    from tagwatch.operators.joins import broadcast_if_small
    from tagwatch.operators.throttle_parallel import throttle_large_keys
    large = broadcast_if_small(large)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_part = _fold_keys(df.join(large, "_tk", "left_anti"), order, num_partitions)
    large_part = throttle_large_keys(df.join(large, "_tk", "left_semi"), order, parts) \
        .drop("_tk", "_tts", "_tp")
    return small_part.unionByName(large_part)


def _fold_keys(df: DataFrame, order: list[str], num_partitions: int | None) -> DataFrame:
    df = (df.repartition(num_partitions, "_tk") if num_partitions else df.repartition("_tk")) \
        .sortWithinPartitions("_tk", "_tts", *order)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(_fold, f"{fields}, sent boolean").drop("_tk", "_tts", "_tp")
