"""The throttle for keys too large for one task.

The throttle sends a key's first candidate and then, from each sent one, the
first candidate at or after its ts plus its period. So every candidate has
one "next" candidate that would be sent after it, and the sent ones are the
chain of next links from the key's first candidate. This module finds that
chain without placing a key in one task:

1. Candidates are range-partitioned by (key, ts, ties), which splits a large
   key over many tasks, and numbered in that order.
2. Each candidate's next link is an as-of lookup: probes and candidates are
   sorted together and each probe takes the following candidate of its key,
   within its partition or, past its end, from a one-row-per-partition
   summary.
3. The chain is marked by pointer doubling: with links of length 2^k, the
   marked set doubles each round, so a chain of n links takes log2(n) rounds
   of joins on unique ids. Each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _ordinals(df: DataFrame, sort_cols: list[str], parts: int) -> DataFrame:
    """Add ``_g``, increasing with (sort_cols) order across all partitions.
    Checkpointed, since range boundaries come from a sample."""
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    return ranged.withColumn("_g", F.monotonically_increasing_id()).checkpoint()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one partition arrive in descending order, so each probe's
    following candidate of the same key is the last candidate seen. Ends
    with a summary row: the partition's smallest key and its first
    candidate. Constant state; the partition is streamed, not held."""
    cur_key, last_data, pid = object(), None, None
    for batch in batches:
        pids = batch.column("pid").to_pylist()
        keys = batch.column("k").to_pylist()
        kinds = batch.column("kind").to_pylist()
        dgs = batch.column("dg").to_pylist()
        pgs = batch.column("pg").to_pylist()
        out_pg, out_next, out_key = [], [], []
        for p, k, kind, dg, pg in zip(pids, keys, kinds, dgs, pgs):
            pid = p
            if k != cur_key:
                cur_key, last_data = k, None
            if kind == 1:
                last_data = dg
            else:
                out_pg.append(pg)
                out_next.append(last_data)
                out_key.append(k)
        if out_pg:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_pg, pa.int64()), pa.array(out_next, pa.int64()),
                 pa.array(out_key, pa.string()), pa.array([pid] * len(out_pg), pa.int32())],
                names=["pg", "next", "k", "pid"])
    if pid is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([last_data], pa.int64()),
             pa.array([cur_key], pa.string()), pa.array([pid], pa.int32())],
            names=["pg", "next", "k", "pid"])


def _next_links(cands: DataFrame, tie_cols: list[str], parts: int) -> DataFrame:
    """(src, dst): for each candidate, the candidate sent next if it is sent."""
    t1, t2 = tie_cols
    positive = F.col("_tp") > 0
    data = cands.select(F.col("_tk").alias("k"), F.col("_tts").alias("t"),
                        F.col(t1).cast("string").alias("c1"), F.col(t2).cast("long").alias("c2"),
                        F.lit(1).alias("kind"), F.col("_g").alias("dg"),
                        F.lit(None).cast("long").alias("pg"))
    probes = cands.select(
        F.col("_tk").alias("k"),
        F.when(positive, F.coalesce(F.try_add("_tts", "_tp"), F.lit(HIGHEST))).otherwise(F.col("_tts")).alias("t"),
        F.when(positive, F.lit(None)).otherwise(F.col(t1)).cast("string").alias("c1"),
        F.when(positive, F.lit(LOWEST)).otherwise(F.col(t2)).cast("long").alias("c2"),
        F.when(positive, F.lit(0)).otherwise(F.lit(2)).alias("kind"),
        F.lit(None).cast("long").alias("dg"), F.col("_g").alias("pg"))
    order = ["k", "t", "c1", "c2", "kind"]
    both = data.unionByName(probes).repartitionByRange(parts, *order) \
        .sortWithinPartitions(*[F.col(c).desc_nulls_last() for c in order]) \
        .withColumn("pid", F.spark_partition_id())
    scanned = both.select("pid", "k", "kind", "dg", "pg") \
        .mapInArrow(_scan, "pg long, next long, k string, pid int").checkpoint()
    summary = scanned.filter(F.col("pg").isNull() & F.col("next").isNotNull()) \
        .select(F.col("pid").alias("q"), F.col("k").alias("qk"), F.col("next").alias("qn"))
    links = scanned.filter(F.col("pg").isNotNull())
    open_ends = links.filter(F.col("next").isNull())
    later = open_ends.join(F.broadcast(summary), (open_ends.k == summary.qk) & (summary.q > open_ends.pid)) \
        .groupBy("pg").agg(F.min("qn").alias("later"))
    return links.join(later, "pg", "left").select(
        F.col("pg").alias("src"), F.coalesce("next", "later").alias("dst"))


def _mark_chains(cands: DataFrame, links: DataFrame) -> DataFrame:
    """Ids on the chain from each key's first candidate, by pointer doubling."""
    reached = cands.groupBy("_tk").agg(F.min("_g").alias("id")).select("id").checkpoint()
    jump = links.checkpoint()
    size = reached.count()
    while True:
        step = reached.join(jump, reached.id == jump.src).select(F.col("dst").alias("id")) \
            .filter(F.col("id").isNotNull())
        grown = reached.unionByName(step).distinct().checkpoint()
        new_size = grown.count()
        if new_size == size:
            return grown
        reached, size = grown, new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, F.col("a.dst") == F.col("b.src"), "left") \
            .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst")).checkpoint()


def throttle_large_keys(cands: DataFrame, tie_cols: list[str], parts: int) -> DataFrame:
    """Flag ``sent`` on candidates with ``_tk``, ``_tts``, ``_tp`` and two tie
    columns (a nullable text sorted nulls first, then a non-null number)."""
    numbered = _ordinals(cands, ["_tk", "_tts", *tie_cols], parts)
    links = _next_links(numbered, tie_cols, parts)
    sent = _mark_chains(numbered, links).select(F.col("id").alias("_g"), F.lit(True).alias("_sent"))
    return numbered.join(sent, "_g", "left") \
        .withColumn("sent", F.coalesce("_sent", F.lit(False))).drop("_g", "_sent")
