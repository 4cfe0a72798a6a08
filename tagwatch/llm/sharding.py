"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014).

The shard follows from the key and the number of shards alone: no ring or
lookup table is kept. Going from n to n + 1 shards moves one row in n + 1, and
only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.common import pick, text_or_empty

# Slots are numbered in this many parts of each shard, side by side.
SLOT_BUCKETS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        # The next number of shards at which each key would move.
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard.astype(np.int32)


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard column for a key column of any type. Equal keys share a shard; null
    is a key like any other."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``size``, ``text_crc32``, ``shard``,
    ``grown_shard`` (with one more shard) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text has no bytes.
    ``slot`` numbers a shard's rows from 0 without gaps. Rows that repeat an id
    lie in one shard and get slots of their own. An empty table gives no rows.
    """
    rows = pick(docs, id=id_col, text=text_col)
    bucket = F.pmod(F.xxhash64("id", F.lit("slot")), F.lit(SLOT_BUCKETS))
    placed = rows.select("id", (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
                         F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
                         bucket.alias("bucket"), shard_of("id", shards).alias("shard"),
                         shard_of("id", shards + 1).alias("grown_shard"))
    # Rows before each bucket of a shard: shards x SLOT_BUCKETS rows at most.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.select(bucket.alias("bucket"), shard_of("id", shards).alias("shard"))
              .groupBy("shard", "bucket").count()
              .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "bucket").orderBy("id", "size", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "bucket"])
            .select("id", "size", "text_crc32", "shard", "grown_shard",
                    (F.col("start") + F.col("place")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id",
                 files_per_shard: int = 1) -> None:
    """Write ``docs`` as Parquet with a folder ``shard=N`` for each shard.

    ``files_per_shard`` spreads a shard over so many tasks and files. If ``docs`` has a
    column named ``shard``, it is kept and the folders are named ``shard_=N``.
    """
    folder = "shard"
    while folder in map(str.lower, docs.columns):
        folder += "_"
    part = F.pmod(F.xxhash64(id_col, F.lit("file")), F.lit(files_per_shard))
    (docs.withColumn(folder, shard_of(id_col, shards))
     .repartition(shards * files_per_shard, folder, part)
     .write.partitionBy(folder).parquet(path))
