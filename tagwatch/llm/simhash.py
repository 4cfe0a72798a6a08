"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has a bit for each majority among the hashes of its word
shingles, so texts that share most shingles differ in few bits. For each
distinct fingerprint a table holds its Hamming distances to fixed reference
fingerprints. By the triangle inequality two fingerprints within ``d`` bits have
distances that differ by at most ``d`` in every column, which discards pairs
before their own distance is taken.

Pairs come from groups of fingerprints that agree in some blocks of bits. With
``d + 4`` blocks, two fingerprints within ``d`` bits agree in at least four, so
no pair is lost, and groups stay small as their members agree in most bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagwatch.llm.common import pick, stored
from tagwatch.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16
CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; 0 without words. Only
    ASCII letters are lower-cased, and only ASCII white space parts words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(n))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, ones = len(words) - n + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), np.uint64, min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a bigint column of the same 64 bits."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _signed(bits: int) -> Column:
    return F.lit(bits - 2 ** 64 if bits >= 2 ** 63 else bits)


def with_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add the distances to ``PIVOTS`` reference fingerprints, eight to a bigint."""
    distances = [F.bit_count(F.col("fp").bitwiseXOR(_signed(xxh64_intdigest(str(i)))))
                 .cast("long") for i in range(PIVOTS)]
    return fingerprints.withColumns({
        f"pivots{k // 8}": reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in
                                                     enumerate(distances[k:k + 8])])
        for k in range(0, PIVOTS, 8)})


def near_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``a < b`` of the distinct bigint column ``fp`` that differ in 1 to
    ``max_bits`` bits. A pair may come several times."""
    edges = [round(i * 64 / (max_bits + 4)) for i in range(max_bits + 5)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(blocks, 4)]
    keys = F.array(*[F.col("fp").bitwiseAND(mask) for mask in masks])
    table = with_pivot_distances(fingerprints.select("fp")).select(
        "*", F.posexplode(keys).alias("mask", "key"))
    left, right = table.alias("l"), table.alias("r")

    def distance(side: str, pivot: int) -> Column:
        return F.shiftright(f"{side}.pivots{pivot // 8}", 8 * (pivot % 8)).bitwiseAND(F.lit(127))

    near = [F.abs(distance("l", i) - distance("r", i)) <= max_bits for i in range(PIVOTS)]
    verified = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits
    same_group = (F.col("l.mask") == F.col("r.mask")) & (F.col("l.key") == F.col("r.key"))
    return (left.join(right, reduce(Column.__and__, [
        same_group, F.col("l.fp") < F.col("r.fp"), *near, verified]))
        .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp`` and ``component_id``, the smallest
    id that chains of fingerprints within ``max_bits`` bits reach.

    Null, empty and blank texts have fingerprint 0 and so form one group. A text
    shorter than a shingle is one shingle. Null ids never name a group unless all
    its ids are null. An empty table gives no rows.
    """
    found = stored(pick(docs, id=id_col, text=text_col)
                   .select("id", fingerprint_of(F.col("text"), shingle_words).alias("fp")),
                   "fingerprints")
    distinct = stored(found.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    roots = connected_components(near_pairs(distinct, max_bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_each = linked.select("fp", "root").join(named, "root").select("fp", "component_id")
    return found.join(of_each, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs``, with all its columns, with one document of each group: that of the
    smallest id. Rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where("id <> component_id").select("id").distinct()
    names = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    return (rows.join(dropped, rows[names[docs.columns.index(id_col)]] == dropped["id"], "left_anti")
            .toDF(*docs.columns))
