"""Hard negatives for training embeddings: rows of another label that score almost
as high for an anchor as its own positives do.

Scores are exact inner products of integer vectors. Rows are searched in blocks
stored by dimension. A block is read one slice of dimensions at a time, those in
which the anchor is largest first. The smallest and largest values of a dimension
in the block bound what it can still add to a score, so rows that cannot be among
the best leave the candidates long before their score is complete.

Neither side is ever broadcast or gathered: each block of rows meets each part of
the anchors in a task of its own, and only the best few of each block go on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.common import pick, stored

BLOCK_ROWS = 8192   # rows, and
PART_ANCHORS = 8192  # anchors, that meet in one task
SLICE = 16          # dimensions read between two cuts of the candidates
# Components are held within this, so that sums over 8192 dimensions are exact in a double.
LARGEST = 1 << 20

PAIRS = "anchor_id long, id long, score long"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"

Cut = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """Integer vectors from real ones: each component times ``scale``, rounded down.
    A vector with a null, NaN or infinite component becomes null."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(
        values, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")))


def _columns(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as an array of dimensions by rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((max([width, *sizes]), len(lists)))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    found[np.arange(sizes.sum()) - starts, np.repeat(np.arange(len(lists)), sizes)] = \
        lists.flatten().to_numpy()
    return found


def scan(columns: np.ndarray, lowest: np.ndarray, highest: np.ndarray, anchor: np.ndarray,
         rows: np.ndarray, keep: Cut) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that ``keep`` holds to the end, and their scores.

    ``keep`` gets the bounds of the scores of all remaining rows and tells which may
    stay; with the last slice both bounds are the score itself."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * lowest, anchor * highest], axis=0)[:, order]
    rest = np.zeros((2, len(order) + 1))
    rest[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    scores = np.zeros(len(rows))
    for start in range(0, len(order), SLICE):
        read = order[start:start + SLICE]
        scores += anchor[read] @ columns[read[:, None], rows]
        low, high = rest[:, start + len(read)]
        held = keep(scores + low, scores + high)
        rows, scores = rows[held], scores[held]
    return rows, scores


def best(count: int) -> Cut:
    """Holds rows that may be among the ``count`` highest scores, ties included."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(low) <= count:
            return np.ones(len(low), bool)
        return high >= np.partition(low, -count)[-count]

    return keep


def best_within(windows: np.ndarray, count: int) -> Cut:
    """Holds rows that may be among the ``count`` highest scores within one of the
    ``windows``, pairs of a least and a greatest score."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        held = np.zeros(len(low), bool)
        for least, greatest in windows:
            below = low <= greatest
            certain = low[below & (low >= least) & (high <= greatest)]
            if len(certain) > count:
                least = np.partition(certain, -count)[-count]
            held |= below & (high >= least)
        return held

    return keep


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _blocks(rows: pa.Table, anchors: pa.Table):
    """For each anchor: its place, its vector, and a scan of the block's rows."""
    queries = _columns(anchors["vector"])
    columns = _columns(rows["vector"], len(queries))
    queries = np.pad(queries, ((0, len(columns) - len(queries)), (0, 0)))
    lowest, highest = columns.min(axis=1), columns.max(axis=1)
    for i in range(anchors.num_rows):
        yield i, lambda chosen, keep, i=i: scan(columns, lowest, highest, queries[:, i], chosen, keep)


def _positives(count: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for i, search in _blocks(rows, anchors):
                chosen = same.get(anchor_labels[i], np.zeros(0, np.int64))
                at, scores = search(chosen[ids[chosen] != anchor_ids[i]], best(count))
                top = _first(ids[at], scores, count)
                found.append(np.array([np.full(len(top), anchor_ids[i]), ids[at][top],
                                       scores[top].astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "id", "score"])

    return find


def _negatives(count: int, least: int, greatest: int):
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            other = {label: np.flatnonzero(labels != label)
                     for label in np.unique(anchors["label"].to_numpy())}
            anchor_ids, positives = anchors["id"].to_numpy(), anchors["positives"].to_pylist()
            anchor_labels = anchors["label"].to_numpy()
            for i, search in _blocks(rows, anchors):
                windows = [(-(-p["score"] * least // 100), p["score"] * greatest // 100)
                           for p in positives[i]]
                at, scores = search(other[anchor_labels[i]], best_within(np.unique(windows, axis=0), count))
                for positive, (low, high) in zip(positives[i], windows):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    top = inside[_first(ids[at[inside]], scores[inside], count)]
                    found.append(np.array([
                        np.full(len(top), anchor_ids[i]), np.full(len(top), positive["id"]),
                        np.full(len(top), positive["score"]), ids[at[top]], scores[top].astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), names=names)

    return find


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, find, schema: str) -> DataFrame:
    """Apply ``find`` to each pair of a block of rows and a part of the anchors."""

    def grouped(df: DataFrame, own: str, count: int, other: str, others: int):
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .groupBy("block", "part"))

    blocks, parts = 1 + n_rows // BLOCK_ROWS, 1 + n_anchors // PART_ANCHORS
    return (grouped(rows, "block", blocks, "part", parts)
            .cogroup(grouped(anchors, "part", parts, "block", blocks)).applyInArrow(find, schema))


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, greatest: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score between ``least`` and
    ``greatest`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` holds bigint ids and integer vectors (see ``quantised``), and
    ``is_anchor`` is a condition on the column ``id``. The smaller id comes first among
    equal scores. Rows with a null id, label, vector or component take no part. Rows that
    repeat an id count once, as the one with the largest label, then vector. A vector
    shorter than others ends in zeros. Anchors without positives, and positives
    without negatives, give no rows, like an empty table.
    """
    usable = (pick(vectors, id=id_col, label=label_col, vector=vector_col)
              .select("id", F.struct(F.col("label").cast("long").alias("label"),
                                     F.col("vector").cast("array<int>").alias("vector")).alias("row"))
              .where("id is not null and row.label is not null and row.vector is not null "
                     "and forall(row.vector, x -> x is not null)"))
    rows = stored(usable.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()

    near = _meet(rows, anchors, n_rows, n_anchors, _positives(positives), PAIRS)
    lists = (_ranked(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id"))
             .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    armed = stored(anchors.join(lists, "id"), "anchors")

    found = _meet(rows, armed, n_rows, n_anchors, _negatives(negatives, least, greatest), FOUND)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
