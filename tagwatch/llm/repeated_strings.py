"""Removal of long strings that an earlier text already has, byte for byte.

This is prefix doubling, as in building a suffix array, with Spark's sort ranking the
positions of all texts: strings of half the length first, then pairs of halves. A position
whose string is found nowhere else drops out before the next, longer round.

Two things keep the rounds small. The first ranks only anchors: of each string of full
length, the half with the smallest hash, so that equal strings have equal anchors. And
neighbouring strings with the same anchor are compared as one stretch of text. Only where a
stretch is new but its anchor isn't does the second round rank each position.

What repeats within a slice of texts is settled there, so that however many texts share a line,
each slice sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.common import pick, stored, text_or_empty

LENGTH = 50  # bytes
SLICE_BYTES = 1 << 22  # text whose positions are worked on at once
BROADCAST_BYTES = 1 << 26  # spans of more than this meet their texts in a shuffle


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = left * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(32)
    found += right
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(29)
    return found


def half_names(text: bytes, half: int) -> np.ndarray:
    """A 64-bit name for the ``half`` bytes from each position on, made by doubling."""
    names, span = np.ndarray(max(0, len(text) - 7), "<u8", text, strides=(1,)), 8
    while span < half:
        step = min(span, half - span)
        names, span = _mixed(names[:-step], names[step:]) if len(names) > step else names[:0], span + step
    return names


def anchors(names: np.ndarray, window: int) -> np.ndarray:
    """For each position, where the smallest of the next ``window`` names is, the first of equals."""
    at, span = np.arange(len(names), dtype=np.int32), 1
    while span < window:
        step = min(span, window - span)
        if len(names) <= step:
            return at[:0]
        later = names[step:] < names[:-step]
        at = np.where(later, at[step:], at[:-step])
        names, span = np.where(later, names[step:], names[:-step]), span + step
    return at


class _Slice:
    """Some texts in one buffer, with the places where a string of full length starts."""

    def __init__(self, texts: list[bytes], length: int) -> None:
        self.half = length - length // 2
        sizes = np.array([len(text) for text in texts])
        self.begins = np.cumsum(sizes) - sizes
        self.names = half_names(b"".join(texts), self.half)
        starts = np.maximum(0, sizes - length + 1)
        self.owner = np.repeat(np.arange(len(texts)), starts)
        self.places = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        self.places += self.begins[self.owner]
        self.length = length

    def pairs(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of both halves of the strings at ``places``."""
        return self.names[places], self.names[places + self.length - self.half]

    def stretches(self) -> list[np.ndarray]:
        """The anchor's name and the whole stretch's, the text and the first and last place
        of the strings that share an anchor."""
        at = anchors(self.names, self.length - self.half + 1)[self.places]
        first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(self.owner, prepend=-1))
        last = np.append(first[1:], len(at))[:len(first)] - 1
        begin, end, at = self.places[first], self.places[last], at[first]
        whole = _mixed(_mixed(*self.pairs(begin)), _mixed(*self.pairs(end)))
        shape = ((end - begin) * self.length + at - begin).astype(np.uint64)
        owner = self.owner[first]
        return [self.names[at], _mixed(whole, shape), owner, begin - self.begins[owner], end - self.begins[owner]]


def _sliced(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, _Slice]]:
    """Batches cut into slices of bounded size; a longer text is one of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column("text")).to_numpy()
        groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        cuts = [0, *np.flatnonzero(np.diff(groups)) + 1, batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            yield rows, _Slice(rows.column("text").to_pylist(), length)


def _settled(first: np.ndarray, second: np.ndarray, ids: pa.Array, owner: np.ndarray) -> np.ndarray:
    """Which of the strings that two names stand for also occur in a text of the same slice with
    a smaller id. They need no ranking: their first name becomes a number that spreads them, and
    their second 0."""
    number = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1][owner]
    order = np.lexsort((number, second, first))
    begins = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))[:len(order)]
    least = number[order][np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    settled = np.zeros(len(order), bool)
    settled[order] = least < number[order]
    first[settled] = _mixed(first[settled], np.flatnonzero(settled).astype(np.uint64))
    second[settled] = 0
    return settled


def _signed(names: np.ndarray) -> np.ndarray:
    return names.view(np.int64)


def _stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _sliced(batches, length):
            anchor, whole, owner, begin, end = found.stretches()
            settled = _settled(anchor, whole, rows.column("id"), owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(anchor)), pa.array(_signed(whole)), rows.column("id").take(pa.array(owner)),
                 pa.array(begin << 17 | end - begin << 1 | settled)], names=["anchor", "whole", "id", "place"])
    return find


def _positions(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _sliced(batches, length):
            open_ = rows.column("open")
            lists = np.repeat(np.arange(rows.num_rows), np.diff(open_.offsets.to_numpy()))
            begin, end = (open_.flatten().field(i).to_numpy() for i in range(2))
            counts = end - begin + 1
            owner = np.repeat(lists, counts)
            place = np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)
            left, right = found.pairs(place + found.begins[owner])
            settled = _settled(left, right, rows.column("id"), owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(left)), pa.array(_signed(right)), rows.column("id").take(pa.array(owner)),
                 pa.array(place << 1 | settled)], names=["left", "right", "id", "place"])
    return find


def _merged(length: int):
    @F.arrow_udf("array<struct<begin:int,end:int>>")
    def merge(lists: pa.Array) -> pa.Array:
        offsets, found = [0], []
        for stretches in lists:
            values = stretches.values
            begin, end = (values.field(i).to_numpy() for i in range(2))
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate(end[order]) + length
            first = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
            found.append((begin[first], np.append(end[first[1:] - 1], end[-1])))
            offsets.append(offsets[-1] + len(first))
        spans = [np.concatenate([pair[i] for pair in found] or [np.zeros(0)]).astype(np.int32) for i in range(2)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(spans, names=["begin", "end"]))
    return merge


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id`` and ``spans``, the ranges of bytes (``begin`` up to ``end``) that are covered by strings
    of ``length`` bytes (16 to 65,000) which a text with a smaller id has too.

    Spans are in order and neither overlap nor touch. Texts without any have no row; nor have
    those without an id, which aren't compared. Rows that repeat an id must repeat its text.
    """
    texts = (pick(docs, id=id_col, text=text_col).where("id is not null")
             .select("id", text_or_empty("text").cast("binary").alias("text")))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(_stretches(length), f"anchor long, whole long, id {id_type}, place long")
    same_anchor, same_stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    settled = F.col("place").bitwiseAND(F.lit(1)) == 1
    known = settled | (F.col("first_id") < F.col("id"))
    ranked = stored(
        rows.withColumn("first_id", F.min("id").over(same_stretch))
        .withColumns({"least": F.min("id").over(same_anchor), "most": F.max("id").over(same_anchor),
                      "several": F.min("whole").over(same_anchor) < F.max("whole").over(same_anchor)})
        .where(known | ((F.col("least") < F.col("most")) & F.col("several")))
        .select("id", F.shiftright("place", 17).cast("int").alias("begin"),
                F.shiftright("place", 1).bitwiseAND(F.lit(0xFFFF)).cast("int").alias("width"), known.alias("known")),
        "stretches").select("id", "known", "begin", (F.col("begin") + F.col("width")).alias("end"))

    stretch = F.struct("begin", "end")
    unsettled = (ranked.where("not known").groupBy("id").agg(F.collect_list(stretch).alias("open")))
    positions = (texts.join(unsettled, "id")
                 .mapInArrow(_positions(length), f"left long, right long, id {id_type}, place long"))
    earlier = F.min("id").over(Window.partitionBy("left", "right"))
    begin = F.shiftright("place", 1).cast("int")
    single = (positions.withColumn("first_id", earlier).where(known)
              .select("id", begin.alias("begin"), begin.alias("end")))
    return (ranked.where("known").select("id", "begin", "end").unionByName(single)
            .groupBy("id").agg(F.collect_list(stretch).alias("found"))
            .select("id", _merged(length)("found").alias("spans")))


def _kept(text: Column, spans: Column) -> Column:
    @F.arrow_udf("binary")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        found = []
        for text, spans in zip(texts.to_pylist(), lists.to_pylist()):
            edges = [0, *[edge for span in spans or [] for edge in span.values()], len(text)]
            found.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.array(found, pa.binary())
    return cut(text, spans)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per text: ``id``, ``n_bytes``, the removed ``spans`` (see ``repeated_spans``) and ``kept``,
    the other bytes. A cut may part a character, so ``kept`` is binary. A null text is empty."""
    spans = stored(repeated_spans(docs, length, id_col, text_col), "spans")
    size = spans.agg(F.sum(40 + 32 * F.size("spans"))).first()[0] or 0  # in memory
    texts = pick(docs, id=id_col, text=text_col).select(
        "id", text_or_empty("text").cast("binary").alias("text"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (texts.join(F.broadcast(spans) if size < BROADCAST_BYTES else spans, "id", "left")
            .select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                    F.coalesce("spans", none).alias("spans"),
                    F.when(F.col("spans").isNull(), F.col("text")).otherwise(
                        _kept(F.col("text"), F.col("spans"))).alias("kept")))
