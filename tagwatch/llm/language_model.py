"""Score texts with a bigram model kept in a log-frequency Bloom filter (Talbot
and Osborne, 2007).

A count ``c`` is quantised to a level, ``1 + floor(log2 c)``, and an n-gram is
entered once for each level up to its own. Probing level after level until one
is absent gives the count back, never too low and seldom too high. The cluster
builds the filter in segments, as many as the n-grams need. They are broadcast in
groups of bounded size; each group finds the levels of its own n-grams in a pass
over the texts, and the last pass scores them.

The score is a true log-probability: what a word's followers weigh is divided by
the sum of those weights over the whole vocabulary. That sum, and the exact counts
for the unigram baseline, come from a table of all words. The most frequent words
are broadcast with their rows of it; what a text holds of other words is joined
with the full table. Each word of a text precedes one token, so one join gives both.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagwatch.llm.common import pick, slices, stored

# Weight, in words, of the unigram distribution behind each word's followers.
PRIOR = 2000.0
FREQUENT_WORDS = 1_000_000
SEGMENT_BITS = 1 << 20
PROBES = 5
# An absent n-gram is held by mistake with this chance at most, and so seldom that
# no word gets more than so many false followers, however large the vocabulary.
FALSE_RATE, FALSE_FOLLOWERS = 0.01, 2 * PRIOR
GROUP_SEGMENTS = 2048  # broadcast at once, 256 MB
TASK_SEGMENTS = 16  # filled by a task on average, at a byte a bit
# The count that stands for each level: the geometric middle, and 0 if not held.
COUNT_AT = np.array([0.0, *(np.sqrt(2.0 ** n * (2.0 ** (n + 1) - 1)) for n in range(64))])
END = b" "  # the token that ends each text; no word is equal to it
KNOWN_WORDS = 400_000
SLICE_BYTES = 2_000_000  # of text scored at once


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Tokens:
    """Numbers the words of texts. ``hashes`` has a 64-bit hash for each number, and
    ``facts`` what ``describe`` tells of those hashes."""

    def __init__(self, describe: Callable[[np.ndarray], np.ndarray] = lambda hashes: hashes):
        self.describe = describe
        self.numbers = _Numbers({END: 0})
        self.hashes = np.array([word_hash(END)], np.uint64)
        self.facts = describe(self.hashes)  # a column for each number

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all texts, end to end, and how many each text has."""
        if len(self.numbers) > KNOWN_WORDS:
            self.__init__(self.describe)
        found = [np.fromiter(map(self.numbers.__getitem__, [*(text or b"").lower().split(), END]),
                             np.int64) for text in texts]
        new = islice(self.numbers, len(self.hashes), None)
        if len(hashes := np.fromiter(map(word_hash, new), np.uint64)):
            self.hashes = np.append(self.hashes, hashes)
            self.facts = np.append(self.facts, self.describe(hashes), axis=-1)
        return np.concatenate(found), np.array([len(f) for f in found])


def places_before(lengths: np.ndarray) -> np.ndarray:
    """The place of the token before each one, for texts end to end. A text's first
    token follows an end, for which its own end stands."""
    places = np.arange(lengths.sum()) - 1
    ends = np.cumsum(lengths)
    places[ends - lengths] = ends - 1
    return places


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


# The lowest bit of a hash tells single words (0) from pairs (1). A pair is counted by
# its first word's hash, so marked, and half the bits of the second's; see ``hash_of``.
def word_hash(word: bytes) -> int:
    return xxh64_intdigest(word) & ~1


def half(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(1)).astype(np.uint32)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first | np.uint64(1)) ^ (half(second).astype(np.uint64) << np.uint64(32))


def hash_of(first: str, second: str) -> Column:
    """``pair_hash`` of counted n-grams; for single words, whose ``second`` is 0, their hash."""
    return F.col(first).bitwiseXOR(F.shiftleft(F.col(second).cast("long"), 32))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = Tokens()
    for batch in batches:
        if not len(batch):
            continue
        found, lengths = tokens(batch.column(0).cast(pa.binary()).to_pylist())
        words, counts = np.unique(found, return_counts=True)
        pairs, pair_counts = np.unique(found[places_before(lengths)] << 32 | found,
                                       return_counts=True)
        for first, second, n in (
                (tokens.hashes[words], np.zeros(len(words), np.uint32), counts),
                (tokens.hashes[pairs >> 32] | np.uint64(1), half(tokens.hashes[pairs & 0xFFFFFFFF]), pair_counts)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array(second.view(np.int32)), pa.array(n)],
                ["first", "second", "n"])


def ngram_counts(texts: DataFrame) -> DataFrame:
    """Count ``n`` of all words and word pairs in the only column of ``texts``, by the
    hashes ``first`` and ``second``."""
    return (texts.mapInArrow(_count_batches, "first long, second int, n long")
            .groupBy("first", "second").agg(F.sum("n").alias("n")))


def level_of(n: str) -> Column:
    """The level of a count: its number of binary digits."""
    return F.length(F.bin(n))


def count_at(level: Column) -> Column:
    """``COUNT_AT`` as an expression."""
    return F.sqrt(F.pow(F.lit(2.0), level - 1) * (F.pow(F.lit(2.0), level) - 1))


def word_table(counts: DataFrame) -> DataFrame:
    """``hash`` and count ``n`` of each word, and what its ``followers`` weigh: the sum
    of the counts that the filter gives back for the pairs it begins."""
    is_pair = F.col("first").bitwiseAND(F.lit(1)) == 1
    return counts.groupBy(F.col("first").bitwiseAND(F.lit(-2)).alias("hash")).agg(
        F.sum(F.when(~is_pair, F.col("n"))).alias("n"),
        F.sum(F.when(is_pair, count_at(level_of("n")))).alias("followers"))


def bits_per_entry(distinct: int) -> float:
    """Bits of the filter for each entry, for a vocabulary of ``distinct`` words."""
    rate = min(FALSE_RATE, FALSE_FOLLOWERS / max(1, distinct))
    return PROBES / -math.log(1 - rate ** (1 / PROBES))


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % segments


def first_probe(hashes: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bits of each n-gram at a level lie within its segment: at the first
    number, modulo ``SEGMENT_BITS``, and then at steps of the second."""
    place = mix(hashes + np.asarray(level, np.uint64))
    return place, (place >> np.uint64(32)) | np.uint64(1)


def filter_segments(counts: DataFrame, segments: int) -> DataFrame:
    """The filter as a table of ``segment`` and its ``bits``. N-grams are dealt to
    segments by hash, and each segment is filled in one place."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            top = np.frexp(n)[1].astype(np.int64)  # 1 + floor(log2 n)
            level = np.arange(1, top.sum() + 1) - np.repeat(np.cumsum(top) - top, top)
            hashes = np.repeat(hashes, top)
            segment = segment_of(hashes, segments)
            place, step = first_probe(hashes, level)
            for s in np.unique(segment).tolist():
                filled = bits.setdefault(s, np.zeros(SEGMENT_BITS, bool))
                at, by = place[segment == s], step[segment == s]
                for probe in range(PROBES):
                    filled[(at + np.uint64(probe) * by) & np.uint64(SEGMENT_BITS - 1)] = True
        for s, filled in bits.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([s]), pa.array([np.packbits(filled, bitorder="little").tobytes()])],
                ["segment", "bits"])

    return (counts.select(hash_of("first", "second").alias("hash"), "n")
            .repartition(1 + segments // TASK_SEGMENTS, F.shiftrightunsigned("hash", 32) % segments)
            .mapInArrow(fill, "segment long, bits binary"))


class Model(NamedTuple):
    """What scoring needs: a group of the filter's segments, and the frequent words by
    ascending hash."""

    bits: np.ndarray
    first: int     # segment of the group
    segments: int  # in all groups
    words: np.ndarray
    counts: np.ndarray
    followers: np.ndarray  # what those of each frequent word weigh
    tokens: int    # in training texts
    distinct: int
    weight: float  # of all words: their counts as scoring sees them, and one for each and for unknown ones
    unseen: float  # what a word's followers weigh besides those seen: the prior and expected false hits
    filled: DataFrame | None  # the whole filter as a table; stays on the driver

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each n-gram, found by probing; 0 if this group doesn't hold it."""
        found = np.zeros(len(hashes), np.uint8)
        segment = segment_of(hashes, self.segments) - self.first
        left, level = np.flatnonzero((segment >= 0) & (segment < len(self.bits))), 0
        while len(left):
            level += 1
            place, step = first_probe(hashes[left], level)
            for _ in range(PROBES):
                byte = self.bits[segment[left], (place >> np.uint64(3)) & np.uint64(SEGMENT_BITS // 8 - 1)]
                held = (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, place, step = left[held], place[held] + step[held], step[held]
            found[left] = level
        return found

    def word_facts(self, hashes: np.ndarray) -> np.ndarray:
        """Three rows: the exact counts of frequent words and what their followers weigh,
        0 for all others, and the levels of all."""
        facts = np.zeros((3, len(hashes)))
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            facts[:2] = np.where(self.words[place] == hashes, (self.counts[place], self.followers[place]), 0)
        facts[2] = self.level(hashes)
        return facts

    def follower_weight(self, exact: np.ndarray, level: np.ndarray, pair_level: np.ndarray) -> np.ndarray:
        """What words weigh as followers, by their exact counts or else their levels, and
        the levels of the pairs that they end."""
        count = np.where(exact > 0, exact, COUNT_AT[level])
        return COUNT_AT[pair_level] + PRIOR * (count + 1) / self.weight


def load_group(filled: DataFrame, first: int, size: int) -> np.ndarray:
    """``size`` segments of a filter from ``first`` on, as a row of bytes for each."""
    bits = np.zeros((size, SEGMENT_BITS // 8), np.uint8)
    # One partition at a time, so that the driver holds the bits once.
    for row in filled.where(F.col("segment").between(first, first + size - 1)).toLocalIterator():
        bits[row.segment - first] = np.frombuffer(row.bits, np.uint8)
    return bits


def train(texts: DataFrame, frequent_words: int = FREQUENT_WORDS,
          group_segments: int = GROUP_SEGMENTS) -> tuple[Model, DataFrame]:
    """The model of the texts in the only column of ``texts``, with the first group of
    its filter, and the table of all their words (see ``word_table``). Null texts are
    empty; each text also counts one end."""
    counts = stored(ngram_counts(texts), "ngrams")
    words = stored(word_table(counts), "words")
    tokens, distinct, by_level = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        F.coalesce(F.sum(count_at(level_of("n"))), F.lit(0.0))).first()
    entries = counts.agg(F.sum(level_of("n"))).first()[0] or 0
    segments = 1 + int(entries * bits_per_entry(distinct) / SEGMENT_BITS)
    filled = stored(filter_segments(counts, segments), "filter")
    top = words.orderBy(F.desc("n"), "hash").limit(frequent_words).toArrow()
    hashes, n = top["hash"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    weight = by_level + (n - COUNT_AT[np.frexp(n)[1]]).sum() + distinct + 1
    false_rate = (1 - math.exp(-PROBES * entries / (segments * SEGMENT_BITS))) ** PROBES
    return Model(load_group(filled, 0, min(group_segments, segments)), 0, segments, hashes[order],
                 n[order], top["followers"].to_numpy()[order], tokens, distinct, float(weight),
                 PRIOR + false_rate * distinct, filled), words


def _look_up(model: Model, tokens: Tokens, texts: list[bytes | None], earlier: list[bytes | None]):
    """Token numbers of all texts, how many each text has, and two columns of levels: of
    each token, and of the pair that it ends. To what this group holds, those found in
    ``earlier`` groups are added."""
    found, lengths = tokens(texts)
    levels = np.empty((len(found), 2), np.uint8)
    levels[:, 0] = tokens.facts[2][found]
    levels[:, 1] = model.level(pair_hash(tokens.hashes[found[places_before(lengths)]], tokens.hashes[found]))
    if model.first:
        levels += np.frombuffer(b"".join(earlier), np.uint8).reshape(-1, 2)
    return found, lengths, levels


def _levels(*args) -> pa.Array:
    _, lengths, levels = _look_up(*args)
    ends = np.cumsum(lengths)
    return pa.array([levels[end - n:end].tobytes() for end, n in zip(ends, lengths)], pa.binary())


def _score(model: Model, *args) -> pa.StructArray:
    everything = model.tokens + model.distinct + 1
    tokens = args[0]
    found, lengths, levels = _look_up(model, *args)
    exact, followers, _ = tokens.facts
    single = np.log10((exact + 1) / everything)[found]
    known = exact[found] > 0
    # Each token also precedes one: the last precedes the first. What followers of rare
    # words weigh is divided by later.
    both = (np.log10(model.follower_weight(exact[found], levels[:, 0], levels[:, 1]))
            - np.where(known, np.log10(followers + model.unseen)[found], 0.0))
    starts = np.cumsum(lengths) - lengths
    rare = np.add.reduceat(~known, starts, dtype=np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(lengths), pa.array(lengths - rare),
         pa.array(np.add.reduceat(np.where(known, single, 0.0), starts)),
         pa.array(np.add.reduceat(both, starts)),
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()),
                                  pa.array(tokens.hashes[found[~known]].view(np.int64)))],
        ["n_tokens", "n_known", "base", "score", "rare"])


def _by_slices(shared: Broadcast, work: Callable[..., pa.Array], returns: str):
    """A function of a text column and the levels found so far that does ``work``."""

    @F.arrow_udf(returns)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = Model(*shared.value, None)
        tokens = Tokens(model.word_facts)
        for texts, levels in batches:
            levels = iter(levels.to_pylist())
            parts = [work(model, tokens, part, [*islice(levels, len(part))])
                     for part in slices(texts.cast(pa.binary()).to_pylist(), SLICE_BYTES)]
            yield pa.concat_arrays(parts or [work(model, tokens, [None], [bytes(2)])[:0]])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent_words: int = FREQUENT_WORDS, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """Train on the rows of ``docs`` where ``held_out``, an expression over ``id``, is
    false, and score every row.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigrams, by exact counts) and ``score``, both the log10
    probability of the whole text. A null or empty text is its end alone. Rows that
    repeat an id are scored one by one. Without training texts both scores are 0.
    """
    rows = pick(docs, id=id_col, text=text_col).withColumn("held_out", held_out)
    model, words = train(rows.where(~F.col("held_out")).select("text"), frequent_words, group_segments)
    everything = model.tokens + model.distinct + 1
    context = docs.sparkSession.sparkContext
    rows = rows.withColumn("levels", F.lit(None).cast("binary"))
    while (following := model.first + len(model.bits)) < model.segments:
        shared = context.broadcast(tuple(model[:-1]))
        find = _by_slices(shared, _levels, "binary")
        rows = stored(rows.withColumn("levels", find("text", "levels")), "levels")
        shared.destroy()
        size = min(group_segments, model.segments - following)
        model = model._replace(first=following, bits=load_group(model.filled, following, size))
    score = _by_slices(context.broadcast(tuple(model[:-1])), _score,
                       "n_tokens long, n_known long, base double, score double, rare array<long>")
    scored = stored(rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out",
                                score("text", "levels").alias("found"))
                    .select("row", "id", "held_out", "found.*"), "scored")
    others = (scored.select("row", F.explode("rare").alias("hash")).join(words, "hash", "left")
              .groupBy("row").agg(
                  F.count("n").alias("more_known"),
                  F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / everything)).alias("more_base"),
                  F.sum(F.log10(F.coalesce("followers", F.lit(0.0)) + model.unseen)).alias("divisor")))
    return scored.join(others, "row", "left").select(
        "id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") - F.coalesce("divisor", F.lit(0.0))).alias("score"))
