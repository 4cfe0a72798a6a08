"""Toxicity by compression distance.

Two zstandard dictionaries hold words of ordinary texts; one of them holds words
that set toxic texts apart as well. Each word of a text, between fixed marks, is
a window that is compressed with both. A window that the toxic dictionary makes
clearly shorter counts as toxic, and the share of such windows is set against a
threshold calibrated on the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.common import labelled_sample, stored
from tagwatch.llm.decontaminate import words_of

# About so many labelled texts of each class are learned from.
TEXTS_PER_CLASS = 8000
# Words in the dictionaries, most frequent last, where they are cheapest to reach.
TOXIC_WORDS, ORDINARY_WORDS = 2000, 5000
# A toxic word is in this share of the toxic texts, in this many at least, and so many
# times as common there as in ordinary texts.
LEAST_SHARE, LEAST_TEXTS, LEAST_ODDS = 0.01, 3, 8
MARK = b" .,;:"  # distinct characters, so that a mark is not shortened by itself
LEAST_GAIN = 2  # bytes
TOXIC_SCORE = 0.7  # the score at the threshold
KNOWN_WORDS = 500_000


class Model(NamedTuple):
    toxic: list[bytes]
    ordinary: list[bytes]
    threshold: float


class Windows:
    """Compares the compressed lengths of word windows, each word once."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        self.plain = self._compressor(ordinary)
        self.toxic = self._compressor(toxic + ordinary)
        self.known: dict[bytes, bool] = {}

    @staticmethod
    def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
        content = MARK + MARK.join(words) + MARK
        settings = zstandard.ZstdCompressionParameters.from_level(
            12, source_size=64, dict_size=len(content), min_match=4, hash_log=17,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def _is_toxic(self, word: bytes) -> bool:
        window = MARK + word + MARK
        gain = len(self.plain.compress(window)) - len(self.toxic.compress(window))
        return gain >= LEAST_GAIN

    def share(self, text: bytes | None) -> float:
        """The share of toxic windows; 0 without words."""
        words = words_of(text)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self._is_toxic(word)
        return sum(map(self.known.__getitem__, words)) / max(1, len(words))


def toxic_share(text: Column, toxic: list[bytes], ordinary: list[bytes]) -> Column:
    @F.arrow_udf("double")
    def share(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = Windows(toxic, ordinary)
        for batch in batches:
            yield pa.array([*map(windows.share, batch.cast(pa.binary()).to_pylist())], pa.float64())

    return share(text)


def _word_texts(texts: DataFrame) -> DataFrame:
    """In how many toxic (``a``) and ordinary (``b``) texts each word occurs."""

    @F.arrow_udf("array<binary>")
    def distinct_words(batch: pa.Array) -> pa.Array:
        return pa.array([sorted(set(words_of(t))) for t in batch.cast(pa.binary()).to_pylist()],
                        pa.list_(pa.binary()))

    return (texts.select("label", F.explode(distinct_words("text")).alias("word"))
            .groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))


def best_threshold(share: np.ndarray, toxic: np.ndarray) -> float:
    """The least share to call toxic at which precision and recall balance best (F1)."""
    order = np.argsort(-share, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(share) + 1) + max(1, toxic.sum()))
    # Equal shares are called alike.
    last = np.append(share[order][:-1] != share[order][1:], True)
    usable = last & (share[order] > 0)
    return float(share[order][np.argmax(np.where(usable, f1, -1))]) if usable.any() else 1.0


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``label``: 1 for
    toxic, 0 for ordinary). About ``TEXTS_PER_CLASS`` texts of each class are read.
    Without toxic texts nothing scores."""
    chosen = labelled_sample(labels.where("label in (0, 1)"), TEXTS_PER_CLASS)
    texts = stored(docs.where("text is not null").join(F.broadcast(chosen), "id"), "labelled_texts")
    total = texts.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("a"), F.count("*").alias("n")).first()
    words = stored(_word_texts(texts), "word_texts")
    odds = (F.col("a") / max(1, total.a)) / ((F.col("b") + 0.5) / max(1, total.n - total.a))
    is_toxic = (F.col("a") >= max(LEAST_TEXTS, LEAST_SHARE * total.a)) & (odds > LEAST_ODDS)
    toxic, ordinary = ([bytes(row.word) for row in words.where(which).orderBy(F.desc(count), "word")
                        .limit(most).collect()][::-1]
                       for which, count, most in ((is_toxic, "a", TOXIC_WORDS),
                                                  (~is_toxic, "b", ORDINARY_WORDS)))
    known = texts.select("label", toxic_share(F.col("text"), toxic, ordinary).alias("share")).toArrow()
    return Model(toxic, ordinary, best_threshold(known["share"].to_numpy(), known["label"].to_numpy()))


def toxicity(text: Column, model: Model) -> Column:
    """A score from 0 to 1 that is ``TOXIC_SCORE`` at the model's threshold. Null and
    empty texts score 0."""
    share = toxic_share(text, model.toxic, model.ordinary)
    # A shade below the threshold, so that rounding cannot put it under TOXIC_SCORE.
    return share / (share + model.threshold * 0.999 * (1 / TOXIC_SCORE - 1))
