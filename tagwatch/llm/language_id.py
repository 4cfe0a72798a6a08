"""Language identification with hyperdimensional profiles (Joshi, Halseth and
Kanerva, 2016).

Every letter has a random vector of +1 and -1. An n-gram's vector binds those of
its letters by multiplication, each permuted by its place. A text's profile is
the sum of its n-gram vectors, a language's prototype the sum of the profiles of
known texts, and a text belongs to the prototype of the highest cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.common import keep_rows, labelled_sample, pick

DIMENSIONS = 1024
GRAM = 3
# About so many known texts make up a prototype.
TEXTS_PER_LANGUAGE = 1000
UNKNOWN = "und"
CODES = 1024  # letters are told apart by code point modulo CODES - 1
CHARACTERS = 1_000_000  # profiled at once, in
BLOCK_TEXTS = 2048      # texts at most, with counts for
CHUNK_GRAMS = 4096      # n-grams at a time: these three bound the memory


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point, the code of its letter in lower case, or 0 for others."""
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    codes = np.zeros(0x110000, np.int32)
    codes[[*map(ord, letters)]] = [1 + ord(c.lower()[0]) % (CODES - 1) for c in letters]
    return codes


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CODES, DIMENSIONS))


def grams_of(text: str | None) -> np.ndarray:
    """Codes of a text's letter n-grams; all between two words counts as one blank.
    Empty without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([[0], letter_codes()[points], [0]])
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    if len(codes) < GRAM:
        return np.empty(0, np.int64)
    grams = np.zeros(len(codes) - GRAM + 1, np.int64)
    for place in range(GRAM):
        grams = grams * CODES + codes[place:place + len(grams)]
    return grams


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(GRAM):
        letters = grams // CODES ** (GRAM - 1 - place) % CODES
        bound *= np.roll(letter_vectors(), GRAM - 1 - place, axis=1)[letters]
    return bound


def profiles(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The profile of each text at unit length, a block of texts at a time. Those
    without letters are all zero."""
    block, held = [], 0
    for text in texts:
        block.append(grams_of(text))
        held += len(block[-1])
        if held >= CHARACTERS or len(block) == BLOCK_TEXTS:
            yield _profile(block)
            block, held = [], 0
    if block:
        yield _profile(block)


def _profile(block: list[np.ndarray]) -> np.ndarray:
    grams, place = np.unique(np.concatenate(block), return_inverse=True)
    owner = np.repeat(np.arange(len(block)), [*map(len, block)])
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    summed = np.zeros((len(block), DIMENSIONS), np.float32)
    for start in range(0, len(grams), CHUNK_GRAMS):
        chunk = grams[start:start + CHUNK_GRAMS]
        begin, end = np.searchsorted(place, [start, start + len(chunk)])
        counts = np.bincount(owner[begin:end] * len(chunk) + place[begin:end] - start,
                             minlength=len(block) * len(chunk)).reshape(len(block), len(chunk))
        summed += counts.astype(np.float32) @ gram_vectors(chunk).astype(np.float32)
    return summed / np.maximum(np.linalg.norm(summed, axis=1, keepdims=True), 1e-9)


def train_prototypes(texts: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each ``label`` of a table of ``label`` and ``text``. Tasks send
    one sum for each language and batch to the driver."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch["label"].to_pylist(), object)
            found = np.concatenate([np.empty((0, DIMENSIONS)), *profiles(batch["text"].to_pylist())])
            names = sorted(set(labels))
            yield pa.RecordBatch.from_pydict(
                {"label": names, "bundle": [found[labels == name].sum(axis=0) for name in names]})

    summed: dict[str, np.ndarray] = {}
    for row in texts.select("label", "text").mapInArrow(bundle, "label string, bundle array<double>").collect():
        summed[row.label] = summed.get(row.label, 0) + np.array(row.bundle)
    return {name: summed[name] for name in sorted(summed) if summed[name].any()}


def identifier(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``lang`` and ``score``.

    What all prototypes share is taken off first, as it tells nothing apart.
    ``score`` maps the best cosine from [-1, 1] to [0, 1]. A text that is null or
    has no letter is ``und`` with score 0, and so is any without prototypes.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.array([v / max(np.linalg.norm(v), 1e-9) for v in prototypes.values()]).reshape(-1, DIMENSIONS)
    if len(matrix) > 1:
        matrix = matrix - matrix.mean(axis=0)
    matrix = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best, score = [], []
            for found in profiles(batch.to_pylist()):
                cosines = np.column_stack([found @ matrix.T, np.full(len(found), -1.0)])
                cosines[~found.any(axis=1), :-1] = -2
                best.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1))
            best = np.concatenate([np.empty(0, int), *best])
            score = np.clip((np.concatenate([np.empty(0), *score]) + 1) / 2, 0, 1)
            yield pa.StructArray.from_arrays(
                [pa.array([names[i] for i in best], pa.string()), pa.array(score, pa.float64())],
                ["lang", "score"])

    return identify


def learn_languages(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", unlabelled: str | None = None) -> Callable[[Column], Column]:
    """An identifier trained on about ``TEXTS_PER_LANGUAGE`` rows of each language, out
    of the rows of ``docs`` where ``usable``, an expression over ``id``, is true.
    If no row has a label, all texts with a letter are called ``unlabelled``, if given."""
    rows = pick(docs, id=id_col, text=text_col, label=lang_col).where(usable)
    chosen = labelled_sample(rows.select("id", "label"), TEXTS_PER_LANGUAGE).select("id").distinct()
    known = rows.where("label is not null and text is not null").join(F.broadcast(chosen), "id")
    prototypes = train_prototypes(known)
    if not prototypes and unlabelled:
        prototypes = {unlabelled: np.zeros(DIMENSIONS)}
    return identifier(prototypes)


def drop_unidentified(docs: DataFrame, identify: Callable[[Column], Column],
                      text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, without the texts that have no language."""
    return keep_rows(docs, text_col, lambda text: identify(text)["lang"] != UNKNOWN)
