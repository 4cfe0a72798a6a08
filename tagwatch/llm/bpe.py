"""Byte-pair encoding and decoding with a published vocabulary.

The distinct words of a batch lie end to end in one array of symbols. An index
maps each pair of symbols that can merge to all its positions. Ranks are taken
in ascending order; each is applied to all its positions at once, and only the
pairs beside the merged symbols are entered anew. A word is encoded once per
task however often it occurs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.llm.common import slices

VOCABULARY_FILE = "word_bpe_49k.json"
# Words a task remembers before it starts afresh, and symbols merged at once.
KNOWN_WORDS = 300_000
SYMBOLS = 4_000_000
# Characters of text encoded, and rows decoded, at once.
SLICE, ROWS = 3_000_000, 500
DEAD = -1


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: printable
    Latin-1 bytes stand for themselves, the others for U+0100 onwards."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """Vocabulary and merge table of a tokenizer file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, ids = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                          if p["type"] == "Split")
        names = {i: t for t, i in (ids | self.added).items()}
        self.tokens = [names.get(i) for i in range(max(names) + 1)]
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + suffix] for c in byte_characters()], np.int32)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.left, self.right, self.merged = (
            np.array(column, np.int32)
            for column in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))
        made = np.full(len(self.tokens), -1)
        made[self.merged] = np.arange(len(pairs))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before one that makes its parts")
        keys = self.left.astype(np.int64) * len(self.tokens) + self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def named_tokens(self) -> dict[int, str]:
        return {i: token for i, token in enumerate(self.tokens) if token is not None}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or -1."""
        key = np.where(right == DEAD, -1, left.astype(np.int64) * len(self.tokens) + right)
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.ranks[place], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and how many each word has. No word may
        be empty."""
        text = np.frombuffer(b"".join(words), np.uint8)
        n, ends = len(text), np.cumsum([len(w) for w in words]) - 1
        symbols = np.append(self.inner[text], np.int32(DEAD))
        symbols[ends] = self.last[text[ends]]
        # Neighbours within the word; position n stands for none.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends], before[0], before[ends[:-1] + 1] = n, n, n
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            rank = self.rank(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for r, start, end in zip(rank[starts].tolist(), starts, [*starts[1:], len(at)]):
                if r not in index:
                    heappush(active, r)
                index[r].append(at[start:end])

        enter(np.arange(n))
        while active:
            r = heappop(active)
            at = np.unique(np.concatenate(index.pop(r)))
            at = at[(symbols[at] == self.left[r]) & (symbols[after[at]] == self.right[r])]
            if self.left[r] == self.right[r]:
                at = at[_every_other(at, after[at])]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[r], DEAD
            after[at] = after[gone]
            before[after[at]] = at
            enter(np.unique(np.concatenate([at, before[at][before[at] < n]])))
        alive = symbols[:n] != DEAD
        return symbols[:n][alive], np.diff(np.cumsum(alive)[ends], prepend=0)


def _every_other(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a chain, as in "aaaa", mark the 1st, 3rd, 5th..."""
    place = np.arange(len(at))
    fresh = np.append(True, following[:-1] != at[1:])[:len(at)]
    return (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0


class Encoder:
    """Encodes batches of texts, remembering the words it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.added = regex.compile("(" + "|".join(map(regex.escape, merges.added)) + ")")
        self.words = regex.compile(merges.split)
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)
        for token, token_id in self.merges.added.items():
            self.numbers[token] = len(self.numbers)
            self.ids = np.append(self.ids, np.int32(token_id))
            self.lengths = np.append(self.lengths, 1)

    def _split(self, text: str) -> list[str]:
        if "<" in text and len(parts := self.added.split(text)) > 1:
            return [*chain.from_iterable([p] if i % 2 else self._split(p)
                                         for i, p in enumerate(parts))]
        # Each letter is lower-cased alone: no final form of the Greek sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each text has."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        met = [np.fromiter(map(self.numbers.__getitem__, self._split(t or "")), np.int32)
               for t in texts]
        self._learn(list(self.numbers)[len(self.lengths):])
        words = np.concatenate([np.empty(0, np.int32), *met])
        starts = np.cumsum(self.lengths) - self.lengths
        counts = self.lengths[words]
        shift = starts[words] - (np.cumsum(counts) - counts)
        ids = self.ids[np.repeat(shift, counts) + np.arange(counts.sum())]
        upto = np.append(0, np.cumsum(counts))
        return ids, np.diff(upto[np.cumsum([0, *map(len, met)])])

    def _learn(self, words: list[str]) -> None:
        coded, start, size = [w.encode() for w in words], 0, 0
        for end, word in enumerate(coded, 1):
            size += len(word)
            if size >= SYMBOLS or end == len(coded):
                ids, lengths = self.merges.encode_words(coded[start:end])
                self.ids = np.concatenate([self.ids, ids])
                self.lengths = np.concatenate([self.lengths, lengths])
                start, size = end, 0


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _encoded(batch: pa.Array, encode: Encoder) -> Iterator[pa.ListArray]:
    """Ids of the texts of a batch, some texts at a time."""
    yield pa.array([], pa.list_(pa.int32()))
    for texts in slices(batch.to_pylist(), SLICE):
        ids, counts = encode(texts)
        yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                       pa.array(ids, pa.int32()))


def encoder(path: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to an ``array<int>`` column of token ids.

    Equal to the tokenizers library without the special tokens it can put around
    a text; those that the text spells out become their ids. A null, empty or
    blank text has no ids. ``path`` is read on the driver only.
    """
    merges = Merges(path or default_vocabulary())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = Encoder(merges)
        for batch in batches:
            yield pa.concat_arrays([*_encoded(batch, encode_texts)])

    return encode


def round_trip(path: str | None = None) -> Callable[[Column], Column]:
    """As ``encoder``, with the ids decoded again: a struct of ``ids`` and
    ``decoded_sha256``, the digest in hexadecimal of what ``decoder`` gives for them.
    The decoded texts are neither held together nor sent back."""
    merges = Merges(path or default_vocabulary())

    @F.arrow_udf("ids array<int>, decoded_sha256 string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts, tokens = Encoder(merges), merges.named_tokens()
        for batch in batches:
            ids, digests = [], []
            for part in _encoded(batch, encode_texts):
                ids.append(part)
                digests += [sha256(text.encode()).hexdigest() for text in _spelled(part, tokens)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(digests, pa.string())],
                                             ["ids", "decoded_sha256"])

    return encode_and_decode


def _spelled(rows: pa.ListArray, tokens: dict[int, str]) -> Iterator[str]:
    """The text of each row's tokens, some rows at a time."""
    for start in range(0, len(rows), ROWS):
        part = rows.slice(start, ROWS)
        ids = part.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy())
        for text in np.split(ids, ends[:-1]):
            yield " ".join(filter(None, map(tokens.get, text.tolist())))


def decoder(path: str | None = None) -> Callable[[Column], Column]:
    """A function from an ``array<int>`` column to the text of its tokens.

    As the vocabulary names no decoder, tokens are joined by a space and keep
    their word-end marks, as the tokenizers library does. Null or empty ids
    give an empty text; ids outside the vocabulary are left out.
    """
    tokens = Merges(path or default_vocabulary()).named_tokens()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(_spelled(rows, tokens), pa.string())

    return decode
