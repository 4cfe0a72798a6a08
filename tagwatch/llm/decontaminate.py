"""Find benchmark questions and answers inside training texts.

Each benchmark item gives windows of consecutive words. One Aho-Corasick
automaton holds all windows; a text is scanned once, and hits are mapped back
to character offsets of the original text. The automaton works on words rather
than characters: each benchmark word stands for one symbol, and all other words
share another, which keeps it small and its matches on word boundaries.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.common import keep_rows, pick

WINDOW_WORDS = 13
# A text is contaminated if hits cover at least one word in this many.
HIT_SHARE_OF = 20
# Benchmark texts are sent to every task, so their size is checked first.
MAX_BENCHMARK_BYTES = 64_000_000
# Words of the items that share one automaton. A larger benchmark takes several,
# built in turn so that one is in memory at a time.
AUTOMATON_WORDS = 200_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
OTHER = "\0"
RESULT = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<start:int,end:int>>")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# Lower-cases A-Z and blanks ASCII characters that are neither letters nor digits.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: ASCII letters, in lower case, digits and all
    characters outside ASCII."""
    return (text or b"").translate(_FOLD).split()


class Windows:
    """The automaton over the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            coded = "".join(self._symbol(w) for w in words_of(text))
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[start:start + window]].update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        for coded, found in owners.items():
            self.automaton.add_word(coded, (len(coded), found))
        self.automaton.make_automaton()
        self.empty = not owners

    def _symbol(self, word: bytes) -> str:
        n = len(self.symbols) + 1
        return self.symbols.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def scan(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words inside any window in ``hit`` and add the items found."""
        if self.empty:
            return
        coded = "".join(map(self.symbols.get, words, repeat(OTHER)))
        for end, (length, owners) in self.automaton.iter(coded):
            hit[end + 1 - length:end + 1] = b"\1" * length
            items |= owners


def hit_spans(text: bytes, hit: bytearray) -> list[dict[str, int]]:
    """Character offsets, in the original text, of each run of hit words."""
    places = [m.span() for m in WORD.finditer(text.decode())]
    runs = (list(run) for marked, run in groupby(range(len(hit)), hit.__getitem__) if marked)
    return [{"start": places[run[0]][0], "end": places[run[-1]][1]} for run in runs]


def benchmark_matcher(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``n_words``, ``n_hit`` (words
    inside any window), ``items`` (ids of the items found) and ``spans``.

    An item of fewer words than ``window`` is one window; one without words, or
    with a null text, never matches. Items that repeat an id count as one, and
    an item without an id marks words but is not listed. A null or empty text
    has no words. Raises ValueError if the benchmark exceeds
    ``MAX_BENCHMARK_BYTES``.
    """
    items = pick(benchmark, id=id_col, text=text_col).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts hold {size} bytes; at most {MAX_BENCHMARK_BYTES} "
                         "are sent to every task. Split the benchmark and run once for each part.")
    blocks, held = [[]], 0
    for item in items.select(F.col("id").cast("string"), F.col("text").cast("binary")).collect():
        n = len(words_of(item.text))
        if held and held + n > AUTOMATON_WORDS:
            blocks.append([])
            held = 0
        blocks[-1].append((item.id, bytes(item.text)))
        held += n
    shared = benchmark.sparkSession.sparkContext.broadcast(blocks)

    @F.arrow_udf(RESULT)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        build = lru_cache(maxsize=1)(lambda block: Windows(shared.value[block], window))
        for batch in batches:
            texts = batch.cast(pa.binary()).to_pylist()
            hits, items = [bytearray() for _ in texts], [set() for _ in texts]
            for block in range(len(shared.value)):
                windows = build(block)
                for i, text in enumerate(texts):
                    words = words_of(text)
                    hits[i] = hits[i] or bytearray(len(words))
                    windows.scan(words, hits[i], items[i])
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, hits), pa.int64()),
                 pa.array([sum(h) for h in hits], pa.int64()),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                 pa.array([hit_spans(t, h) if any(h) else [] for t, h in zip(texts, hits)], SPANS)],
                ["n_words", "n_hit", "items", "spans"])

    return match


def is_contaminated(match: Column) -> Column:
    return (match["n_hit"] > 0) & (match["n_hit"] * HIT_SHARE_OF >= match["n_words"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_hit``, ``items``,
    ``spans`` and ``contaminated``. Odd rows: see ``benchmark_matcher``."""
    match = benchmark_matcher(benchmark, window=window)
    found = pick(docs, id=id_col, text=text_col).select("id", match(F.col("text")).alias("match"))
    return found.select("id", "match.*", is_contaminated(F.col("match")).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs``, with all its columns, without the contaminated texts."""
    match = benchmark_matcher(benchmark)
    return keep_rows(docs, text_col, lambda text: ~is_contaminated(match(text)))
