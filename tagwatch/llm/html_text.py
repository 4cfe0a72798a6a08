"""Extract the main text of web pages from flat text blocks (after Kohlschütter,
Fankhauser and Nejdl, 2010).

A page becomes a list of text blocks, each with its number of words and its link
density: the share of its words inside links. A decision tree over these figures
for a block and its neighbours, and over what the markup around it says, tells
the article from the rest. The tree is grown from the labelled table below.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that end a text block.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav
ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset("script style title template noscript textarea select svg iframe object".split())

# What the markup around a block says about it.
CONTENT, NOTHING, BESIDE, COMMENTS = 1, 0, -1, -2
BESIDE_TAGS = frozenset("nav aside footer form menu dialog button".split())
BESIDE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs
consent cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation
newsletter notice popup promo promoted related share sidebar social sponsor sponsored subscribe
toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies respond".split())
# Words that a name may hold besides, as in "site-footer"; with others it says something else.
NAME_PARTS = frozenset("""area bar block bottom box container content global header inner item items
left links list main outer page panel primary reader right section secondary site slot top user wrap
wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that a starting one ends, where their end tag was left out. A block also ends p.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr", "td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"},
        "tfoot": {"tr", "td", "th", "thead", "tbody"}}
CONTENT_TAGS = frozenset(["article", "main"])


class Block(NamedTuple):
    text: str
    words: int
    density: float
    markup: int


class BlockParser(HTMLParser):
    """Collects the text blocks of a page, in order, with or without closing tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int]] = []
        self.counts: Counter[str] = Counter()  # of the open elements
        self.skipped = self.linked = 0
        self.parts: list[str] = []
        self.words = self.link_words = 0

    @property
    def markup(self) -> int:
        return self.open[-1][1] if self.open else NOTHING

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if self.markup == COMMENTS:
            return COMMENTS
        if tag in BLOCKS and tag not in HEADINGS:
            for name in (n for key, value in attrs if key in ("class", "id", "role") for n in (value or "").split()):
                words = set(re.findall("[a-z]+", name.lower())) - NAME_PARTS
                if words and words <= COMMENT_NAMES:
                    return COMMENTS
                if words and words <= BESIDE_NAMES:
                    return BESIDE
        if tag in BESIDE_TAGS or tag == "header" and self.markup != CONTENT:
            return BESIDE
        return CONTENT if tag in CONTENT_TAGS else self.markup

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            self._imply_ends({"p"})
            self._imply_ends(ENDS.get(tag, set()))
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag not in ("html", "body"):
            self.open.append((tag, self._kind(tag, attrs)))
            self.counts[tag] += 1
        self.skipped += tag in NOT_TEXT
        self.linked += tag == "a"

    def _imply_ends(self, ended: set[str]) -> None:
        """Close the innermost open block if it is one of ``ended``, and so on outwards."""
        while any(self.counts[name] for name in ended):
            block = next((name for name, _ in reversed(self.open) if name in BLOCKS), None)
            if block not in ended:
                break
            self._close(block)

    def _close(self, tag: str) -> None:
        while self.counts[tag]:
            name, _ = self.open.pop()
            self.counts[name] -= 1
            self.skipped -= name in NOT_TEXT
            self.linked -= name == "a"
            if name == tag:
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)
            n = len(data.split())
            self.words += n
            self.link_words += n if self.linked else 0

    def end_block(self):
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, len(text.split()), self.link_words / max(1, self.words),
                                     self.markup))
        self.parts, self.words, self.link_words = [], 0, 0


def text_blocks(html: str | None) -> list[Block]:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


# Labelled blocks, made up for training. Columns: words, link density, the same of
# the block before and of the one after, markup, and 1 for main text.
LABELLED = np.array([
    # inside an article: headings, long and very short paragraphs, text with links
    (9, 0.0, 1, 1.0, 60, 0.0, 1, 1), (60, 0.0, 9, 0.0, 45, 0.1, 1, 1), (2, 0.0, 80, 0.0, 50, 0.0, 1, 1),
    (1, 0.0, 40, 0.0, 12, 0.0, 1, 1), (30, 0.4, 55, 0.0, 20, 0.0, 1, 1), (120, 0.0, 2, 0.0, 0, 0.0, 1, 1),
    (6, 0.0, 5, 0.0, 7, 0.0, 1, 1), (3, 1.0, 40, 0.0, 60, 0.0, 1, 1), (14, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    (3, 0.0, 2, 0.0, 1, 0.0, 1, 1), (1, 0.0, 9, 0.0, 0, 0.0, 1, 1), (2, 0.0, 1, 1.0, 2, 0.0, 1, 1),
    (4, 0.0, 3, 0.0, 4, 0.0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1), (5, 1.0, 2, 0.0, 3, 0.0, 1, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 1), (6, 0.0, 1, 1.0, 5, 0.0, 1, 1), (2, 0.0, 0, 0.0, 0, 0.0, 1, 1),
    # menus, adverts, notices, forms and footers by their markup, of any length
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (8, 0.0, 1, 1.0, 12, 0.0, -1, 0), (40, 0.0, 6, 0.0, 30, 0.0, -1, 0),
    (15, 0.1, 90, 0.0, 0, 0.0, -1, 0), (70, 0.0, 60, 0.0, 80, 0.0, -1, 0), (3, 0.0, 20, 0.0, 1, 1.0, -1, 0),
    (24, 0.0, 2, 1.0, 26, 0.0, -1, 0), (50, 0.0, 30, 0.0, 2, 0.0, -1, 0), (35, 0.0, 40, 0.0, 45, 0.0, -1, 0),
    # reader comments
    (25, 0.0, 4, 0.0, 5, 0.0, -2, 0), (60, 0.0, 30, 0.0, 45, 0.0, -2, 0), (4, 0.5, 30, 0.0, 25, 0.0, -2, 0),
    # pages without telling markup: links, then long text, then short text by neighbours
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (2, 1.0, 0, 0.0, 2, 1.0, 0, 0), (12, 0.9, 10, 0.8, 11, 0.9, 0, 0),
    (1, 1.0, 1, 1.0, 60, 0.0, 0, 0), (3, 1.0, 40, 0.0, 50, 0.0, 0, 0), (14, 0.8, 2, 1.0, 45, 0.0, 0, 0),
    (5, 0.6, 40, 0.0, 3, 1.0, 0, 0), (20, 0.7, 50, 0.0, 2, 1.0, 0, 0), (45, 0.0, 2, 1.0, 50, 0.0, 0, 1),
    (60, 0.1, 40, 0.0, 30, 0.0, 0, 1), (25, 0.0, 8, 0.0, 2, 1.0, 0, 1), (90, 0.2, 60, 0.0, 4, 0.0, 0, 1),
    (18, 0.0, 30, 0.0, 45, 0.0, 0, 1), (7, 0.0, 2, 1.0, 45, 0.0, 0, 1), (4, 0.0, 50, 0.0, 60, 0.0, 0, 1),
    (6, 0.0, 35, 0.0, 40, 0.0, 0, 1), (24, 0.0, 1, 1.0, 25, 0.0, 0, 1), (28, 0.0, 3, 1.0, 24, 0.0, 0, 1),
    (26, 0.0, 24, 0.0, 1, 1.0, 0, 1), (35, 0.0, 1, 1.0, 1, 1.0, 0, 1), (40, 0.1, 5, 0.0, 3, 0.0, 0, 1),
    # short paragraphs and closing lines among others, and labels between links
    (5, 0.0, 40, 0.0, 3, 0.0, 0, 1), (4, 0.0, 5, 0.0, 2, 1.0, 0, 1), (3, 0.0, 2, 1.0, 4, 0.0, 0, 1),
    (6, 0.0, 60, 0.0, 0, 0.0, 0, 1), (2, 0.0, 3, 0.0, 2, 0.0, 0, 1), (14, 0.0, 14, 0.0, 14, 0.0, 0, 1),
    (1, 0.0, 1, 0.0, 0, 0.0, 0, 1), (1, 0.0, 30, 0.0, 1, 1.0, 0, 1), (9, 0.3, 12, 0.0, 11, 0.0, 0, 1),
    (3, 0.0, 1, 1.0, 1, 1.0, 0, 0), (5, 0.0, 2, 1.0, 2, 1.0, 0, 0), (8, 0.0, 3, 1.0, 1, 1.0, 0, 0),
    (1, 0.0, 1, 1.0, 3, 1.0, 0, 0), (12, 0.0, 2, 1.0, 1, 1.0, 0, 0), (2, 0.0, 4, 0.9, 2, 0.8, 0, 0),
])


class Split(NamedTuple):
    feature: int
    at_most: float
    low: Split | bool
    high: Split | bool


def grow_tree(rows: np.ndarray) -> Split | bool:
    """A decision tree over rows whose last column is the class, split where the
    Gini impurity falls most until each leaf is pure."""
    classes = rows[:, -1]
    if len(set(classes)) == 1:
        return bool(classes[0])

    def impurity(low: np.ndarray) -> float:
        return sum(part.sum() * p * (1 - p) for part in (low, ~low) for p in [classes[part].mean()])

    cuts = [(feature, (a + b) / 2) for feature in range(rows.shape[1] - 1)
            for a, b in zip(np.unique(rows[:, feature]), np.unique(rows[:, feature])[1:])]
    if not cuts:
        return bool(classes.mean() >= 0.5)
    feature, cut = min(cuts, key=lambda c: impurity(rows[:, c[0]] <= c[1]))
    low = rows[:, feature] <= cut
    return Split(feature, cut, grow_tree(rows[low]), grow_tree(rows[~low]))


def is_main(tree: Split | bool, features: tuple) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.at_most else tree.high
    return tree


def main_text(html: str | None, tree: Split | bool) -> str:
    """The main text of a page, a line for each block; empty for a null or empty
    page and for one without main text."""
    blocks, none = text_blocks(html), (0, 0.0)
    figures = [none, *((b.words, b.density) for b in blocks), none]
    return "\n".join(b.text for i, b in enumerate(blocks) if is_main(
        tree, (*figures[i + 1], *figures[i], *figures[i + 2], b.markup)))


def extractor(labelled: np.ndarray = LABELLED) -> Callable[[Column], Column]:
    """A function from a column of whole pages to one of their main texts."""
    tree = grow_tree(labelled)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in pages], pa.string())

    return extract
