import random
import re

import pytest

from tagwatch.llm import decontaminate
from tagwatch.llm.decontaminate import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_definition(text, items, window):
    mine, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        for s in range(max(1, len(theirs) - window + 1) if theirs else 0):
            part = theirs[s:s + window]
            for i in range(len(mine) - len(part) + 1):
                if mine[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(item))
    return len(mine), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_words", [200_000, 12])
def test_equals_brute_force(spark, documents, monkeypatch, automaton_words):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", automaton_words)
    random.seed(2)

    def text(n):
        return random.choice(" .\n-").join(random.choices(["a", "B", "é1", "[", "É"], k=n))

    items = [(i, text(random.randint(0, 9))) for i in range(12)] + [(90, None), (91, ""), (92, "b"), (1, "a a")]
    rows = [(i, text(random.randint(0, 40))) for i in range(80)] + [(100, None), (101, ""), (5, "B")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(documents(rows), benchmark, window=4).collect()
    assert len(got) == len(rows)
    expected = sorted(map(str, ((i, *by_definition(t, items, 4)) for i, t in rows)))
    assert sorted(str((r.id, r.n_words, r.n_hit, r["items"])) for r in got) == expected


def test_spans_point_into_the_original_text(spark, documents):
    item = "What is the name of the river that runs through the old town of Bern?"
    text = "É! — Before. WHAT is the  name of the river\nthat runs through the old town of Bern? After."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    row = find_contamination(documents([(1, text)]), benchmark).first()
    assert [text[s.start:s.end] for s in row.spans] == [text[text.index("WHAT"):text.index("?")]]
    assert row.contaminated


def test_dropping_keeps_lightly_hit_and_clean_texts(spark, documents):
    item = " ".join(f"q{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, item), (None, None)], "item_id long, text string")
    docs = documents([(1, item), (2, item + " x" * 300), (3, "clean"), (4, None), (5, "")])
    kept = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5] and kept.columns == docs.columns


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([]), benchmark).count() == 0
    assert find_contamination(documents([(1, "a")]), benchmark).first().n_hit == 0
