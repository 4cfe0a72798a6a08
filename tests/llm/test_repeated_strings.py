import random

import numpy as np

from tagwatch.llm import repeated_strings as R


def by_definition(rows, length):
    texts = sorted({(i, (t or "").encode()) for i, t in rows if i is not None})
    seen, found = {}, {}
    for doc, text in texts:
        grams = [text[p:p + length] for p in range(len(text) - length + 1)]
        gone = np.zeros(len(text), bool)
        for p, gram in enumerate(grams):
            if seen.get(gram, doc) < doc:
                gone[p:p + length] = True
        for gram in grams:
            seen.setdefault(gram, doc)
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found[doc] = (len(text), tuple(zip(edges[::2], edges[1::2])), kept)
    return found


def result(df, length):
    return {r.id: (r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
            for r in R.without_repeats(df, length).collect()}


def test_equals_brute_force(documents, monkeypatch):
    monkeypatch.setattr(R, "SLICE_BYTES", 3000)
    random.seed(2)
    pool = ["".join(random.choices("ab é", k=random.randint(5, 90))) for _ in range(40)]
    rows = []
    for i in range(150):
        parts = random.choices(pool, k=random.randint(0, 6))
        text = "".join(p[random.randint(0, 9):] + random.choice(["", "x", "yz" * 30]) for p in parts)
        rows.append((i * 7 % 151, text))
    rows += [(200, "a" * 400), (201, "a" * 80), (202, "b" + "a" * 49), (203, "b" + "a" * 48 + "b"),
             (204, "ab" * 60), (205, "ba" * 60), (206, rows[3][1]), (207, None), (208, "")]
    for length, limit in ((50, 1 << 26), (17, 0)):
        monkeypatch.setattr(R, "BROADCAST_BYTES", limit)
        expected = by_definition(rows, length)
        assert result(documents(rows), length) == expected
        assert sum(len(spans) for _, spans, _ in expected.values()) > 100


def test_a_repeat_of_just_the_length_at_any_offset(documents):
    random.seed(8)
    text = "".join(chr(random.randint(33, 126)) for _ in range(300))
    rows = [(0, text)]
    for i in range(60):
        filler = "".join(chr(random.randint(200, 900)) for _ in range(random.randint(0, 30)))
        rows += [(2 * i + 1, filler + text[i:i + 50] + filler), (2 * i + 2, filler + text[i + 3:i + 52])]
    got = result(documents(rows), 50)
    assert got == by_definition(rows, 50)
    assert all(got[2 * i + 1][1] for i in range(60))


def test_odd_rows(documents):
    long = "Some line that is said again and again, everywhere. "
    rows = [(None, long), (5, long), (5, long), (3, long), (7, "short")]
    found = {(r.id, len(r.spans), len(r.kept)) for r in R.without_repeats(documents(rows)).collect()}
    assert found == {(None, 0, 52), (5, 1, 0), (3, 0, 52), (7, 0, 5)}
    assert R.without_repeats(documents([])).count() == 0
