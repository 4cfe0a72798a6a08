import random

import xxhash

from tagwatch.llm.components import connected_components
from tagwatch.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, near_pairs


def by_definition(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_fingerprints(monkeypatch):
    random.seed(5)
    texts = ["", None, " \n", "One", "Two words", "É é É", "a a a a a a a"]
    texts += [" ".join(random.choices("aA bB c d é".split(), k=k)) for k in (3, 4, 50, 200)]
    monkeypatch.setattr("tagwatch.llm.simhash.CHUNK", 16)
    for text in texts:
        assert fingerprint(None if text is None else text.encode()) == by_definition(text)


def test_near_pairs_equal_brute_force(spark):
    random.seed(6)
    found = {0, 1, 3, 2 ** 64 - 1}
    for _ in range(60):
        base = random.getrandbits(64)
        found |= {base ^ sum(1 << b for b in random.sample(range(64), k)) for k in (0, 1, 1, 2, 2, 3, 4)}
    signed = [f - 2 ** 64 if f >= 2 ** 63 else f for f in found]
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}
    table = spark.createDataFrame([(f,) for f in signed], "fp long")
    assert {(r.a, r.b) for r in near_pairs(table).collect()} == pairs


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, n) for n in range(501, 560)]
    edges += [(900 + i, 900 + (i + 1) % 9) for i in range(9)] + [(-5, -4), (-4, -5), (-5, -5)]
    roots = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = components({n for e in edges for n in e}, edges)
    assert roots.keys() == expected.keys()
    named = {expected[n]: roots[n] for n in roots}
    assert all(named[expected[n]] == roots[n] for n in roots)
    assert len(set(named.values())) == len(named)


def test_groups_and_dropping(documents):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long + " end"), (8, None), (6, ""), (9, "  "), (7, "alone here"), (7, "alone here"),
            (None, long), (None, "nobody else says this")]
    got = {(r.id, r.component_id) for r in near_duplicate_groups(documents(rows)).collect()}
    assert got == {(5, 3), (3, 3), (8, 6), (6, 6), (9, 6), (7, 7), (None, 3), (None, None)}
    kept = drop_near_duplicates(documents(rows))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "6", "7", "7", "None", "None"]
    assert kept.columns == documents([]).columns


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0
