import random

import numpy as np
from pyspark.sql import functions as F

from tagwatch.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, LABEL string, score long"


def table(spark, rows):
    """Vectors with further columns whose names clash with those of the operator."""
    return spark.createDataFrame([(*row, "x", "y", 0) for row in rows], SCHEMA).withColumn(
        "embedding", H.quantised(F.col("embedding")))


def mined(df):
    found = H.hard_negatives(df, F.col("id") % 5 == 0)
    return {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score)
            for r in found.collect()}


def by_definition(rows):
    rows = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label)
            for i, v, label in rows if None not in (i, v, label)
            and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor, (query, label) in rows.items():
        if anchor % 5:
            continue
        score = {i: sum(int(a) * int(b) for a, b in zip(query, v)) for i, (v, _) in rows.items()}
        ranked = sorted((i for i in rows if i != anchor), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][1] == label][:5]:
            fit = [n for n in ranked if rows[n][1] != label
                   and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            found |= {(anchor, p, k + 1, n, score[p], score[n]) for k, n in enumerate(fit[:3])}
    return found


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    monkeypatch.setattr(H, "PART_ANCHORS", 20)
    random.seed(3)
    rows = [(i, [random.gauss(0.1, 0.3) for _ in range(20)], random.choice([0, 0, 0, 1, 2]))
            for i in range(250)]
    rows += [(i, rows[i % 7][1], i % 3) for i in range(250, 300)]  # ties
    expected = by_definition(rows)
    assert len(expected) > 500
    assert mined(table(spark, rows)) == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (5, [1.0, 0.5, 0.25], 1), (1, [0.9, 0.5], 1), (2, [0.8, 0.1], 2),
            (3, [0.7, 0.2], 2), (4, [], 2), (6, [-1.0, 0.0], 1), (7, [0.0, 0.0], 3), (10, [0.3, 0.3], 9),
            (-5, [0.5, 0.5], 2)]
    unusable = [(8, None, 1), (9, [1.0, None], 1), (11, [1.0, float("nan")], 1), (None, [1.0, 1.0], 1),
                (12, [float("inf"), 1.0], 2), (13, [1.0, 1.0], None)]
    got = mined(table(spark, rows + unusable + rows[:4]))
    assert got == by_definition(rows)
    assert {r[0] for r in got} >= {0, 5}


def test_large_components_and_empty_tables(spark):
    huge = table(spark, [(0, [1e30], 0), (1, [-1e30], 0), (2, [1e30], 0)])
    assert {r.vec_id: r.embedding for r in huge.collect()} == {0: [H.LARGEST], 1: [-H.LARGEST], 2: [H.LARGEST]}
    assert mined(huge) == set()
    assert mined(table(spark, [])) == set()


def test_scan_drops_candidates_early():
    random.seed(4)
    columns = np.array([[random.randint(-5, 5) for _ in range(500)] for _ in range(64)], float)
    anchor = np.zeros(64)
    anchor[7], anchor[40] = 1000, 1
    seen = []

    def keep(low, high):
        seen.append(len(low))
        return H.best(3)(low, high)

    rows, scores = H.scan(columns, columns.min(axis=1), columns.max(axis=1), anchor, np.arange(500), keep)
    exact = anchor @ columns
    assert set(rows) == set(np.flatnonzero(exact >= np.sort(exact)[-3]))
    assert list(scores) == list(exact[rows])
    assert seen[1] < 100
