import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwatch.llm.common import hash_remainder, pick
from tagwatch.llm.language_model import PRIOR, pair_hash, score_texts, train, word_hash


def tokens(text):
    return [*"".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split(), b" "]


@pytest.mark.parametrize("frequent_words", [1000, 5, 0])
def test_baseline_equals_brute_force(documents, frequent_words):
    random.seed(9)
    words = [f"W{int(random.expovariate(0.05))}" for _ in range(4000)]
    rows = [(i, " ".join(words[i * 20:i * 20 + random.randint(0, 20)])) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "never seen é"), (5, "again"), (None, "w1 w1")]
    got = score_texts(documents(rows), hash_remainder("id", 7) == 2, frequent_words=frequent_words).collect()
    out = {r.id for r in got if r.held_out}
    count = Counter(t for i, text in rows if i not in out for t in tokens(text))
    n, v = sum(count.values()), len(count)
    expected = sorted((str(i), len(tokens(text)), sum(count[t] > 0 for t in tokens(text)),
                       round(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in tokens(text)), 6))
                      for i, text in rows)
    assert out and sorted((str(r.id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {n} and all(r.score < 0 for r in got)


def test_word_order_counts(documents):
    rows = [(i, "one two three four five six") for i in range(300)]
    rows += [(1000, "one two three four five six"), (1001, "six four two five three one")]
    got = {r.id: r for r in score_texts(documents(rows), hash_remainder("id", 7) < 0).collect()}
    assert got[1000].score > got[1000].base_score
    assert got[1000].score > got[1001].score


def test_a_pair_seen_once_counts(documents):
    rows = [(1, "one two three four"), (2, "five six seven eight"), (100, "one two"), (101, "one six")]
    got = {r.id: r for r in score_texts(documents(rows), F.col("id") >= 100).collect()}
    assert got[100].base_score == got[101].base_score
    assert got[100].score > got[101].score + 0.0001


def test_scores_do_not_depend_on_how_the_filter_is_parted(documents):
    rows = [(i, " ".join(f"w{i * 600 + k * k % 700}" for k in range(600))) for i in range(400)]
    table = documents(rows + [(900, None), (901, "w1 w2")])
    whole, parted = (sorted(map(tuple, score_texts(table, hash_remainder("id", 7) == 2, frequent_words=50, **parts).collect()))
                     for parts in ({}, {"group_segments": 1}))
    model, _ = train(pick(table, text="text"), 50, group_segments=1)
    assert model.segments > 2 and len(model.bits) == 1
    assert whole == parted


def test_filter_never_counts_too_low(spark):
    text = " ".join(f"w{i} " * (i % 40) for i in range(400))
    model, words = train(spark.createDataFrame([(text,)], "text string"), frequent_words=10)
    counts = {i: i % 40 for i in range(400) if i % 40}
    hashes = np.array([word_hash(f"w{i}".encode()) for i in counts], np.uint64)
    exact = np.array([*counts.values()])
    level = model.level(hashes)
    assert (level >= np.frexp(exact)[1]).all()
    assert (level == np.frexp(exact)[1]).mean() > 0.95
    assert words.count() == len(counts) + 1


@pytest.mark.parametrize("words", [3_000, 60_000])
def test_chances_of_all_followers_sum_to_one(spark, words):
    random.seed(4)
    text = " ".join(f"w{int(words * random.random() ** 3)} {random.choice(['often', 'always often', ''])}"
                    for _ in range(3 * words))
    for frequent_words in (1_000_000, 100):
        model, table = train(spark.createDataFrame([(text,)], "text string"), frequent_words)
        table = table.toArrow()
        hashes, n = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
        exact, _, level = model.word_facts(hashes)
        for before in (word_hash(b"often"), word_hash(b"always"), hashes[n.argmin()], word_hash(b"never seen")):
            pairs = model.level(pair_hash(np.uint64(before), hashes))
            weight = model.follower_weight(exact, level.astype(int), pairs).sum() + PRIOR / model.weight
            seen = table["followers"].to_numpy()[hashes == np.uint64(before)].sum()
            assert weight / (seen + model.unseen) == pytest.approx(1, abs=0.03)


def test_score_is_the_product_of_the_chances(documents):
    rows = [(i, " ".join(random.Random(i).choices("a b c d e".split(), k=i % 9))) for i in range(60)]
    value = [0.0, *(math.sqrt(2 ** k * (2 ** (k + 1) - 1)) for k in range(20))]
    pairs = Counter(p for _, text in rows for p in zip([b" ", *tokens(text)], tokens(text)))
    single = Counter(t for _, text in rows for t in tokens(text))
    followers = Counter()
    for (before, _), n in pairs.items():
        followers[before] += value[n.bit_length()]
    for frequent_words in (100, 0):
        exact = single if frequent_words else {t: value[n.bit_length()] for t, n in single.items()}
        total = sum(exact.values()) + len(single) + 1
        for row in score_texts(documents(rows), F.lit(False), frequent_words=frequent_words).collect():
            mine = tokens(dict(rows)[row.id])
            expected = sum(math.log10((value[pairs[b, t].bit_length()] + PRIOR * (exact[t] + 1) / total)
                                      / (followers[b] + PRIOR)) for b, t in zip([b" ", *mine], mine))
            assert row.score == pytest.approx(expected, abs=1e-6)


def test_empty_tables(documents):
    assert score_texts(documents([]), hash_remainder("id", 7) == 2).count() == 0
    only_held_out = score_texts(documents([(1, "a b")]), hash_remainder("id", 1) == 0).first()
    assert (only_held_out.n_known, only_held_out.base_score, only_held_out.score) == (0, 0, 0)
