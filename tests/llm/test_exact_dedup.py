import hashlib
import random
import re
from collections import defaultdict

from tagwatch.llm.exact_dedup import drop_duplicates, duplicate_groups


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return found


def key(row):
    return str(row)


def test_groups_equal_brute_force(documents):
    random.seed(3)
    rows = [(i, random.choice(["a b", "a  b", "a\t\nb", "ä b", "", None, " ", f"own {i}", "c" * 50_000]))
            for i in range(400)]
    rows += [(None, "a b"), (None, "without an id"), (7, rows[7][1])]
    got = [(r.id, r.keep_id, r.group_size, r.kept, r.digest.hex())
           for r in duplicate_groups(documents(rows)).collect()]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_no_text_is_frequent(documents):
    rows = [(i, f"text {i % 1500}") for i in range(3000)]
    got = duplicate_groups(documents(rows), frequent_share=0.01).collect()
    assert all((r.keep_id, r.group_size) == (r.id % 1500, 2) for r in got) and len(got) == 3000


def test_drop_keeps_columns_and_one_row_of_each_text(documents):
    docs = documents([(1, "x"), (2, "x "), (3, " x"), (4, None), (5, ""), (3, "y"), (9, "y")])
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r[0], r[1] or "") for r in kept.collect()) == [(1, "x"), (2, "x "), (3, " x"), (3, "y"), (4, "")]


def test_empty_table(documents):
    assert duplicate_groups(documents([])).count() == 0
    assert drop_duplicates(documents([])).count() == 0
