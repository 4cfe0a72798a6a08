from collections import defaultdict

import numpy as np

from tagwatch.llm.common import pick
from tagwatch.llm.sharding import assign_shards, jump_hash, write_shards


def test_growing_moves_rows_into_the_new_shard_only():
    keys = np.random.default_rng(1).integers(0, 2 ** 64, 20_000, dtype=np.uint64)
    before = jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        after = jump_hash(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.02
        before = after


def test_slots_have_no_gaps_and_sizes_are_bytes(documents):
    rows = [(i, "é" * (i % 5)) for i in range(500)] + [(3, "again"), (None, None), (None, "x")]
    got = assign_shards(documents(rows), 7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.size for r in got) == sorted(1 + len((t or "").encode()) for _, t in rows)
    assert len({r.shard for r in got if r.id == 3}) == 1


def test_empty_table(documents):
    assert assign_shards(documents([]), 4).count() == 0


def test_written_shards_hold_all_rows(spark, documents, out):
    docs = pick(documents([(i, str(i)) for i in range(100)]), doc_id="doc_id", text="text")
    write_shards(docs, f"{out}/shards", 4, files_per_shard=2)
    back = spark.read.parquet(f"{out}/shards")
    assert sorted(r.doc_id for r in back.collect()) == list(range(100))
    assert back.select("shard").distinct().count() == 4


def test_written_shards_keep_a_column_of_that_name(spark, documents, out):
    docs = pick(documents([(i, f"mine {i}") for i in range(20)]), doc_id="doc_id", Shard="text")
    write_shards(docs, f"{out}/named", 4)
    back = spark.read.parquet(f"{out}/named")
    assert sorted((r.doc_id, r.Shard) for r in back.collect()) == [(i, f"mine {i}") for i in range(20)]
    assert back.select("shard_").distinct().count() > 1
