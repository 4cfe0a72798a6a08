import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tagwatch.llm.common import hash_remainder, pick
from tagwatch.llm.language_id import drop_unidentified, identifier, learn_languages, profiles


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = hash_remainder("id", 4) == 2
    identify = learn_languages(docs, ~held_out)
    judged = docs.where(hash_remainder("doc_id", 4) == 2).select(
        "lang", identify(F.col("text")).alias("found")).where("lang is not null")
    assert judged.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0] > 0.97
    assert judged.where("found.score < 0 or found.score > 1").count() == 0


# Made up for the test.
KNOWN = [("en", "the cat sat on the mat and thought of the weather"),
         ("de", "der Hund schläft auf dem Sofa und träumt von Würstchen"),
         (None, "zzz zzz")]


def test_odd_rows(spark, documents):
    rows = [(i, text) for i, (_, text) in enumerate(KNOWN * 3)]
    known = documents(rows).drop("lang").join(
        spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(KNOWN * 3)], "doc_id long, lang string"),
        "doc_id")
    identify = learn_languages(known, F.lit(True))
    odd = documents([(1, None), (2, ""), (3, "12 -- !"), (4, "The weather"), (5, "Würstchen " * 9000), (5, "a")])
    got = {(r.doc_id, r.found.lang) for r in pick(odd, doc_id="doc_id", text="text").select("doc_id", identify(F.col("text")).alias("found")).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de")} <= got
    assert sorted(r.doc_id for r in drop_unidentified(odd, identify).collect()) == [4, 5, 5]
    assert drop_unidentified(documents([]), identify).count() == 0


def test_nothing_learned(documents):
    found = pick(documents([(1, "some text")]), text="text").select(identifier({})(F.col("text")).alias("f")).first().f
    assert (found.lang, found.score) == ("und", 0)


def test_many_texts_of_many_letters_need_little_memory():
    # Made-up texts of random Chinese characters: nearly every n-gram is new.
    random.seed(9)
    texts = ["".join(chr(random.randint(0x4E00, 0x9FFF)) for _ in range(100)) for _ in range(4000)]
    tracemalloc.start()
    found = np.concatenate(list(profiles(texts)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape[0] == 4000 and peak < 400_000_000
    for i in (0, 2047, 2048, 3999):
        alone, = profiles([texts[i]])
        assert np.allclose(alone[0], found[i], atol=1e-5)
