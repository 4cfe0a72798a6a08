import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwatch.llm import bpe
from tagwatch.llm.common import pick

PATH = bpe.default_vocabulary()
TEXTS = ["", " \n\t", "aaaa aaaaa aaa", "It'S the WORLD's end, isn'T it?", "<|startoftext|>Hi<|endoftext|>x <|endoftext|",
         "ΑΣ ΣΑΣ İstanbul ǅ ẞ", "½²³ ٣٤ 漢字かな", "a\x1cb\x85c\u200bd", "é café Å", "!!!!! ..... ====", "x" * 20_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def made_up(n):
    random.seed(4)
    letters = "aAbBeéÉsS'tTΣσς12٣½ \n\t<|>_-.!ñ漢\u0301\x1f\x00"
    return ["".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(n)]


def test_ids_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 500)
    monkeypatch.setattr(bpe, "SYMBOLS", 300)
    encode, texts = bpe.Encoder(bpe.Merges(PATH)), TEXTS + made_up(2000)
    for start in range(0, len(texts), 100):
        part = texts[start:start + 100]
        ids, counts = encode(part)
        expected = [e.ids for e in library.encode_batch(part, add_special_tokens=False)]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_columns_round_trip(documents, library):
    rows = [*enumerate(TEXTS), (50, None), (3, "again")]
    coded = pick(documents(rows), doc_id="doc_id", text="text").select("*", bpe.encoder()(F.col("text")).alias("ids"))
    for row in coded.select("*", bpe.decoder()(F.col("ids")).alias("back")).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_unknown_and_missing_ids(spark):
    table = spark.createDataFrame([(None,), ([],), ([None, 10 ** 6, 0],)], "ids array<int>")
    assert [r[0] for r in table.select(bpe.decoder()(F.col("ids"))).collect()] == ["", "", "!"]
