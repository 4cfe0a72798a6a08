import corpus_pipeline

LANGUAGES = ["en", "de"]


def test_each_stage_drops_its_own(spark, out):
    def words(start, n=40):
        return " ".join(f"word{chr(97 + (start + i) % 26)}{chr(97 + (start * 7 + i) % 23)}" for i in range(n))

    question = words(500)
    rows = [(1, words(1)), (2, words(1).replace(" ", "\n")), (3, words(3)), (4, None), (5, "123"), (6, question), (7, words(1).upper()),
            (8, words(8))]
    table = spark.createDataFrame([(i, t, LANGUAGES[i % 2], "s", len(t or "")) for i, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{out}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, out)
        assert docs.columns == table.columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 6, 7, 8], [1, 3, 6, 7, 8], [1, 3, 6, 8], [1, 3, 8]]
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, out).collect()) == [1, 3, 8]


def test_documents_without_any_language_label_stay(spark, out):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "привет", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, out).collect()) == [1, 4]
