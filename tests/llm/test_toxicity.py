import random

import numpy as np
from pyspark.sql import functions as F

from tagwatch.llm.toxicity import TOXIC_SCORE, best_threshold, toxicity, train

ORDINARY = "river window garden paper silver morning letter bridge orange kitchen mountain yellow".split()
# Stand-ins for insults, made up for the test.
RUDE = "blorgface snarkwit grumblenut".split()


def text(rude):
    words = random.choices(ORDINARY, k=60)
    for _ in range(3 * rude):
        words[random.randrange(60)] = random.choice(RUDE)
    return " ".join(words)


def test_held_out_texts_and_odd_rows(spark):
    random.seed(8)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    labels = table.select("id", "label").where("id < 300").union(
        spark.createDataFrame([(1000, None), (None, 1)], "id long, label int"))
    model = train(table.select("id", "text"), labels)
    got = {r.id: r.score for r in table.select("id", toxicity(F.col("text"), model).alias("score")).collect()}
    assert all((got[i] >= TOXIC_SCORE) == bool(label) for i, _, label in rows if i >= 300)
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("river " * 50_000,), ("you Blorgface!",)], "text string")
    scores = [r[0] for r in odd.select(toxicity(F.col("text"), model)).collect()]
    assert scores[:4] == [0, 0, 0, 0] and 0.7 <= scores[4] <= 1


def test_without_labels_nothing_scores(spark):
    docs = spark.createDataFrame([(1, "some text")], "id long, text string")
    model = train(docs, spark.createDataFrame([], "id long, label int"))
    assert docs.select(toxicity(F.col("text"), model)).first()[0] == 0


def test_threshold_balances_precision_and_recall():
    share = np.array([0.0, 0.0, 0.01, 0.05, 0.05, 0.2, 0.3])
    assert best_threshold(share, np.array([0, 0, 0, 1, 0, 1, 1])) == 0.05
    assert best_threshold(np.zeros(3), np.array([0, 1, 0])) == 1.0
