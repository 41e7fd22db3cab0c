import random

import pytest
from pyspark.sql import functions as F

from postmart.llm import quality, queries


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, and the same prose shouted or full of symbols."""
    rng = random.Random(1)
    syllables = ["ta", "ri", "mo", "len", "su", "ka"]
    rows = []
    for number in range(400):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        good = number % 4 > 0
        rows.append((number, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_classifier_separates_held_out_documents(corpus):
    weights = quality.train(corpus.drop("quality"), corpus.drop("text"))
    scored = corpus.where(quality.is_held_out(F.col("doc_id"))).withColumn("score", quality.scorer(weights)(F.col("text"))).collect()
    assert len(scored) > 40
    assert all((r.score >= 0.5) == bool(r.quality) for r in scored)


def test_odd_texts_get_a_score_and_no_labels_mean_one_half(spark, corpus):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "w" * 100_000), (5, "é")], "doc_id long, text string")
    labels = corpus.drop("text")
    known = {r[0]: r[1] for r in odd.select("doc_id", quality.scorer(quality.train(corpus, labels))(F.col("text"))).collect()}
    assert known[1] == known[2] == known[3] and all(0 <= v <= 1 for v in known.values())
    unknown = quality.train(corpus, labels.where("false"))
    assert {r[0] for r in odd.select(quality.scorer(unknown)(F.col("text"))).collect()} == {0.5}


def test_score_depends_on_the_text_alone(spark, small):
    scored = queries.score_quality(spark, small)
    truth = spark.read.parquet(f"{small}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    held = scored.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert held[1] > 30 and held[0] > 0.9
