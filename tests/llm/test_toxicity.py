import math
import random

import pytest
from pyspark.sql import functions as F

from postmart.llm import queries, toxicity
from postmart.llm.quality import is_held_out


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; every fourth text also holds made-up insults, one of them with many endings."""
    rng = random.Random(2)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "ve", "dor"]
    rows = []
    for number in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 90))]
        toxic = number % 4 == 0
        for place in range(0, len(words) if toxic else 0, 15):
            words[place] = rng.choice(["Blurgh!", "zonkwit" + rng.choice(syllables) + rng.choice(syllables)])
        rows.append((number, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, word string")


def test_held_out_insults_are_found_and_prose_is_left_alone(corpus):
    scored = toxicity.score(corpus.drop("toxic"), corpus.drop("text")).where(is_held_out(F.col("doc_id")))
    found = scored.join(corpus, "doc_id").collect()
    assert len(found) > 80 and all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_class_counts_equal_counting_in_python(corpus):
    labels = toxicity.training_labels(corpus)
    learned = {r.doc_id for r in labels.collect()}
    after = {}
    for row in corpus.collect():
        words = [w for w in "".join(c if c.isalnum() else " " for c in row.text.lower()).split(" ") if w]
        for before, word in zip([None, *words], words):
            if row.doc_id in learned:
                after.setdefault(word, (set(), set()))[1 - row.toxic].add(before)
    expected = {word: tuple(map(len, sets)) for word, sets in after.items()}
    assert {r.word: (r.toxic, r.ordinary) for r in toxicity.class_counts(corpus.drop("toxic"), labels).collect()} == expected


def test_weights_equal_the_formula(spark):
    counts = spark.createDataFrame([("rude", 30, 0), ("the", 400, 4000), ("rare", 2, 0)],
                                   "word string, toxic long, ordinary long")
    found = {r.expression: r.weight for r in toxicity.expression_weights(counts).collect()}
    shared = 0.75 * 30 / 4432
    weight = math.log(((30 - 0.75 + 3 * shared) / 432) / (shared / 4000))
    assert found == {"rude": pytest.approx(weight), "rude ": pytest.approx(weight)}


def test_large_tables_of_weights_are_joined_with_the_same_result(spark, corpus):
    texts = corpus.select("doc_id", "text").union(spark.createDataFrame(
        [(7, None), (7, None), (None, "Éclairs; zonkwitéx"), (8, "x" * 50_000)], "doc_id long, text string"))
    weights = spark.createDataFrame([("zonk", 3.0), ("zonkwitta", 4.0), ("ta ", -1.0), ("lensu", 0.5), ("écla", 1.0)],
                                    "expression string, weight double")
    sent = toxicity.sent_evidence(texts, {r.expression: r.weight for r in weights.collect()}).collect()
    joined = toxicity.joined_evidence(texts, weights).collect()
    by_row = [sorted((r.doc_id is None, r.doc_id, round(r.evidence, 9)) for r in rows) for rows in (sent, joined)]
    assert by_row[0] == by_row[1] and len({r.evidence for r in sent}) > 100


def test_odd_rows_have_defined_scores(spark, corpus):
    labels = corpus.drop("text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "?! \n"), (None, "blurgh " * 3), (-4, "blurgh"), (-4, "blurgh"),
                                 (-5, "blurgh " * 50_000)], "doc_id long, text string")
    found = toxicity.score(corpus.select("doc_id", "text").union(odd), labels).where("doc_id is null or doc_id < 0").collect()
    scores = sorted(((r.doc_id or 0, r.score) for r in found))
    assert [n for n, _ in scores] == [-5, -4, -4, -3, -2, -1, 0]
    assert [s for _, s in scores[3:6]] == [0, 0, 0] and all(0.5 < s <= 1 for _, s in scores[:3] + scores[6:])
    assert {r.score for r in toxicity.score(odd, labels.where("false")).collect()} == {0.0}
    assert toxicity.score(odd.where("false"), labels).count() == 0


def test_every_document_gets_one_score(spark, small):
    scored = queries.score_toxicity(spark, small)
    truth = spark.read.parquet(f"{small}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    right = scored.join(truth, "doc_id").groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert all(share > 0.9 for _, share in right if _ is not None)
    assert scored.count() == spark.read.parquet(f"{small}/documents.parquet").count()
