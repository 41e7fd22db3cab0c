import numpy as np

from postmart.llm import nearest as n
from postmart.llm import queries

SCHEMA = "vec_id long, embedding array<float>"


def recall(got, vectors, k):
    matrix, ids = np.array([v for _, v in vectors], np.float32).astype(float), np.array([i for i, _ in vectors])
    hits = total = 0
    for query in {r.query_id for r in got}:
        scores = matrix @ matrix[ids.tolist().index(query)]
        scores[ids == query] = -np.inf
        true = set(ids[np.lexsort((ids, -scores))][:k].tolist())
        hits, total = hits + len(true & {r.vec_id for r in got if r.query_id == query}), total + len(true)
    return hits / total


def test_recall_with_vectors_of_different_length(spark, monkeypatch):
    monkeypatch.setattr(n, "LEAF_ROWS", 50)
    monkeypatch.setattr(n, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + 0.4 * rng.normal(size=8)).tolist()) for i in range(1500)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = n.nearest(df, df.where("vec_id % 20 = 0"), 10).collect()
    assert len(got) == 75 * 10 and recall(got, rows, 10) >= 0.9


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [1.0, None]), (8, []), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in n.nearest(df, df.where("vec_id IN (1, 2, 4)")).collect())
    assert got == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (2, 1, 3, 4.0), (2, 2, 1, 2.0)]
    assert n.nearest(df.limit(0), df).count() == 0


def test_small_clusters_still_give_enough_neighbours(spark, monkeypatch):
    monkeypatch.setattr(n, "LEAF_ROWS", 10)
    rng = np.random.default_rng(2)
    rows = [(i, ((i % 40 + 1) * np.eye(40)[i % 40] + 0.01 * rng.normal(size=40)).tolist()) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert n.nearest(df, df.where("vec_id < 40"), 20).count() == 40 * 20


def test_copies_are_ranked_by_id(spark):
    vector = np.random.default_rng(3).normal(size=37).tolist()
    df = spark.createDataFrame([(i, vector) for i in range(301)], SCHEMA)
    got = n.nearest(df, df.where("vec_id IN (3, 300)"), 5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 4, 5, 0, 1, 2, 3, 4]


def test_embeddings_query(spark, small):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    got = queries.find_nearest_vectors(spark, small).collect()
    assert {r.query_id for r in got} == {i for i, _ in rows if i % 20 == 0}
    assert recall(got, rows, 20) >= 0.9
