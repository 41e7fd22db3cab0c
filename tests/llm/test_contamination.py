import random
import re
from itertools import combinations

from postmart.llm import contamination as c
from postmart.llm import queries


def words(text):
    return [w for w in re.split(r"[^\w]+", (text or "").lower()) if w]


def brute_force(documents, items):
    found = set()
    for d, text in documents:
        have = words(text)
        for i, passage in items:
            want = words(passage)
            if not want:
                continue
            width = min(c.WINDOW, len(want))
            for shift in range(-len(want), len(have)):
                same = [0 <= k + shift < len(have) and have[k + shift] == w for k, w in enumerate(want)]
                inside = [k for k in range(len(want) - width + 1) if 0 <= k + shift and k + width + shift <= len(have)]
                if any(100 * sum(same[k:k + width]) >= c.MIN_EQUAL * width for k in inside):
                    found.add((d, i))
    return found


def test_mask_survives_any_two_replaced_words():
    for gone in combinations(range(c.WINDOW), 2):
        assert any(not {at + step for step in c.MASK} & set(gone) for at in range(c.WINDOW - c.MASK[-1]))


def test_equals_brute_force_with_replaced_words(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.choice([5, 13, 20, 40])))) for n in range(12)] + [(99, None), (98, "")]
    documents = [(200, None), (201, ""), (202, "short")]
    for n in range(60):
        body = rng.choices(vocabulary, k=rng.randint(0, 50))
        passage = words(rng.choice(items)[1])
        start = rng.randint(0, len(passage) // 2)
        passage = passage[start:]
        for _ in range(rng.randint(0, 6)):
            if passage:
                passage[rng.randrange(len(passage))] = "changed"
        documents.append((n, ", ".join(body[:20] + [w.upper() for w in passage] + body[20:])))
    got = c.find_overlaps(spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute_force(documents, items)
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 15


def test_short_items_equal_brute_force(spark):
    """Items of 1 to 12 words, each with up to three words replaced, at the start, inside and at the end of documents."""
    rng = random.Random(5)
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 13)]
    documents = []
    for n, passage in items:
        for gone in [g for size in range(4) for g in combinations(range(n), size)]:
            changed = ["changed" if k in gone else w for k, w in enumerate(words(passage))]
            documents.append((len(documents), " ".join(["a"] * rng.randint(0, 2) + changed + ["z"] * rng.randint(0, 2))))
    got = c.find_overlaps(spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = brute_force(documents, items)
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert {i for _, i in expected} == set(range(1, 13))


def test_place_of_the_overlap_and_odd_rows(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    documents = spark.createDataFrame([(1, f"one two {passage} end", "x"), (1, f"one two {passage} end", "x"),
                                       (None, passage, "y"), (3, "clean " * 40, "z")], "doc_id long, text string, item string")
    items = spark.createDataFrame([(7, passage), (8, passage.upper()), (None, "q " * 10)], "item_id long, text string")
    got = sorted(tuple(r) for r in c.find_overlaps(documents, items).na.fill(-1).collect())
    assert got == [(-1, 7, 0, 20, 13), (-1, 8, 0, 20, 13), (1, 7, 2, 20, 13), (1, 8, 2, 20, 13)]
    assert c.find_overlaps(documents, items.limit(0)).count() == 0 == c.find_overlaps(documents.limit(0), items).count()


def test_planted_passages_of_the_corpus(spark, small):
    documents, items = (spark.read.parquet(f"{small}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    whole = {d.doc_id for d in documents for i in items if i.text in d.text}
    assert whole == {r.doc_id for r in queries.find_benchmark_passages(spark, small).collect()} and whole
