import random
from collections import Counter

from postmart.llm import repeated_text as r


def brute_force(rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[k:k + r.LENGTH] for _, t in texts for k in range(len(t) - r.LENGTH + 1))
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - r.LENGTH + 1):
            if seen[t[k:k + r.LENGTH]] > 1:
                gone[k:k + r.LENGTH] = b"\1" * r.LENGTH
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out.append((d, bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return sorted(out, key=str)


def test_merge_of_front_coded_runs():
    rng = random.Random(0)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    merged = list(r.merge_runs([r.front_code(run) for run in runs]))
    strings = [text for _, _, text in merged]
    assert strings == sorted(sum(runs, []))
    assert [n for _, n, _ in merged] == [r.common_prefix(a, b, 0) for a, b in zip([b"", *strings], strings)]


def test_equals_brute_force(spark):
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choices("abcdé fgh", k=n))

    shared = [prose(900), prose(420), prose(401), prose(399)]
    rows = [(n, prose(rng.randint(0, 700)) + "".join(p[rng.randint(0, 60):] + prose(rng.randint(0, 300))
                                                      for p in rng.sample(shared, 2))) for n in range(40)]
    rows += [(50, None), (51, ""), (52, rows[3][1]), (3, rows[3][1]), (None, prose(500)), (53, "x" * 3000),
             (54, "ab" * 250), (55, "x" * 398), (56, shared[0]), (57, prose(200) + shared[1][:400])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)
                   for row in r.remove_repeats(df).collect()), key=str) == brute_force(rows)
    assert r.remove_repeats(df.limit(0)).count() == 0
