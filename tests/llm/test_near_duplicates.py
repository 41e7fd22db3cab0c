import random
import re

import pyarrow as pa

from postmart.llm import near_duplicates as nd


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def brute_force(rows, size, percent):
    sets, parent = {d: shingles(t, size) for d, t in rows}, {d: d for d, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d)) for d in sets}


def test_shingle_sets_of_odd_texts():
    texts = [None, "", " ", "one", "One two", "a b c", "a b c a b c", "é  É\tx", "a b"]
    hashes, bounds = nd.shingle_sets(pa.array(texts), 3)
    assert [b - a for a, b in zip(bounds[:-1], bounds[1:])] == [len(shingles(t, 3)) for t in texts]


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(2000)]
    rows = [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, "one two"), (205, " ")]
    base = rng.choices(vocabulary, k=150)
    for n in range(120):  # copies of one text, each with a few words of its own, link through their original
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = f"n{n}"
        rows.append((n, " ".join(copy)))
    for n in range(300, 360):  # texts that share a long passage but are no copies
        rows.append((n, " ".join(base[:60] + rng.choices(vocabulary, k=rng.randint(5, 60)))))
    rng.shuffle(rows)
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 3, 85)


def test_rows_without_id_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "x"), (4, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in nd.near_duplicates(df).collect()))) == ["4", "4", "4", "None"]
    assert nd.near_duplicates(df.limit(0)).count() == 0
