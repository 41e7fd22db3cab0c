import random

import pytest

from postmart.llm import line_runs


def brute_force(documents, min_words):
    """Every run of lines with enough words, against every earlier place."""
    seqs = {d: [(k, line.strip(" ")) for k, line in enumerate((t or "").split("\n")) if line.strip(" ")] for d, t in documents}
    seen, gone = set(), {d: set() for d, _ in documents}
    for d in sorted(seqs):
        lines = seqs[d]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[i:j])
                if sum(line.count(" ") + 1 for line in run) >= min_words:
                    if run in seen:
                        gone[d].update(k for k, _ in lines[i:j])
                    seen.add(run)
        for (before, _), (after, _) in zip(lines, lines[1:]):  # blank lines between two that go
            if {before, after} <= gone[d]:
                gone[d].update(range(before, after))
    return {d: None if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone[d])
            for d, t in documents}


@pytest.mark.parametrize("seed,min_words", [(0, 1), (1, 3), (2, 5), (3, 8)])
def test_equals_brute_force(spark, seed, min_words):
    rng = random.Random(seed)
    stock = ["a", "b", "c d", "e f g", "", "h i j k", "  ", "l"]
    documents = [(n, "\n".join(rng.choices(stock, k=rng.randint(0, 14)))) for n in range(40)]
    documents += [(40, None), (41, "a\n" * 30), (42, documents[3][1])]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(df, min_words).collect()}
    assert got == brute_force(documents, min_words)


def test_odd_rows_and_columns(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(None, long, 1), (1, long, 2), (1, long, 3), (2, f"{long}\nown line", 4), (3, None, 5), (4, "", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, removed_lines int").withColumnRenamed("removed_lines", "name")
    got = {r.name: (r.text, r.removed_lines) for r in line_runs.remove_repeated_runs(df).collect()}
    assert got == {1: (long, 0), 2: ("", 1), 3: ("", 1), 4: ("own line", 1), 5: (None, 0), 6: ("", 0)}
    assert line_runs.remove_repeated_runs(df.limit(0)).count() == 0
