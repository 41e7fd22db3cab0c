"""Removal of long repeated strings by sorting suffixes.

Rule: every byte goes that is covered by a string of LENGTH bytes which also starts
anywhere else, in the same document or in another. Overlaps count.

Only some suffixes need sorting. Each string of LENGTH bytes has an anchor: among the
GRAM-byte strings in it, the first with the least hash. Equal strings have equal
anchors at equal places, so a repeat shows as two anchors with the same bytes around
them. Anchors whose GRAM bytes occur once are left out at once, by counting hashes.

The suffixes from the other anchors are merge sorted: every task sorts its own and
sends them as front-coded runs, where each suffix omits what it shares with the one
before. A loser tree merges the runs; it knows how much each candidate shares with the
last suffix it put out, and compares only what lies beyond. The common prefixes come
out with the order, and together with the bytes before the anchors they tell which
strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.storage import stored
from postmart.llm.words import powers, chunks, mix, text_bytes

LENGTH = 400
#: Strings of LENGTH bytes hold WINDOW strings of GRAM bytes; the window is a power of two.
WINDOW = 256
GRAM = LENGTH - WINDOW + 1
#: Suffixes merged in one task.
PART_SUFFIXES = 40_000

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of the texts in ``data``: text, place, hash, and the first and last start of the strings they stand for."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return {name: np.empty(0, np.int64) for name in ("text", "at", "gram", "first", "last")}
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[:len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < WINDOW:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[:count]
    text = np.searchsorted(offsets, np.arange(count), "right") - 1
    start = np.flatnonzero(np.arange(count) + LENGTH <= offsets[text + 1])  # strings within one text
    anchor, text = anchor[start], text[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(start))[:len(firsts)] - 1
    return {"text": text[firsts], "at": anchor[firsts], "gram": grams[anchor[firsts]].view(np.int64),
            "first": start[firsts], "last": start[lasts]}


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    step = 8
    while a[low:low + step] == b[low:low + step]:
        low += step
        step *= 2
    high = min(high, low + step)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """(bytes shared with the string before, the rest) of each of the sorted strings."""
    shared = [common_prefix(a, b, 0) for a, b in zip([b"", *ordered], ordered)]
    return shared, [text[n:] for text, n in zip(ordered, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs: (run, bytes shared with the string put out before, string) in order."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, b"", -1)  # an exhausted run: shares nothing and loses to all
    position, last = [0] * len(runs), [b""] * len(runs)

    def pull(run: int) -> tuple[int, bytes, int]:
        if run >= len(runs) or position[run] == len(runs[run][0]):
            return done
        shared, rest = runs[run][0][position[run]], runs[run][1][position[run]]
        position[run] += 1
        last[run] = last[run][:shared] + rest
        return shared, last[run], run

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """(winner, loser); both know what they share with the last winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        shared = common_prefix(a[1], b[1], a[0])
        if a[1][shared:shared + 1] <= b[1][shared:shared + 1]:
            return a, (shared, b[1], b[2])
        return b, (shared, a[1], a[2])

    losers: list[tuple] = [done] * size
    round_ = [pull(run) for run in range(size)]
    level = size
    while level > 1:
        level //= 2
        matches = [play(round_[2 * k], round_[2 * k + 1]) for k in range(level)]
        for k, (_, loser) in enumerate(matches):
            losers[level + k] = loser
        round_ = [winner for winner, _ in matches]
    winner = round_[0]
    while winner[0] >= 0:
        yield winner[2], winner[0], winner[1]
        node, winner = (winner[2] + size) // 2, pull(winner[2])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_starts(shared: np.ndarray, before: list[bytes], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the least and greatest distance before the anchor at which a repeated string starts.

    ``before`` holds the bytes before each anchor, nearest first; strings start ``low``
    to ``high`` bytes before it. Without a repeat the greatest distance is -1.
    """
    count = len(shared)
    nearest, farthest = np.full(count, WINDOW), np.full(count, -1)
    table = np.frombuffer(b"".join(text.ljust(WINDOW, b"\0") for text in before), np.uint8).reshape(count, WINDOW)
    context = np.zeros(count, np.uint64)
    for distance in range(WINDOW):
        if distance:
            context = mix(context + _BYTES[table[:, distance - 1]])
        block = np.cumsum(shared < LENGTH - distance).astype(np.uint64)
        rows = np.flatnonzero((low <= distance) & (distance <= high))
        keys = mix(context[rows] + block[rows] * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        hit = np.zeros(len(rows), bool)
        hit[order[1:]] |= same
        hit[order[:-1]] |= same
        rows = rows[hit]
        nearest[rows] = np.minimum(nearest[rows], distance)
        farthest[rows] = distance
    return nearest, farthest


def _spans(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """(key, first, last): stretches that repeat in ``texts`` (doc_id, key, text), each text taken once."""
    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in chunks(batch.column(1)):
                found = pd.DataFrame(anchors(*text_bytes(part))).groupby(["text", "gram"]).size().reset_index(name="times")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)).take(pa.array(found["text"], pa.int64())),
                     pa.array(found["gram"], pa.int64()), pa.array(found["times"], pa.int64())], names=["key", "gram", "times"])
                first += len(part)

    grams = texts.select("key", "text").mapInArrow(list_grams, "key binary, gram long, times long")
    repeated = stored(grams.groupBy("gram").agg(  # in different texts, or several times in one
        F.count("*").alias("count"), F.min("key").alias("low"), F.max("key").alias("high"), F.max("times").alias("times"))
        .where("low < high OR times > 1").select("gram", "count"), "repeated-grams")
    total = repeated.agg(F.sum("count")).first()[0] or 0
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PART_SUFFIXES + 1)
    wanted = stored(grams.join(repeated.select("gram"), "gram").groupBy("key").agg(F.collect_set("gram").alias("grams")),
                    "repeated-anchors")

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in chunks(batch.column(1)):
                data, offsets = text_bytes(part)
                found = pd.DataFrame(anchors(data, offsets))
                lists = batch.column(2).slice(first, len(part))
                pairs = pd.DataFrame({"text": np.repeat(np.arange(len(part)), np.diff(lists.offsets)),
                                      "gram": lists.flatten().to_numpy()})
                found, raw = found.merge(pairs, on=["text", "gram"]), data.tobytes()
                keys = batch.column(0).slice(first, len(part)).to_pylist()
                found["suffix"] = [raw[a:b + LENGTH] for a, b in zip(found["at"], found["last"])]
                found["part"] = found["gram"] % parts
                for number, run in found.groupby("part"):
                    run = run.sort_values("suffix")
                    shared, rest = front_code(run["suffix"].tolist())
                    start = offsets[run["text"]]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([number], pa.int64()), "shared": [shared], "rest": [rest],
                        "before": [[raw[a:b][::-1] for a, b in zip(run["first"], run["at"])]],
                        "key": [[keys[k] for k in run["text"]]], "at": [(run["at"] - start).tolist()],
                        "low": [(run["at"] - run["last"]).tolist()], "high": [(run["at"] - run["first"]).tolist()]})
                first += len(part)

    def merge(runs: pa.Table) -> pa.Table:
        columns = {name: runs[name].to_pylist() for name in runs.column_names}
        places, shared = [0] * runs.num_rows, []
        fields: dict[str, list] = {name: [] for name in ("before", "key", "at", "low", "high")}
        for run, common, _ in merge_runs(list(zip(columns["shared"], columns["rest"]))):
            shared.append(common)
            for name, values in fields.items():
                values.append(columns[name][run][places[run]])
            places[run] += 1
        nearest, farthest = repeated_starts(np.array(shared), fields["before"], np.array(fields["low"]), np.array(fields["high"]))
        hit, at = np.flatnonzero(farthest >= 0), np.array(fields["at"])
        return pa.table({"key": pa.array([fields["key"][k] for k in hit], pa.binary()),
                         "first": pa.array(at[hit] - farthest[hit], pa.int64()),
                         "last": pa.array(at[hit] - nearest[hit] + LENGTH, pa.int64())})

    once = F.col("_copies").isNull() | F.col("doc_id").eqNullSafe(F.col("_first"))
    runs = texts.join(wanted.join(copies, "key", "left"), "key").where(once).select("key", "text", "grams").mapInArrow(
        sort_runs, "part long, shared array<long>, rest array<binary>, before array<binary>, key array<binary>, "
                   "at array<long>, low array<long>, high array<long>")
    return runs.repartition(parts, "part").groupBy("part").applyInArrow(merge, "key binary, first long, last long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes and may be cut inside a character. NULL is empty. Rows that
    repeat are documents of their own, so long ones lose all their text.
    """
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.unhex(F.md5("text")))
    long = keyed.where(F.octet_length("text") >= LENGTH)
    # Texts that occur more than once repeat as a whole; one of their rows stands for them in the search.
    copies = stored(long.groupBy("key").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_copies"))
                    .where("_copies > 1"), "copied-texts")
    spans = _spans(long, copies).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans_, copied in zip(*(column.to_pylist() for column in batch.columns[1:])):
                data, kept, at, n_spans = text.encode(), [], 0, 0
                end = -1
                for span in [{"first": 0, "last": len(data)}] if copied else spans_ or []:
                    if span["first"] > end:
                        n_spans += 1
                        kept.append(data[at:span["first"]])
                    end = max(end, span["last"])
                    at = end
                kept.append(data[at:])
                kept = b"".join(kept)
                rows.append((kept, len(data), len(data) - len(kept), n_spans))
            kept, *numbers = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()),
                                              *[pa.array(values, pa.int64()) for values in numbers]],
                                             names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    # The spans grow with the corpus, so they are never broadcast.
    decided = spans.join(copies.select("key", F.lit(True).alias("copied")), "key", "full").hint("merge")
    return keyed.join(decided, "key", "left").select("doc_id", "text", "spans", "copied").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
