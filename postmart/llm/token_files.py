"""Tokenized corpora in fixed-width binary files.

Every id takes the fewest bits that hold the vocabulary. A file holds the ids
of consecutive documents in blocks of a fixed number of ids, each packed least
significant bit first, then an index: the offset of every block, and the id and
end position of every document. Any range of ids is read by seeking to its
blocks and unpacking them with numpy.

    magic | blocks … | index (offsets, document ids, ends) | index position, counts, width
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.llm.storage import new_file, open_folder, stored
from postmart.session import new_work_dir

MAGIC = b"TOKBITS1"
_TAIL = struct.Struct("<QQQQQ")  # index position, blocks, documents, ids, bits per id

#: Ids in a block.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000
#: Stands for a missing document id in a file; ids in order begin with it.
NO_DOCUMENT = -1 << 63

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Letters and the punctuation after them. An apostrophe may begin a token of its own, as in "it's".
_LETTERS_AND_END = re.compile(_LETTERS.pattern.join("()") + r"([!-&(-/:-@\[-`{-~]*)")


def bits_for(vocabulary: int) -> int:
    """Fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Unsigned ids in ``width`` bits each, least significant bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data`` as unsigned 32-bit integers."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    weights = np.left_shift(np.uint32(1), np.arange(width, dtype=np.uint32))
    return (bits.reshape(count, width) * weights).sum(axis=1, dtype=np.uint32).astype("<u4")


class Writer:
    """Writes one file; ``add`` takes the documents in order."""

    def __init__(self, out, width: int, block_ids: int = BLOCK_IDS):
        self.out, self.width, self.block_ids = out, width, block_ids
        self.waiting, self.n_waiting, self.total = [], 0, 0
        self.offsets, self.documents, self.ends = [], [], []
        self.at = out.write(MAGIC)

    def add(self, document: int, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        self.documents.append(document)
        self.ends.append(self.total)
        if self.n_waiting >= self.block_ids:
            self._flush(self.n_waiting - self.n_waiting % self.block_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for start in range(0, count, self.block_ids):
            self.offsets.append(self.at)
            self.at += self.out.write(pack(ids[start:min(start + self.block_ids, count)], self.width))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        for values in (self.offsets, self.documents, self.ends):
            self.out.write(np.array(values, "<i8").tobytes())
        self.out.write(_TAIL.pack(self.at, len(self.offsets), len(self.documents), self.total, self.width))


class Reader:
    """Random access to one file."""

    def __init__(self, source, block_ids: int = BLOCK_IDS):
        self.source, self.block_ids = source, block_ids
        source.seek(source.size() - _TAIL.size)
        self.end, blocks, documents, self.total, self.width = _TAIL.unpack(source.read(_TAIL.size))
        source.seek(self.end)
        index = np.frombuffer(source.read(8 * (blocks + 2 * documents)), "<i8")
        self.offsets, self.documents, self.ends = np.split(index, [blocks, blocks + documents])
        self.starts = np.concatenate([[0], self.ends[:-1]]) if documents else self.ends

    def block(self, number: int) -> np.ndarray:
        last = number + 1 == len(self.offsets)
        stop = self.end if last else int(self.offsets[number + 1])
        count = self.total - number * self.block_ids if last else self.block_ids
        self.source.seek(int(self.offsets[number]))
        return unpack(self.source.read(stop - int(self.offsets[number])), count, self.width)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the file."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        found = np.concatenate([self.block(number) for number in range(first, last + 1)])
        return found[start - first * self.block_ids:stop - first * self.block_ids]

    def each(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document, start, ids) of every document, reading each block once."""
        number, held, at = 0, np.empty(0, "<u4"), 0
        for document, start, stop in zip(self.documents.tolist(), self.starts.tolist(), self.ends.tolist()):
            parts = [held[start - at:]]
            while at + len(held) < stop:
                at += len(held)
                held, number = self.block(number), number + 1
                parts.append(held)
            ids = np.concatenate(parts)[:stop - start] if len(parts) > 1 else parts[0][:stop - start]
            yield document, start, ids


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word goes through the tokenizer once and is remembered. Latin letters,
    also when punctuation follows them, go to its model directly, in lower case and as its
    pre-tokenizer spells them, since its normalizer does nothing else to them. Only for
    tokenizers that lower-case, drop white space and split letters from punctuation.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = bits_for(self.tokenizer.get_vocab_size())
        self.packed = [number.to_bytes(4, "little") for number in range(self.tokenizer.get_vocab_size())]
        self.spelling = {ord(letter): self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                         for letter in map(chr, range(256)) if _LETTERS.fullmatch(letter)}
        self.known: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        known, packed, tokenize = self.known, self.packed, self.tokenizer.model.tokenize
        others = []
        for word in words:
            if not (found := _LETTERS_AND_END.fullmatch(word)):
                others.append(word)
                continue
            letters, end = found.groups()
            letters = letters.lower()
            if (ids := known.get(letters)) is None:
                spelled = letters if letters.isascii() else letters.translate(self.spelling)
                ids = known[letters] = b"".join([packed[token.id] for token in tokenize(spelled)])
            if end:
                if end not in known:
                    self._learn_whole([end])
                ids += known[end]
            known[word] = ids
        self._learn_whole(others)

    def _learn_whole(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split) if split else set()
        if missing := words.difference(self.known):
            self._learn(missing)
        ids_of = {word: self.known[word] for word in words}.__getitem__  # far smaller than all known words, so faster
        return [np.frombuffer(b"".join(map(ids_of, row)), "<u4") for row in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(df: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> DataFrame:
    """Write the corpus in ascending document order; returns one row per file.

    Columns: ``number`` (files in order), ``path``, ``n_docs``, ``n_ids``.
    Documents are dealt to files by ranges of their id, so each file is one
    task's work. ``end_id`` closes every document; NULL texts are empty ones.
    Documents without an id come first. A file counts only
    once its row is in the returned table: what a lost task leaves is unread.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "token-files")
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], "<u4")
        system, path = new_file(folder, f"{uuid.uuid4().hex}.tok")
        with system.open_output_stream(path) as out:
            writer = Writer(out, encoder.width)
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    texts = [text or "" for text in part.column(1).to_pylist()]
                    for document, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                        writer.add(NO_DOCUMENT if document is None else document, np.concatenate([ids, end]))
            writer.close()
        yield pa.RecordBatch.from_pydict({"number": [TaskContext.get().partitionId()], "path": [path],
                                          "n_docs": [len(writer.documents)], "n_ids": [writer.total]})

    ordered = (df.select(F.col(id_col).cast("long"), F.col(text_col))
               .repartitionByRange(files, id_col).sortWithinPartitions(id_col))
    manifest = ordered.mapInArrow(write, "number long, path string, n_docs long, n_ids long")
    return stored(manifest.withColumn("folder", F.lit(folder)), "token-manifest")


def read_token_files(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (ids of all documents before it) and packed ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))  # one row per file
    spread = placed.repartitionByRange(max(1, manifest.count()), "number")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, _ = open_folder(row["folder"])
                with system.open_input_file(row["path"]) as source:
                    rows: list[tuple] = []
                    for document, start, ids in Reader(source).each():
                        rows.append((None if document == NO_DOCUMENT else document, row["base"] + start, ids.tobytes()))
                        if len(rows) == 1000:
                            yield _batch(rows)
                            rows = []
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.binary())], names=[id_col, "start", "ids"])

    return spread.mapInArrow(read, f"`{id_col}` long, start long, ids binary")
