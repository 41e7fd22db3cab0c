"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

``encode`` and ``decode`` make column functions. Token ids travel as one
binary value per row, little-endian unsigned 32-bit integers, which Spark can
measure and hash without unpacking. Long texts are cut before encoding, only at
places that no match of the split pattern can cross, so the ids are those of
the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts above this many characters are encoded in pieces of about this size.
PIECE_CHARS = 1 << 16

# A single blank between two non-blank characters always starts a new match.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=4)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as f:
        pairs = (line.split() for line in f if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe places into pieces of at least ``size`` characters, but for the last."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(rank_file: str) -> Callable[[Column], Column]:
    """A function from a text column to the column of its packed token ids.

    Text that looks like a special token is ordinary text. NULL and empty texts
    have no ids (an empty binary value). The rank file must be readable under
    the same path on every executor.
    """

    @F.arrow_udf("binary")
    def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(rank_file)
        for batch in texts:
            yield pa.array([
                b"".join(np.array(encoding.encode_ordinary(piece), dtype="<u4").tobytes()
                         for piece in pieces(text.as_py() or ""))
                for text in batch], pa.binary())

    return token_ids


def decode(rank_file: str) -> Callable[[Column], Column]:
    """A function from a column of packed token ids to the column of the bytes they stand for.

    The bytes need not be whole UTF-8 characters, since a token may end inside
    one. NULL has no bytes (an empty binary value).
    """

    @F.arrow_udf("binary")
    def token_bytes(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(rank_file)
        for batch in ids:
            yield pa.array([encoding.decode_bytes(np.frombuffer(row.as_py() or b"", dtype="<u4").tolist())
                            for row in batch], pa.binary())

    return token_bytes


def token_count(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
