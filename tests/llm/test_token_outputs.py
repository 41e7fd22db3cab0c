import base64
import hashlib
import io
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmart.llm import byte_bpe, queries, token_files

TEXTS = [None, "", " ", "Plain words, twice. Plain words, twice.", "it's  THEY'LL\n\n\ttabs", "naïve Ångström é ΣΑΣ İ",
         "<|endoftext|> is text", "a.b,c. 12,5 end..", "日本語 のテキスト 🙂", "x" * 5000, "no-break space", "one " * 40000,
         " line\x1cfile", "Plain words, twice. Plain words, twice."]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_encoding_equals_the_library_on_whole_texts(texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    whole = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = texts.withColumn("ids", byte_bpe.encode(path)(F.col("text"))) \
        .withColumn("back", byte_bpe.decode(path)(F.col("ids"))).collect()
    for row in out:
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_long_texts_are_cut_only_where_no_match_crosses():
    text = "word  two\n three " * 50
    parts = list(byte_bpe.pieces(text, 40))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0] == " " and p[1] != " " for p in parts[1:])
    assert list(byte_bpe.pieces("y" * 100, 10)) == ["y" * 100]


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype("<u4")
    data = token_files.pack(ids, width)
    assert len(data) == -(-1001 * width // 8)
    assert (token_files.unpack(data, 1001, width) == ids).all()


def test_any_range_of_a_file_can_be_read():
    class Bytes(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    rng, out = np.random.default_rng(0), Bytes()
    documents = [rng.integers(0, 1 << 13, n).astype("<u4") for n in (0, 5, 64, 200, 0, 1, 63)]
    writer = token_files.Writer(out, 13, block_ids=64)
    for number, ids in enumerate(documents):
        writer.add(number, ids)
    writer.close()
    reader, everything = token_files.Reader(out, block_ids=64), np.concatenate(documents)
    assert [(d, ids.tolist()) for d, _, ids in reader.each()] == [(n, ids.tolist()) for n, ids in enumerate(documents)]
    for start, stop in ((0, 333), (63, 65), (130, 130), (332, 333), (64, 128)):
        assert (reader.ids(start, stop) == everything[start:stop]).all()


def test_token_files_hold_the_library_ids_in_document_order(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    got = token_files.read_token_files(token_files.write_token_files(texts, path, 1, files=4)).orderBy("start").collect()
    assert [r.doc_id for r in got] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(got, TEXTS):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.start == start
        start += len(expected)


def test_words_learned_together_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    words = ["Éclair", "straße", "ÇA", "ﬁ", "İx", "don", "Unbelievably", "ªº", "µm", "w" * 300, "日本", "été,", "e\u0301te\u0301"]
    assert [ids.tolist() for ids in encoder.encode([" ".join(words), *words])] == [
        plain.encode(text, add_special_tokens=False).ids for text in (" ".join(words), *words)]


def test_words_of_letters_need_only_the_model(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    encoder.encode([". ,*** _` end's"])  # punctuation is learned once
    monkeypatch.setattr(encoder, "_learn_whole", lambda words: None if not words else pytest.fail(f"went through the whole tokenizer: {words}"))
    text = "Überraschung. ÇA,*** Éclair_` straße Unbelievably. plain"
    assert [ids.tolist() for ids in encoder.encode([text])] == [plain.encode(text, add_special_tokens=False).ids]


def test_missing_and_negative_document_ids_stay_apart(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(-1, "a"), (None, "b"), (3, None)], "doc_id long, text string")
    got = token_files.read_token_files(token_files.write_token_files(odd, path, 1, files=2)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -1, 3]


def test_empty_table_makes_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_files.read_token_files(token_files.write_token_files(none, path, 1)).count() == 0


def test_queries_over_the_corpus(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    coded = {r.doc_id: r for r in queries.encode_and_decode(spark, tiny).collect()}
    files = queries.write_and_read_token_files(spark, tiny).orderBy("doc_id").collect()
    assert coded.keys() == texts.keys() == {r.doc_id for r in files}
    for number, text in texts.items():
        assert coded[number].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert [r.start for r in files] == [0, *np.cumsum([r.n_tokens for r in files])[:-1].tolist()]
    assert zlib.crc32(np.array([1], "<u4").tobytes()) not in {r.ids_crc32 for r in files if texts[r.doc_id].strip()}
