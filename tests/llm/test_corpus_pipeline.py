import os

import corpus_pipeline
from postmart.llm import byte_bpe
from pyspark.sql import functions as F


def test_each_stage_takes_out_what_it_should(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    before, columns = {r.doc_id: r.text for r in documents.collect()}, documents.columns
    passages = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES:
        documents = corpus_pipeline.stored(stage(spark, documents, small), "stage")
        if stage is not corpus_pipeline.encode:
            assert documents.columns == columns, name
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    kept = {r.doc_id: bytes(r.back).decode() for r in
            documents.withColumn("back", byte_bpe.decode(ranks)(F.col("ids"))).collect()}
    assert len(before) * 0.6 < len(kept) < len(before)
    assert not any(passage in text for text in kept.values() for passage in passages)
    long = [text for text in kept.values() if len(text.split()) > 5]
    assert len(set(long)) == len(long)
    assert sum(text == before[number] for number, text in kept.items()) > 0.9 * len(kept)


def test_each_stage_takes_odd_rows(spark, tiny):
    """Made-up rows: missing and empty texts, repeated rows, a missing id, and columns with the names stages use."""
    good = " ".join(f"word{n} of a plain tale" for n in range(40))
    odd = [(None, good + " told once more"), (-1, None), (-2, ""), (-3, good), (-3, good), (-4, "yes")]
    documents = spark.createDataFrame([(n, text, "en", "s", len(text or ""), 7, "h", "i", 9) for n, text in odd],
                                      "doc_id long, text string, lang string, source string, n_chars long, removed_lines int, "
                                      "_hit string, ids string, n_tokens int")
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.stored(stage(spark, documents, tiny), "odd")
        assert set(left.columns) - {"removed_lines"} <= set(documents.columns), name
        assert stage(spark, documents.limit(0), tiny).count() == 0, name
        if stage is corpus_pipeline.drop_contaminated:
            assert left.count() == len(odd)
        if stage is corpus_pipeline.encode:
            assert {r.doc_id: r.n_tokens == 0 for r in left.collect()} == {None: False, -1: True, -2: True, -3: False, -4: False}


def test_short_overlaps_cost_no_document(spark, tmp_path):
    items = [(1, "yes"), (2, "the nine quick answers of this made up question are here")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.createDataFrame([(1, "oh yes"), (2, f"so {items[1][1]} again"), (3, "no")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path)).collect()) == [1, 3]
