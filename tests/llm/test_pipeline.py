"""The stages of the corpus pipeline on documents that are not in the data folder."""

from __future__ import annotations

import corpus_pipeline
import numpy as np

from lookback.llm import exact_dedup


def test_new_documents_are_judged_by_the_labelled_ones(spark, tmp_path):
    # Made-up sentences: one invented insult marks the toxic ones.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("aeiourstnl"), 6))
    text = lambda toxic: " ".join([word() for _ in range(30)] + ["gruzzbok"] * toxic)
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    known.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    known.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    new = spark.createDataFrame([(1000, text(True)), (1001, text(False))], "doc_id bigint, text string")
    left = corpus_pipeline.remove_toxic(spark, new, str(tmp_path))
    assert [r.doc_id for r in left.collect()] == [1001]


def test_rows_without_or_with_repeated_ids_are_kept_once(spark, tmp_path):
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "same text", 1), (5, "same text", 2), (None, "no id here", 3), (7, "loaded twice", 4), (7, "loaded twice", 4)]
    rows += [(None, "so one two three four", 5), (8, "one id", 6), (8, "with two different texts", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int")
    want = [2, 3, 4, 5, 6, 7]
    for stage in (corpus_pipeline.remove_copies, corpus_pipeline.remove_near_copies):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and sorted(r.n for r in left.collect()) == want
    left = corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.n for r in left.collect()) == [1, 2, 3, 4, 4, 6, 7]
    groups = exact_dedup.duplicate_groups(spark, docs).where("group_size = 2").collect()
    assert sorted((r.keep_id, r.kept) for r in groups) == [(5, False), (5, True), (7, False), (7, True)]
