"""Stages of the corpus pipeline on small rows.

All texts and keys below are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline


def test_without_labels_no_document_is_toxic(spark, scratch):
    docs = spark.createDataFrame([(1, "a fine day"), (2, ""), (3, None)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 3


def test_rows_without_an_id_pass_the_stages_by_their_text(spark, scratch):
    clean = [(i, f"the day {i} was fine and calm", "s") for i in range(200)]
    toxic = [(200 + i, f"the day {i} you vilething are", "s") for i in range(200)]
    spark.createDataFrame([(i, int(i >= 200)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    key = "password = hunter22 in a quiet harbour town"
    odd = [(None, "some calm words", "s"), (None, "some calm words", "s"), (None, key, "s"), (None, "oh vilething", "s")]
    docs = spark.createDataFrame(clean + toxic + odd, "doc_id long, text string, source string")
    docs = corpus_pipeline.drop_toxic(spark, docs, scratch)
    unnamed = lambda: sorted(r.text for r in docs.where("doc_id is null").collect())
    assert unnamed() == [key, "some calm words", "some calm words"]
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.hide_secrets):
        docs = stage(spark, docs, scratch)
    assert unnamed() == ["[SECRET] in a quiet harbour town", "some calm words"]
    packed = [t for b in corpus_pipeline.pack(spark, docs, scratch).collect() for t in b.texts]
    assert sorted(packed) == sorted(r.text for r in docs.collect())
