"""Stages of the corpus pipeline on texts made up for the test."""

import corpus_pipeline


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(5, text("a")), (5, text("a")), (7, text("a") + " end"), (None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (9, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, text("a")), (None, text("b")), (5, text("c")), (9, text("d"))], key=str)
    unique = docs.where("doc_id > 5")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, unique, "").collect()) == [7, 9]
