"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.dtypes == columns, name
        docs = spark.createDataFrame(after.collect(), after.schema)
        assert docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_repeated_rows_are_kept_once(spark, data_dir):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (3, "a b c d e f"), (None, "m n"), (None, "o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each(spark, docs, data_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, "m n"), (0, "o p"), (1, "a b c d e f"), (2, "g h i j k l")]


def test_stages_take_odd_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "x " * 5_000, None, "a", None), (3, "x " * 5_000, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, root).collect()
