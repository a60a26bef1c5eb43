"""Exact copies against a plain grouping, on rows made up for the tests."""

from __future__ import annotations

import pytest

from fleetlens.llm import text_sort

SCHEMA = "doc_id long, text string, kept string, edge long"
ODD = [None, "", "", " ", "É", "é", "Same", "SAME", "same ", "s", "long " * 50_000, "LONG " * 50_000, "long " * 50_000 + "!"]


def plain(texts, choose):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""), []).append(i)
    return {i: (choose(g), len(g), i == choose(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize(("keep", "choose"), [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("batch", [3, 10_000])
def test_copies_equal_a_plain_grouping(spark, keep, choose, batch):
    # One text fills most ranges, others begin and end inside them.
    texts = [*ODD, *("copy" if i % 3 else f"begins alike, and at length, but ends as {i % 40}" for i in range(2_000))]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA).repartition(5)
        got = text_sort.exact_copies(docs, keep=keep, columns=["doc_id", "edge"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == plain(texts, choose)
    assert len(got) == len(texts) and {r["edge"] for r in got} == {7}


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    docs = spark.createDataFrame([(None, "a", "x", 1), (2, "A", "y", 1), (2, "a", "z", 1), (None, "b", "x", 1), (None, "b", "x", 2)], SCHEMA)
    left = text_sort.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["text"].lower(), r["doc_id"]) for r in left.collect()) == [("a", 2), ("b", None)]
    assert text_sort.without_copies(docs.limit(0)).count() == 0
