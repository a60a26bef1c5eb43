"""From raw documents to packed training sequences.

``run(spark, root)`` reads ``<root>/documents.parquet`` and applies ``STAGES`` in order. Each
stage takes (spark, docs, root); its result is written to the shared folder and read again
as the next stage's documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, jobs, resampling, secrets, shingle_join
from fleetlens.llm.shared import written


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that resampling towards good ones rejects."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality") == 1)
    model, _ = resampling.fit(docs, labels)
    return resampling.select(docs, model)


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each doc_id; rows without one stay."""
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    # Written, so that every later read sees the same row of each id.
    first = written(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row for each doc_id, and the first document of each group of near duplicates."""
    docs = _one_row_per_id(docs)
    others = shingle_join.near_duplicate_classes(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(written(others), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark text."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of each secret; no document is dropped."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root))
    return docs
