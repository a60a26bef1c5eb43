"""The operators of this package applied to the tables of a landing folder.

Each job takes (spark, root) and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, language_model, packing, page_text, resampling, secrets, shingle_join, text_sort, toxicity, vector_links


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _held_out(folds: int) -> Column:
    """One of ``folds`` equal parts of the documents, by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def tokenizer_file() -> str:
    """The vocabulary that sequences are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents kept by importance resampling towards those labelled good."""
    labels = _read(spark, root, "labels").select("doc_id", F.col("quality") == 1)
    model, scored = resampling.fit(_read(spark, root, "documents"), labels)
    return resampling.sampled(scored, model).select(F.col("id").alias("doc_id"), "log_weight", "key", F.lit(True).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of links and the smallest vector it is connected with."""
    found = vector_links.vector_links(_read(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs = _read(spark, root, "documents")
    model = toxicity.fit(docs, _read(spark, root, "labels").where(~_held_out(5)).select("doc_id", "toxic"))
    scored = toxicity.score(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability; a tenth of the documents is held out from learning."""
    return language_model.scored_texts(_read(spark, root, "documents"), _held_out(10)).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark texts found in documents, and where."""
    found = decontamination.passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").withColumn("contaminated", F.lit(True))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places."""
    found = secrets.with_secrets(_read(spark, root, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("secrets", lambda s: s["kind"] != "entropy"))
    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS),
                        F.sha2(base, 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest document it is connected with over near-duplicate texts."""
    return shingle_join.near_duplicate_classes(_read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048: where each piece is placed."""
    return packed_documents(_read(spark, root, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` tokenised and packed; each piece with the checksum of its token ids."""
    pieces = packing.tokenised(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.packed(pieces).withColumnRenamed("id", "doc_id")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    pages = _read(spark, root, "pages")
    texts = page_text.main_texts(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_column="page")
    return texts.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the last document of the same text, and that text's digest."""
    docs = _read(spark, root, "documents").withColumn("text_sha256", F.sha2(text_sort.normalised(F.col("text")), 256))
    found = text_sort.exact_copies(docs, columns=["doc_id", "text_sha256"], keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
