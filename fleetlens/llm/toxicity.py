"""Toxicity by logistic regression on hashed words, stems, word pairs and skip-grams.

The weights are learned with FTRL-proximal: each coordinate has its own rate, and L1
keeps most weights at exactly zero, so that what is sent to the executors is small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words

#: Hashed features.
BUCKETS = 1 << 20
#: Bytes of the word stems that are features too, so that an inflected form counts.
STEMS = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array):
    """(number of texts, feature, text): each text's distinct features. Words are runs of
    letters and digits; case counts for nothing in A to Z."""
    for first, end, found in words.chunks(texts, separators=words.NOT_ALPHANUMERIC):
        h, owner = found.hashes, found.owners()
        feature, of = [h], [owner]
        for size in STEMS:
            feature.append(words.mix(found.stems(size) + np.uint64(size)))
            of.append(owner)
        for gap in (1, 2):
            same = owner[gap:] == owner[:-gap]
            feature.append(words.mix(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same]))
            of.append(owner[gap:][same])
        keys = (np.concatenate(of).astype(np.uint64) << np.uint64(20)) | (np.concatenate(feature) >> np.uint64(44))
        keys.sort()
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield end - first, (keys & np.uint64(BUCKETS - 1)).astype(np.int64), (keys >> np.uint64(20)).astype(np.int64)


def _example(batches):
    for batch in batches:
        at = 0
        for n, feature, owner in _features(words.texts_of(batch.column(1))):
            offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, n), pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32))), batch.column(2).slice(at, n)],
                names=["id", "features", "toxic"])
            at += n


def _ftrl(examples: list[np.ndarray], toxic: np.ndarray, passes: int, alpha: float, beta: float, l1: float, l2: float) -> ToxicityModel:
    z, n, w = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    shrink = np.full(BUCKETS + 1, l1)
    shrink[BUCKETS] = 0  # the intercept
    examples = [np.append(e, BUCKETS) for e in examples]
    for _ in range(passes):
        for at, is_toxic in zip(examples, toxic):
            gradient = 1 / (1 + np.exp(-np.clip(w[at].sum(), -35, 35))) - is_toxic
            more = np.sqrt(n[at] + gradient * gradient)
            z[at] += gradient - (more - np.sqrt(n[at])) / alpha * w[at]
            n[at] += gradient * gradient
            w[at] = -np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink[at], 0) / ((beta + more) / alpha + l2)
    some = np.flatnonzero(w[:BUCKETS])
    return ToxicityModel(some, w[some], float(w[BUCKETS]))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = 10_000,
        passes: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0) -> ToxicityModel:
    """Learn from ``labels`` (id, toxic 0 or 1) and the whole texts of those documents.

    At most ``sample`` labelled documents, drawn by hash, are used. Without any, every
    text scores one half.
    """
    drawn = labels.toDF("id", "toxic").where("id is not null and toxic is not null").orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(drawn), "id").select("id", "text", F.col("toxic").cast("double").alias("toxic"))
            .mapInArrow(_example, "id long, features array<int>, toxic double")).toArrow()
    order = np.argsort(words.mix(rows["id"].to_numpy().view(np.uint64)))
    column = rows["features"].combine_chunks()
    flat, cuts = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py() if len(column) else [0]
    return _ftrl([flat[cuts[i] : cuts[i + 1]] for i in order], rows["toxic"].to_numpy()[order], passes, alpha, beta, l1, l2)


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) for every document: the probability that its whole text is toxic. Null texts are empty."""

    def run(batches):
        weights = np.zeros(BUCKETS)
        weights[model.features] = model.weights
        for batch in batches:
            parts = [np.bincount(owner, weights[feature], n) for n, feature, owner in _features(words.texts_of(batch.column(1)))]
            total = np.concatenate(parts) + model.intercept if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], names=["id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {docs.schema[id_column].dataType.simpleString()}, score double")
