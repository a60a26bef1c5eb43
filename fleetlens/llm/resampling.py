"""Quality by importance resampling: keep the documents that look like a target set.

Two bag-of-n-gram models over hashed buckets are counted, one over the documents
labelled good and one over all documents. A document's weight is the log of the ratio
of its probabilities under both. The ``k`` documents with the highest weight plus
Gumbel noise are a sample without replacement in proportion to the weights.

The n-grams are runs of four bytes, and a mark for a word that repeats the one before.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.shared import settled

BUCKETS = 1 << 16
#: The bucket of repeated words.
REPEATED = BUCKETS
#: Rows of a bin that are ranked on the driver when the last place is sought.
RANKED = 10_000


@dataclass(frozen=True)
class Resampler:
    """Log ratios by bucket, and the last place: (key, id) of the ``k``-th document."""

    ratios: np.ndarray
    seed: int
    last: tuple[float, int] | None = None


def _ngrams(texts: pa.Array):
    """(first text, number of texts, bucket, text) for the n-grams of some texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    for first, end, found in words.chunks(texts, lower=False):
        owner = np.repeat(np.arange(end - first), np.diff(offsets[first : end + 1]))
        data = found.data.astype(np.uint64)
        size = max(0, len(data) - 3)
        gram = sum((data[k : size + k] << np.uint64(8 * k) for k in range(4)), np.zeros(size, np.uint64))
        inside = owner[:size] == owner[3:]
        bucket = (words.mix(gram[inside]) >> np.uint64(48)).astype(np.int64)
        of_word = found.owners()
        again = of_word[1:][(found.hashes[1:] == found.hashes[:-1]) & (of_word[1:] == of_word[:-1])]
        yield first, end - first, np.append(bucket, np.full(len(again), REPEATED)), np.append(owner[:size][inside], again)


def _count(batches):
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        target = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        for first, n, bucket, owner in _ngrams(words.texts_of(batch.column(0))):
            counts[0] += np.bincount(bucket, minlength=BUCKETS + 1)
            counts[1] += np.bincount(bucket[target[first : first + n][owner]], minlength=BUCKETS + 1)
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], names=["bucket", "every", "target"])


def _weights(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    parts = [np.bincount(owner, ratios[bucket], n).astype(float) for _, n, bucket, owner in _ngrams(texts)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _keys(ids: np.ndarray, weights: np.ndarray, seed: int) -> np.ndarray:
    """Weights plus Gumbel noise that depends on the id and the seed alone."""
    noise = words.mix(words.mix(ids.astype(np.int64).view(np.uint64)) + np.uint64(seed))
    return weights - np.log(-np.log((noise >> np.uint64(11)).astype(np.float64) / 2**53 + 2.0**-54))


def _score(model: Resampler):
    def run(batches):
        for batch in batches:
            weights = _weights(words.texts_of(batch.column(1)), model.ratios)
            keys = _keys(batch.column(0).to_numpy(), weights, model.seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weights), pa.array(keys)],
                                             names=["id", "good", "log_weight", "key"])
    return run


def _level(scored: DataFrame) -> float:
    """The log weight that tells labelled good from labelled bad documents best."""
    rows = scored.where("good is not null").select("good", "log_weight").toPandas().sort_values("log_weight")
    good, weight = rows["good"].to_numpy(bool), rows["log_weight"].to_numpy()
    if good.all() or not good.any():
        return -np.inf
    # Errors when the first i rows are rejected, each class counted as a whole.
    errors = np.append(0, np.cumsum(good) / good.sum()) + 1 - np.append(0, np.cumsum(~good) / (~good).sum())
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    low, high = best[0], min(best[-1] + 1, len(weight)) - 1
    return float((weight[max(low - 1, 0)] + weight[max(high, 0)]) / 2)


def _last_place(scored: DataFrame, k: int) -> tuple[float, int]:
    """(key, id) of the ``k``-th row by descending key, ties by ascending id, found by ever finer bins."""
    low, high, rows = *scored.agg(F.min("key"), F.max("key")).first(), scored
    while True:
        n = rows.count()
        if n <= RANKED or low == high:
            at = rows.orderBy(F.desc("key"), "id").select("key", "id").limit(k).agg(F.min("key")).first()[0] if n > RANKED else None
            top = rows.select("key", "id").toPandas().sort_values(["key", "id"], ascending=[False, True]) if at is None else None
            return (float(top["key"].iloc[k - 1]), int(top["id"].iloc[k - 1])) if at is None else (float(at), 2**63 - 1)
        place = F.least(F.lit(1023), F.floor((F.col("key") - low) / ((high - low) / 1024)))
        counts = dict(rows.groupBy(place.alias("bin")).count().collect())
        for found in sorted(counts, reverse=True):
            if counts[found] >= k:
                break
            k -= counts[found]
        rows = rows.where(place == found)
        low, high = rows.agg(F.min("key"), F.max("key")).first()


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        sample: int = 20_000, keep: int | None = None, seed: int = 7) -> tuple[Resampler, DataFrame]:
    """The fitted resampler, and (id, good, log_weight, key) of every document.

    ``labels`` holds (id, good boolean). At most ``sample`` labelled documents, drawn by
    hash, give the target model and the level below; all documents give the raw model.
    ``keep`` is the size of the sample to draw. By default it is the number of documents
    whose weight is above the level that tells labelled good from bad ones best.
    Null texts count as empty, and weigh 0. Ids are unique integers; rows without an id
    are not learned from.
    """
    labelled = (labels.toDF("id", "good").where("id is not null and good is not null")
                .orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    texts = texts.join(F.broadcast(labelled), "id", "left")
    counted = (texts.select("text", "good").mapInArrow(_count, "bucket long, every long, target long")
               .groupBy("bucket").agg(F.sum("every"), F.sum("target")).collect())
    counts = np.ones((2, BUCKETS + 1))
    for bucket, every, target in counted:
        counts[:, bucket] += every, target
    share = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    model = Resampler(share[1] - share[0], seed)
    scored = settled(texts.select("id", "text", "good").mapInArrow(_score(model), "id long, good boolean, log_weight double, key double"))
    if keep is None:
        keep = scored.where(F.col("log_weight") >= F.lit(_level(scored))).count()
    every = scored.count()
    keep = min(keep, every)
    last = _last_place(scored, keep) if keep else (np.inf if every else -np.inf, 0)
    return Resampler(model.ratios, seed, last), scored


def _kept(keys: np.ndarray, ids: np.ndarray, last: tuple[float, int]) -> np.ndarray:
    return (keys > last[0]) | ((keys == last[0]) & (ids <= last[1]))


def sampled(scored: DataFrame, model: Resampler) -> DataFrame:
    """The rows of ``scored`` that are drawn."""
    key, last = F.col("key"), model.last
    return scored.where((key > last[0]) | ((key == last[0]) & (F.col("id") <= last[1])))


def select(docs: DataFrame, model: Resampler, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are drawn, with all their columns; weighed anew, so no text is shuffled.

    Documents without an id are drawn alike, with noise that depends on their text.
    """
    at_id, at_text = docs.columns.index(id_column), docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            column, texts = batch.column(at_id).cast(pa.int64()), words.texts_of(batch.column(at_text))
            ids = column.fill_null(0).to_numpy().copy()
            for i in np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)):
                ids[i] = int.from_bytes(blake2b(texts[i].as_buffer(), digest_size=8).digest(), "little", signed=True)
            keys = _keys(ids, _weights(texts, model.ratios), model.seed)
            yield batch.filter(pa.array(_kept(keys, ids, model.last)))

    return docs.mapInArrow(run, docs.schema)
