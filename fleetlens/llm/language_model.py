"""Texts scored by a log-bilinear language model.

The most frequent words have a class each, the end of a text has one, and every other
word belongs to the class of its last character. The model gives the probability of the
next class from the two before it; inside a class, words follow their smoothed counts.

Everything learned from the corpus is a count over all training texts. The counts of
three classes in a row stand for the whole corpus, so the model is trained on them in
numpy, by noise-contrastive estimation in batched matrix products. The words' counts are
too many for one machine: they are kept by fragments of the words' hashes, which add up
what their words contribute to each text. Only the most frequent words go everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.shared import settled

CLASSES = 64
#: Words with a class of their own, and words whose counts are sent everywhere.
OWN, FREQUENT = 31, 4_096
END = OWN
#: Class of a word by its last byte: letters, then other kinds of characters.
BY_LAST = np.full(256, CLASSES - 1)
BY_LAST[97:123] = BY_LAST[65:91] = OWN + 1 + np.arange(26)
BY_LAST[48:58] = CLASSES - 6
BY_LAST[128:] = CLASSES - 5
BY_LAST[46], BY_LAST[44], BY_LAST[33] = CLASSES - 4, CLASSES - 3, CLASSES - 2
#: Added to each count.
SMOOTHING = 0.1
SLOTS = 1 << 20
#: Words of the corpus for each fragment.
FRAGMENT_WORDS = 5_000_000


def _keys(found: words.Words) -> np.ndarray:
    """A key for each word, with the class of its last character in the last bits."""
    last = found.data[found.ends - 1] if len(found.ends) else np.zeros(0, np.uint8)
    return (found.hashes & np.uint64(2**64 - CLASSES)) | BY_LAST[last].astype(np.uint64)


def _kind(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(CLASSES - 1)).astype(np.int64)


class Vocabulary:
    """The frequent words by rank. Words that share a slot with a more frequent one are left to the fragments."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.rank = np.zeros(SLOTS, np.uint64), np.full(SLOTS, -1)
        slot = self._slot(keys)
        _, first = np.unique(slot, return_index=True)
        self.keys[slot[first]], self.rank[slot[first]] = keys[first], first
        self.kinds = _kind(keys)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(40)) & np.uint64(SLOTS - 1)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        return np.where(self.keys[slot] == keys, self.rank[slot], -1)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    counts: np.ndarray  # of frequent words
    table: np.ndarray  # log10 probability of a class after two others


def _classes(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return np.where((rank >= 0) & (rank < OWN), rank, _kind(keys))


def _in_a_row(found: words.Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(three classes as one number, text) for every word and every end."""
    texts = len(found.first) - 1
    # Two ends come before each text and one after it.
    size = np.diff(found.first) + 3
    begin = np.cumsum(size) - size
    row = np.full(int(size.sum()), END)
    owner = found.owners()
    row[np.arange(len(classes)) - found.first[owner] + begin[owner] + 2] = classes
    at = np.ones(len(row), bool)
    at[begin] = at[begin + 1] = False
    at = np.flatnonzero(at)
    return (row[at - 2] * CLASSES + row[at - 1]) * CLASSES + row[at], np.repeat(np.arange(texts), size - 2)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def _frequent(batches):
    """A task's most frequent training words, and the number of all words; rarer ones are dropped on the way, so memory is bounded."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = 0
    for batch in batches:
        learned = ~batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, _, found in words.chunks(words.texts_of(batch.column(0))):
            n += len(found.hashes)
            more, many = np.unique(_keys(found)[learned[first + found.owners()]], return_counts=True)
            some = many > 2
            keys, counts = _add_up(np.append(keys, more[some]), np.append(counts, many[some]))
            if len(keys) > 16 * FREQUENT:
                top = np.argsort(-counts, kind="stable")[: 4 * FREQUENT]
                keys, counts = keys[top], counts[top]
    top = np.argsort(-counts, kind="stable")[: 2 * FREQUENT]
    yield pa.RecordBatch.from_arrays([pa.array(np.append(keys[top].view(np.int64), 0)), pa.array(np.append(counts[top], n)),
                                      pa.array(np.append(np.zeros(len(top), bool), True))], names=["word", "n", "every"])


def _statistics(vocabulary: Vocabulary):
    """Of training texts: counts of frequent words (keys below 0) and of three classes in a row."""
    def run(batches):
        words_seen, rows_seen = np.zeros(FREQUENT, np.int64), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, _, found in words.chunks(words.texts_of(batch.column(0))):
                keys = _keys(found)
                rank = vocabulary.ranks(keys)
                words_seen += np.bincount(rank[rank >= 0], minlength=FREQUENT)
                rows_seen += np.bincount(_in_a_row(found, _classes(keys, rank))[0], minlength=CLASSES**3)
        a, b = np.flatnonzero(words_seen), np.flatnonzero(rows_seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1 - a, b)), pa.array(np.append(words_seen[a], rows_seen[b]))], names=["key", "n"])
    return run


def train(rows: np.ndarray, size: int = 24, noise: int = 20, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """log10 P(class | two classes before), from ``rows`` [before, last, class] counts.

    The score of a class is the product of its vector with a linear map of the context's
    vectors. Noise-contrastive estimation tells the observed classes from ``noise`` times as
    many drawn by frequency; over counts, both sides are sums and no sampling is needed.
    """
    k = CLASSES
    counts = rows.reshape(k * k, k).astype(np.float64)
    total = max(counts.sum(), 1.0)
    unigram = (counts.sum(0) + 1) / (total + k)
    context = counts.sum(1)
    random = np.random.default_rng(0)
    weights = [random.normal(0, 0.1, (k, size)), random.normal(0, 0.1, (k, size)),  # of classes: as context, as outcome
               np.eye(size) * 0.5, np.eye(size) * 0.5, np.log(unigram)]  # maps by position, and biases
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    before, last = np.divmod(np.arange(k * k), k)
    scores = None
    for step in range(steps + 1):
        inputs, outputs, far, near, bias = weights
        hidden = (inputs @ far)[before] + (inputs @ near)[last]
        scores = hidden @ outputs.T + bias
        if step == steps:
            break
        real = 1 / (1 + np.exp(-np.clip(scores - np.log(noise * unigram), -40, 40)))
        slope = (context[:, None] * noise * unigram * real - counts * (1 - real)) / total
        back = slope @ outputs
        by_before, by_last = np.zeros((k, size)), np.zeros((k, size))
        np.add.at(by_before, before, back)
        np.add.at(by_last, last, back)
        slopes = [by_before @ far.T + by_last @ near.T, slope.T @ hidden, inputs.T @ by_before, inputs.T @ by_last, slope.sum(0)]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-8)
    top = scores.max(1, keepdims=True)
    return (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))).ravel() / np.log(10)


def _to_fragments(vocabulary: Vocabulary, fragments: int):
    """Each text's other words with their counts, by fragment."""
    def run(batches):
        for batch in batches:
            ids, train_rows = batch.column(0).to_numpy(), ~batch.column(2).to_numpy(zero_copy_only=False)
            for start, _, found in words.chunks(words.texts_of(batch.column(1))):
                key = _keys(found)
                rare = np.flatnonzero(vocabulary.ranks(key) < 0)
                key = key[rare]
                owner = found.owners()[rare]
                fragment = ((key >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((key, owner, fragment))
                key, owner, fragment = key[order], owner[order], fragment[order]
                new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)])
                count = np.diff(np.append(new, len(key))).astype(np.int32)
                key, owner, fragment = key[new], owner[new], fragment[new]
                cuts = np.searchsorted(fragment, np.arange(fragments + 1))
                rows = []
                for f in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[f], cuts[f + 1]
                    own, many = np.unique(owner[a:b], return_counts=True)
                    rows.append((int(f), ids[start + own].tobytes(), many.astype(np.int32).tobytes(), train_rows[start + own].tobytes(),
                                 key[a:b].tobytes(), count[a:b].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])],
                                                     names=["fragment", "ids", "many", "train", "words", "counts"])
    return run


def _count_words(table: pa.Table) -> pa.Table:
    """Per text: known words and the sum of log counts. Per class (id null): training words and distinct ones."""
    ids, many, train_rows, key, count = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
        ("ids", np.int64), ("many", np.int32), ("train", bool), ("words", np.uint64), ("counts", np.int32)))
    distinct, word = np.unique(key, return_inverse=True)
    in_training = np.repeat(train_rows, many)
    seen = np.bincount(word, count * in_training, len(distinct))
    owner = np.repeat(np.arange(len(ids)), many)
    known = np.bincount(owner, count * (seen[word] > 0), len(ids)).astype(np.int64)
    log = np.bincount(owner, count * np.log10(seen[word] + SMOOTHING), len(ids))
    by_class = [np.bincount(_kind(distinct), w, CLASSES).astype(np.int64) for w in (seen, seen > 0)]
    return pa.table({
        "id": pa.concat_arrays([pa.array(ids), pa.nulls(CLASSES, pa.int64())]), "class": np.append(np.full(len(ids), -1), np.arange(CLASSES)),
        "known": np.append(known, by_class[1]), "n": np.append(np.zeros(len(ids), np.int64), by_class[0]), "log": np.append(log, np.zeros(CLASSES))})


def _score(model: LanguageModel, ends: int, inside: np.ndarray):
    """Per text: tokens, known ones, the sum of log counts and the log probability, without the words of the fragments."""
    logs = np.log10(model.counts + SMOOTHING)

    def run(batches):
        for batch in batches:
            at = 0
            for _, _, found in words.chunks(words.texts_of(batch.column(1))):
                n = len(found.first) - 1
                keys, owner = _keys(found), found.owners()
                rank = model.vocabulary.ranks(keys)
                kind = _classes(keys, rank)
                row, of = _in_a_row(found, kind)
                often = rank >= 0
                log = np.where(often, logs[rank], 0.0)
                known = np.bincount(owner, often & (model.counts[rank] > 0), n) + (ends > 0)
                shared = kind > END
                score = np.bincount(of, model.table[row], n) + np.bincount(owner, np.where(shared, log - inside[kind], 0.0), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), batch.column(2).slice(at, n), pa.array(np.diff(found.first) + 1), pa.array(known.astype(np.int64)),
                     pa.array(np.bincount(owner, log, n) + np.log10(ends + SMOOTHING)), pa.array(score)],
                    names=["id", "held_out", "n_tokens", "known", "log", "score"])
                at += n
    return run


def scored_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every whole text.

    Tokens are words, lower-cased in A to Z, and one end for each text; null texts count as
    empty. Texts where ``held_out`` is true are scored but not learned from. ``n_known``
    counts tokens that occur in training; ``base_score`` is the text's log10 probability by
    smoothed word counts alone, ``score`` that of the model. Ids are unique integers.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), held_out.alias("held_out")).where("id is not null")
    learned = texts.where("not held_out")
    counted = settled(texts.select("text", "held_out").mapInArrow(_frequent, "word long, n long, every boolean"))
    corpus = counted.where("every").agg(F.sum("n")).first()[0] or 0
    top = counted.where("not every").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    vocabulary = Vocabulary(np.array([r["word"] for r in top], np.int64).view(np.uint64))

    counts, rows = np.zeros(FREQUENT), np.zeros(CLASSES**3)
    seen = learned.select("text").mapInArrow(_statistics(vocabulary), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = seen["key"].to_numpy(), seen["n"].to_numpy()
    counts[-1 - key[key < 0]], rows[key[key >= 0]] = n[key < 0], n[key >= 0]
    ends = int(rows.reshape(-1, CLASSES)[:, END].sum())
    model = LanguageModel(vocabulary, counts, train(rows))

    fragments = max(24, -(-corpus // FRAGMENT_WORDS))
    found = settled(texts.mapInArrow(_to_fragments(vocabulary, fragments), "fragment int, ids binary, many binary, train binary, words binary, counts binary")
                    .groupBy("fragment").applyInArrow(_count_words, "id long, class long, known long, n long, log double"))
    size, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in found.where("id is null").groupBy("class").agg(F.sum("n").alias("n"), F.sum("known").alias("known")).collect():
        size[r["class"]], distinct[r["class"]] = r["n"], r["known"]
    n, v = int(size.sum() + counts.sum()) + ends, int(distinct.sum() + (counts > 0).sum()) + (ends > 0)
    # Frequent words without a class of their own are members of their last character's class.
    for rank, kind in enumerate(vocabulary.kinds):
        if rank >= OWN and counts[rank]:
            size[kind] += counts[rank]
            distinct[kind] += 1
    inside = np.log10(size + SMOOTHING * (distinct + 1))

    rare = found.where("id is not null").groupBy("id").agg(F.sum("known").alias("rare_known"), F.sum("log").alias("rare_log"))
    per_text = texts.mapInArrow(_score(model, ends, inside), "id long, held_out boolean, n_tokens long, known long, log double, score double")
    base = F.col("log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(n + SMOOTHING * (v + 1))))
    return per_text.join(rare, "id", "left").select(
        "id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + F.coalesce("rare_log", F.lit(0.0))).alias("score"))
