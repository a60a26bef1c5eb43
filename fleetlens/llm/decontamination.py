"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over a run of words: only the words under its ones are hashed,
so a passage is still hit when words under the zeros were replaced. Benchmark texts are
indexed once by every mask and sent to the executors in blocks of bounded size. Each hit
fixes how its document and a benchmark text line up; they are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words

#: Words of a benchmark text that have to line up with a document, and how many may differ.
PASSAGE, REPLACED = 13, 3
#: Words of the shortest text that is found with words replaced.
SPAN = 10
#: Masks by the words of the shortest passage they are for. Wherever 3 of its words are
#: replaced, one of the masks fits between them.
MASKS = {
    PASSAGE: ("11010111", "11100001011", "1111011", "1101000111", "110110000011"),
    SPAN: ("110111", "1111001", "11001011", "10100111", "1101000011", "111011", "1001010101", "1100001011"),
}
#: Seed hits, and compared words, that are looked at together.
SLICE = 2_000_000
#: Words of benchmark texts sent to the executors at once.
BLOCK_WORDS = 500_000


def _masked(hashes: np.ndarray, mask: str) -> np.ndarray:
    size = max(0, len(hashes) - len(mask) + 1)
    total = np.full(size, len(mask), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += hashes[k : k + size]
    return words.mix(total)


def _different(text: np.ndarray, mask: str) -> np.ndarray:
    """The first place of each seed among those that have the same words around them.

    Wherever such a seed is hit, the same passages line up with the document, so one place is enough.
    """
    reach = PASSAGE - 1
    padded = np.concatenate([np.zeros(reach, np.uint64), text, np.zeros(reach, np.uint64)])
    return np.unique(words.ngrams(padded, len(mask) + 2 * reach), return_index=True)[1]


class Index:
    """Some benchmark texts: their words, and each masked run with the text and place it comes from."""

    def __init__(self, ids: list[int], texts: list[np.ndarray]):
        self.ids, self.texts = ids, texts
        by_mask: dict[str, list[int]] = {}
        for i, t in enumerate(texts):
            # A text that allows no replaced word is looked for as a whole.
            for mask in MASKS[PASSAGE] if len(t) >= PASSAGE else MASKS[SPAN] if len(t) >= SPAN else ["1" * len(t)] if len(t) else []:
                by_mask.setdefault(mask, []).append(i)
        self.masks, self.seeds = list(by_mask), []
        for mask, members in by_mask.items():
            places = [_different(texts[i], mask) for i in members]
            keys = np.concatenate([_masked(texts[i], mask)[at] for i, at in zip(members, places)])
            text, place = np.repeat(members, [len(at) for at in places]), np.concatenate(places)
            order = np.argsort(keys, kind="stable")
            self.seeds.append((keys[order], text[order], place[order]))

    def _lined_up(self, found: words.Words, clean: np.ndarray) -> Iterator[np.ndarray]:
        """Rows (text, benchmark text, shift) for new ways to line them up; ``clean`` says which texts are still looked at."""
        owners, seen = found.owners(), np.zeros(0, np.int64)
        longest, n = max(map(len, self.texts), default=0), len(found.hashes)
        span = longest + n + 1
        for mask, (keys, text, place) in zip(self.masks, self.seeds):
            known = np.zeros(1 << 20, bool)
            known[keys >> np.uint64(44)] = True
            here = _masked(found.hashes, mask)
            at = np.flatnonzero(known[here >> np.uint64(44)])
            # A run of words over the end of a document belongs to none.
            at = at[owners[at] == owners[at + len(mask) - 1]]
            low, high = np.searchsorted(keys, here[at], "left"), np.searchsorted(keys, here[at], "right")
            total = np.cumsum(high - low)
            cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, SLICE), "right")
            for part in map(slice, cuts, [*cuts[1:], len(at)]):
                some = clean[owners[at[part]]]
                first, many = low[part][some], (high - low)[part][some]
                seed = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
                start = np.repeat(at[part][some], many)
                new = np.unique((owners[start] * len(self.texts) + text[seed]) * span + start - place[seed] + longest)
                new = new[~np.isin(new, seen)]
                seen = np.concatenate([seen, new])
                if len(new):
                    pair, shift = np.divmod(new, span)
                    yield np.stack([*np.divmod(pair, len(self.texts)), shift - longest], axis=1)

    def _compared(self, found: words.Words, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, benchmark text, first word, words, words that agree) for those of ``rows`` that hold a passage."""
        for text in np.unique(rows[:, 1]):
            passage = self.texts[text]
            need = min(PASSAGE, len(passage))
            least = need - (REPLACED if need >= SPAN else 0)
            own = rows[rows[:, 1] == text]
            step = max(1, SLICE // len(passage))
            for owner, _, shift in (own[k : k + step].T for k in range(0, len(own), step)):
                low, high = found.first[owner], found.first[owner + 1]
                at = shift[:, None] + np.arange(len(passage))
                same = (found.hashes[np.clip(at, 0, len(found.hashes) - 1)] == passage) & (at >= low[:, None]) & (at < high[:, None])
                agree = np.concatenate([np.zeros((len(shift), 1), np.int32), np.cumsum(same, axis=1, dtype=np.int32)], axis=1)
                window = at[:, : len(passage) - need + 1]
                good = (agree[:, need:] - agree[:, :-need] >= least) & (window >= low[:, None]) & (window + need <= high[:, None])
                for k in np.flatnonzero(good.any(axis=1)):
                    a = int(good[k].argmax())
                    b = len(passage) - int(good[k][::-1].argmax())
                    yield int(owner[k]), int(text), int(shift[k] + a - low[k]), b - a, int(agree[k, b] - agree[k, a])

    def hits(self, found: words.Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, benchmark text, first word, words, words that agree) for the passages in some texts, one for each pair."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for rows in self._lined_up(found, np.ones(len(found.first), bool)):
            for owner, text, *hit in self._compared(found, rows):
                best[owner, text] = max(best.get((owner, text), hit), hit, key=lambda h: (h[2], -h[0]))
        for (owner, text), hit in sorted(best.items()):
            yield owner, self.ids[text], *hit

    def clean(self, found: words.Words) -> np.ndarray:
        """For each text, whether it holds no passage. A text is left alone once one is found."""
        clean = np.ones(len(found.first) - 1, bool)
        for rows in self._lined_up(found, clean):
            for k in range(0, len(rows), 2_000):
                some = rows[k : k + 2_000]
                clean[[owner for owner, *_ in self._compared(found, some[clean[some[:, 0]]])]] = False
        return clean


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.where(F.col(benchmark.columns[1]).isNotNull()).select(*benchmark.columns[:2]).toLocalIterator():
        hashes = np.concatenate([w.hashes for _, _, w in words.chunks(words.texts_of(pa.array([text])))])
        if len(hashes):
            ids.append(item)
            texts.append(hashes)
            size += len(hashes)
        if size >= BLOCK_WORDS:
            yield Index(ids, texts)
            ids, texts, size = [], [], 0
    if ids or not size:
        yield Index(ids, texts)


def passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, first_word, n_words, n_equal) for each benchmark text found in a document.

    A text counts as found when 13 words in a row line up with the document and at most 3
    of them differ; shorter texts as a whole, and below 10 words without a difference.
    ``benchmark`` is (integer id, text). Null and empty texts, on either side, have no match.
    """
    def finder(index: Index):
        def run(batches):
            for batch in batches:
                rows = [(first + owner, *hit) for first, _, found in words.chunks(words.texts_of(batch.column(1)))
                        for owner, *hit in index.hits(found)]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                    names=["id", "item_id", "first_word", "n_words", "n_equal"])
        return run

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, item_id long, first_word long, n_words long, n_equal long"
    return reduce(DataFrame.unionAll, [texts.mapInArrow(finder(index), schema) for index in _indexes(benchmark)])


def without_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    at_text = docs.columns.index(text_column)

    def cleaner(index: Index):
        def run(batches):
            for batch in batches:
                clean = [index.clean(found) for _, _, found in words.chunks(words.texts_of(batch.column(at_text)))]
                yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *clean])))
        return run

    return reduce(lambda df, index: df.mapInArrow(cleaner(index), docs.schema), _indexes(benchmark), docs)
