"""Tokenised documents packed into training sequences of a fixed length.

Texts are tokenised word by word, and each distinct word once: for vocabularies that
drop white space and split letters from signs, no token reaches beyond. Pieces are
packed online, longest first: each goes to the open sequence with the least room that
suffices, found in a bitset of free space. Only so many sequences are open; the fullest
closes first.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import words
from fleetlens.llm.shared import settled

#: Words whose tokens a task remembers; it then starts anew.
REMEMBERED, SLOTS = 1_000_000, 1 << 21
#: Sequences that are open at once, and pieces that one task packs on average.
OPEN, PACKED = 100_000, 250_000


class WordEncoder:
    """Token ids of words, for vocabularies that split at white space and between letters and signs."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer)["model"]
        suffix = model.get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for t, i in model["vocab"].items() if suffix and t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        """Words are found again in a table with one slot for each value of a hash's last bits."""
        self.keys = np.zeros(SLOTS, np.uint64)
        self.at = np.zeros(SLOTS, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, found: words.Words, some: np.ndarray) -> None:
        """Encode the words ``some``. Words of letters only are encoded many at a time, as
        each ends with its only token that ends a word."""
        signs = np.append(0, np.cumsum(found.kinds != 2))
        plain = signs[found.ends[some]] == signs[found.starts[some]]
        size = found.ends[some] - found.starts[some] + 1
        stop = np.cumsum(size)
        source = np.arange(int(stop[-1])) + np.repeat(found.starts[some] - stop + size, size)
        spaced = found.data[np.minimum(source, len(found.data) - 1)]
        spaced[stop - 1] = 32
        spaced = spaced.tobytes()
        ids, sizes = [], np.zeros(len(some), np.int64)
        # ``some`` has the plain words first.
        n = int(plain.sum())
        cuts = [0, *stop[199:n:200].tolist(), *stop[n - 1 : n].tolist()] if n else [0]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._ids([spaced[a:b].decode() for a, b in zip(cuts, cuts[1:]) if b > a])])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == n:
            sizes[:n] = np.diff(ends, prepend=0)
        else:
            n, ids = 0, np.zeros(0, np.uint32)
        begin = (stop - size).tolist()
        parts = self._ids([spaced[a : b - 1].decode("utf-8", "replace") for a, b in zip(begin[n:], stop[n:].tolist())])
        sizes[n:] = [len(p) for p in parts]
        self.ids = np.concatenate([self.ids, ids, *parts])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))

    def encode(self, found: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each word)."""
        if len(self.starts) > REMEMBERED:
            self._forget()
        slot = (found.hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        at = self.at[slot]
        new = np.flatnonzero(self.keys[slot] != found.hashes)
        if len(new):
            _, first, which = np.unique(found.hashes[new], return_index=True, return_inverse=True)
            some = new[first]
            signs = np.append(0, np.cumsum(found.kinds != 2))
            order = np.argsort(signs[found.ends[some]] != signs[found.starts[some]], kind="stable")
            place = np.empty(len(some), np.int32)
            place[order] = len(self.starts) - 1 + np.arange(len(some))
            self._learn(found, some[order])
            at[new] = place[which]
            self.at[slot[some]] = place
            self.keys[slot[some]] = found.hashes[some]
            # Of words that share a slot, the last one stays: the same for both tables.
        start, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        place = np.cumsum(size) - size
        return self.ids[np.arange(int(size.sum())) + np.repeat(start - place, size)], size


def tokenised(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) for every document, cut into pieces of ``length`` tokens.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends with
    ``end_id``, so a null or empty text is one piece of one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        # Spark runs the tasks side by side; threads within one would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer.value)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, end, found in words.chunks(words.texts_of(batch.column(1)), lower=False, cut_letters=True):
                tokens, sizes = encoder.encode(found)
                cuts = np.append(0, np.cumsum(sizes))[found.first]
                rows = []
                for i in range(end - first):
                    own = np.append(tokens[cuts[i] : cuts[i + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(ids[first + i], k // length, k, len(own[k : k + length]), own[k : k + length].tobytes()) for k in range(0, len(own), length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, "id long, piece int, start long, length long, ids binary"))


_NAMES = ["id", "piece", "start", "length", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def best_fit(sizes: list[int], length: int, most_open: int = OPEN) -> tuple[list[int], list[int]]:
    """(sequence, offset) for each piece, taken in order."""
    room, at = [[] for _ in range(length + 1)], []  # open sequences by free space
    offsets, free, count, n_open = [], 0, 0, 0
    for size in sizes:
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            sequence = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, sequence, count, n_open = length, count, count + 1, n_open + 1
        at.append(sequence)
        offsets.append(length - left)
        left -= size
        if left:
            room[left].append(sequence)
            free |= 1 << left
        else:
            n_open -= 1
        if n_open > most_open:
            fullest = (free & -free).bit_length() - 1
            room[fullest].pop()
            if not room[fullest]:
                free &= ~(1 << fullest)
            n_open -= 1
    return at, offsets


def packed(pieces: DataFrame, length: int = 2048, most_open: int = OPEN) -> DataFrame:
    """``pieces`` (id, piece, length, ...) with the sequence_id and offset where each is placed.

    Sequences hold at most ``length`` tokens and have no gaps. Every task packs its own
    pieces; their number follows the number of pieces.
    """
    pieces = settled(pieces)
    tasks = -(-pieces.count() // PACKED) or 1
    at_length = pieces.columns.index("length")

    def run(batches):
        from pyspark import TaskContext

        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        at, offsets = best_fit(table.column(at_length).to_pylist(), length, most_open)
        base = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(np.array(at, np.int64) + base)).append_column("offset", pa.array(offsets, pa.int64()))
        yield from table.to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length"), "id", "piece").mapInArrow(run, schema)
