"""Words of whole texts as 64-bit hashes, computed for a batch of texts at a time.

A word's hash is a polynomial over its bytes, taken from one running sum over
the batch, so no Python object is made for a word. Texts are UTF-8; every byte
of a character outside ASCII belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once: bounds memory at about 40 times this.
CHUNK_BYTES = 500_000
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Kinds of bytes for ``cut_letters``: other, ASCII but no letter, letter.
_KINDS = np.zeros(256, np.uint8)
_KINDS[:128] = [1 + chr(b).isalpha() for b in range(128)]

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(0, np.uint64)
_INVERSES = np.ones(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def letters(data: np.ndarray) -> np.ndarray:
    """2 for bytes of letters of ASCII and Latin-1, 1 for the rest of ASCII, 0 for other bytes."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs for times and divided by
    kinds[lead] = kinds[lead + 1] = 2
    return kinds


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        size = max(n, CHUNK_BYTES)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _INVERSES = np.cumprod(steps)
    return _POWERS, _INVERSES


class Words:
    """Words of some texts: ``hashes``, the byte spans ``starts`` and ``ends``
    in ``data``, and ``first``: text ``i`` has words ``first[i]:first[i + 1]``.
    With ``cut_letters``, words also end between a letter and an ASCII sign; not after an apostrophe."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes, lower: bool, cut_letters: bool = False):
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        inside = inside[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        before[cuts] = False
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        ends = offsets[1:][offsets[1:] > 0]
        after[ends - 1] = False
        if cut_letters:
            self.kinds = letters(data)
            left, right = self.kinds[:-1], self.kinds[1:]
            cuts = np.flatnonzero((left + right == 3) & (left * right == 2) & ((right == 1) | (data[:-1] != 39)))
            after[cuts] = before[cuts + 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        powers, inverses = _powers(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[lower][data] * powers[: len(data)], out=total[1:])
        self._total, self._inverses = total, inverses[self.starts]
        self.hashes = self.stems(len(data))
        self.data = data
        self.first = np.searchsorted(self.starts, offsets)

    def stems(self, n: int) -> np.ndarray:
        """The hash of each word's first ``n`` bytes."""
        return mix((self._total[np.minimum(self.starts + n, self.ends)] - self._total[self.starts]) * self._inverses)

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array of large strings, null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def chunks(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True,
           cut_letters: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first text, end, words) for runs of whole texts of about ``CHUNK_BYTES``."""
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end, Words(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], separators, lower, cut_letters)
        start = end


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` words, wherever one starts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)
