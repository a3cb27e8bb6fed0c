"""Vectorised word splitting and 64-bit hashing over Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes depend on the words alone, so they agree
between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C13)
_GRAM_FACTOR = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking 64-bit value for each byte value.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lowered(flat: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[flat]


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts
    (with the total length at the end). A null text has no bytes."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive pieces whose texts hold about ``size`` bytes."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray
    #: byte range of each word in the batch's bytes
    starts: np.ndarray
    ends: np.ndarray
    #: index of each text's first word, with the number of words at the end
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Split and hash the words of every text; ``lower`` folds A-Z first, and
    ``between`` tells for each byte value whether it separates words."""
    flat, offsets = text_bytes(texts)
    inside = np.zeros(len(flat) + 1, bool)
    inside[:-1] = ~between[flat]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    begins = offsets[:-1][offsets[:-1] < len(flat)]
    first[begins] = inside[begins]
    last = inside[:-1] & ~inside[1:]
    cut = offsets[1:][offsets[1:] > 0] - 1
    last[cut] = inside[cut]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, counts)
    lengths = ends - starts
    packed = flat[inside[:-1]]
    where = np.cumsum(lengths) - lengths
    place = np.arange(len(packed)) - np.repeat(where, lengths)
    codes = _BYTE_CODES[_LOWER[packed]] if lower else _BYTE_CODES[packed]
    hashes = np.add.reduceat(codes * powers(_WORD_FACTOR, int(lengths.max()))[place], where)
    return Words(mix(hashes + lengths.astype(np.uint64)), starts, ends, counts)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive entries; callers drop those that
    cross from one text into the next."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out *= _GRAM_FACTOR
        out += hashes[k:k + size]
    return mix(out)


def gram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``n``-grams inside single texts start, and how many each text has."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(offsets[:-1] - before, counts), counts
