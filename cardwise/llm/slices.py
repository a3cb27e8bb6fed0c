"""Texts in slices of bounded size that exchange packed arrays with hash buckets.

Comparing every window of a corpus by a plain join would send one row for each window.
Here a slice of some megabytes of text sends each distinct hash once, as arrays with one
row per slice and bucket, and gets an array back. A window that a third of all texts
share thus reaches its bucket once per slice, and the texts are shuffled once, however
often they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm import hashing

SLICE_BYTES = 8 << 20
#: Work on a slice goes through its texts in batches of about this many bytes.
PIECE_BYTES = 1 << 20
#: A bucket gets the hashes of about this much text.
BUCKET_BYTES = 32 << 20
#: Stands for a null doc_id, which comes after all others.
NO_ID = np.iinfo(np.int64).max


def sliced(docs: DataFrame, *more: Column) -> tuple[DataFrame, int]:
    """``doc_id, text``, the columns ``more`` and ``slice`` of all rows, kept together by
    slice, and the number of buckets that suits the size of the texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_of = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // SLICE_BYTES + 1))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more, slice_of.alias("slice"))
    return rows.repartition("slice"), size // BUCKET_BYTES + 1


def doc_ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(NO_ID).to_numpy()


def pieces(table: pa.Table, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The table's rows in order, in batches of about ``size`` bytes of text."""
    for batch in table.combine_chunks().to_batches():
        yield from hashing.slices(batch, size=size)


def slice_words(table: pa.Table, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the slice, and where each text starts among them."""
    parts = [hashing.split_words(part.column("text"), lower) for part in pieces(table)]
    return (np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)]),
            np.cumsum(np.concatenate([[0], *(np.diff(p.offsets) for p in parts)])).astype(np.int64))


def bucket_cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted hashes, with their number at the end."""
    width = np.uint64(min(2**64 // buckets, 2**64 - 1))
    return np.append(np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * width), len(keys))


def packed(values: np.ndarray) -> bytes:
    """The array's first bytes, then its second ones and so on: those of small numbers
    are mostly zeros, which Spark's compression of shuffled data then removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked_value(value: bytes, kind) -> np.ndarray:
    planes = np.frombuffer(value, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def to_buckets(slice_id: int, sorted_keys: np.ndarray, buckets: int, keys: np.ndarray | None = None,
               **columns: np.ndarray) -> pa.Table:
    """One row for each bucket that the sorted hashes reach: its share of ``keys`` (by
    default the hashes), as steps from one to the next, and of the other arrays."""
    pa.default_memory_pool().release_unused()  # workers keep what earlier groups needed
    cuts = bucket_cuts(sorted_keys, buckets)
    used = np.flatnonzero(np.diff(cuts))
    keys = sorted_keys if keys is None else keys
    steps = keys - np.r_[keys[:1] * 0, keys[:-1]]
    steps[cuts[used]] = keys[cuts[used]]
    return pa.table({"bucket": pa.array(used, pa.int64()), "slice": pa.array(np.full(len(used), slice_id), pa.int64())}
                    | {name: pa.array([packed(values[cuts[k]:cuts[k + 1]]) for k in used], pa.binary())
                       for name, values in ({"keys": steps} | columns).items()})


def unpacked(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of all rows as one, and where each row's part starts."""
    parts = [unpacked_value(value.as_py(), kind) for value in column]
    return np.concatenate(parts or [np.zeros(0, kind)]), np.cumsum([0, *map(len, parts)])


def unpacked_keys(table: pa.Table, kind=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = unpacked(table["keys"], kind)
    for a, b in zip(offsets[:-1], offsets[1:]):
        np.cumsum(keys[a:b], dtype=kind, out=keys[a:b])
    return keys, offsets


def answers(table: pa.Table, values: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Send each asking row its part of ``values``."""
    return pa.table({"bucket": table["bucket"], "slice": table["slice"], "answer": pa.array(
        [packed(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})


ANSWER = "bucket long, slice long, answer binary"


def answered(table: pa.Table, kind) -> np.ndarray:
    """All answers to a slice, in the order of its sorted hashes."""
    return unpacked(table.sort_by("bucket")["answer"], kind)[0]


def with_answers(texts: DataFrame, replies: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(slice of texts, its replies)`` to every slice."""
    return texts.groupBy("slice").cogroup(replies.groupBy("slice")).applyInArrow(function, schema)
