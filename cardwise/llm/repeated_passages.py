"""Remove passages that an earlier document already has, found by fixed-block anchors.

Every text is cut into non-overlapping blocks of seven words, the anchors. Whatever 13
consecutive words two texts share, they contain one whole anchor of either text, so the
anchors are indexed and probed with every rolling window of seven words. Hits are
extended to windows of 13 words, and overlapping windows to maximal exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwise.llm import hashing, slices

WINDOW = 13
#: A window of 2 * BLOCK - 1 words holds a whole block wherever it starts.
BLOCK = (WINDOW + 1) // 2

_ANCHOR, _REPEATED = 1, 2


def _probes(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every rolling window of BLOCK words in texts long enough to hold a repeat:
    where it starts, its hash, and whether it is an anchor of its text."""
    at, counts = hashing.gram_starts(offsets, BLOCK)
    long = np.repeat(np.diff(offsets) >= WINDOW, counts)
    start = np.repeat(offsets[:-1], counts)
    at, start = at[long], start[long]
    return at, hashing.grams(words, BLOCK)[at], (at - start) % BLOCK == 0


def _ask_anchors(buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, found, anchor = _probes(*slices.slice_words(table))
        order = np.argsort(found)
        found = found[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        flags = np.zeros(len(first), np.uint8)
        if len(first):
            flags = (np.maximum.reduceat(anchor[order], first) * _ANCHOR
                     + (np.diff(np.r_[first, len(found)]) > 1) * _REPEATED).astype(np.uint8)
        keys = found[first]
        # The bucket fixes the upper half of a hash well enough; extending the hits is exact.
        return slices.to_buckets(key[0].as_py(), keys, buckets, keys=keys.astype(np.uint32), flags=flags)
    return run


def _probe_anchors(table: pa.Table) -> pa.Table:
    """For every hash that slices asked about: is it an anchor, and not its only place?"""
    keys, offsets = slices.unpacked_keys(table, np.uint32)
    flags, _ = slices.unpacked(table["flags"], np.uint8)
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    first = np.flatnonzero(new)
    sorted_flags = flags[order]
    places = np.add.reduceat(1 + (sorted_flags & _REPEATED), first)
    hit = (np.bitwise_or.reduceat(sorted_flags, first) & _ANCHOR > 0) & (places > 1)
    out = np.zeros(len(keys), np.uint8)
    out[order] = hit[np.cumsum(new) - 1]
    bits = [np.packbits(out[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.table({"bucket": table["bucket"], "slice": table["slice"], "answer": pa.array(bits, pa.binary())})


def _windows(words: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of WINDOW words starts, its hash and its document."""
    at, counts = hashing.gram_starts(offsets, WINDOW)
    return at, hashing.grams(words, WINDOW)[at], np.repeat(ids, counts)


def _extend_hits(buckets: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        words, offsets = slices.slice_words(table)
        at, found, _ = _probes(words, offsets)
        keys, which = np.unique(found, return_inverse=True)
        sizes = np.diff(slices.bucket_cuts(keys, buckets))
        bits = [np.unpackbits(np.frombuffer(answer, np.uint8), count=n) for answer, n in zip(
            replies.sort_by("bucket")["answer"].to_pylist(), sizes[sizes > 0])]
        hits = np.zeros(len(words) + 1, np.int64)
        if bits:
            hits[at + 1] = np.concatenate(bits)[which]
        hits = np.cumsum(hits)
        at, windows, owners = _windows(words, offsets, slices.doc_ids(table))
        use = hits[at + WINDOW - BLOCK + 1] > hits[at]
        windows, owners = windows[use], owners[use]
        order = np.lexsort((owners, windows))
        windows, owners = windows[order], owners[order]
        first = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]][:len(windows)])
        return slices.to_buckets(key[0].as_py(), windows[first], buckets, owners=owners[first])
    return run


def _later(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each window: does an equal one belong to a smaller document?"""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    out = np.zeros(len(keys), bool)
    out[order] = owners > owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Tell each slice which of its windows start in an earlier document elsewhere."""
    keys, offsets = slices.unpacked_keys(table)
    later = _later(keys, slices.unpacked(table["owners"], np.int64)[0])
    return slices.answers(table, keys[later], np.r_[0, np.cumsum(later)][offsets])


def _remove(table: pa.Table, replies: pa.Table) -> pa.Table:
    words, offsets = slices.slice_words(table)
    at, windows, owners = _windows(words, offsets, slices.doc_ids(table))
    elsewhere = slices.answered(replies, np.uint64)
    before_all = np.full(len(elsewhere), np.iinfo(np.int64).min)
    starts = at[_later(np.r_[elsewhere, windows], np.r_[before_all, owners])[len(elsewhere):]]
    covered = np.zeros(len(words) + WINDOW + 1, np.int64)
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    removed = np.cumsum(covered)[:len(words)] > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    heads = offsets[:-1][offsets[:-1] < len(words)]
    begins[heads] = removed[heads]
    total, spans = np.r_[0, np.cumsum(removed)][offsets], np.r_[0, np.cumsum(begins)][offsets]
    kept = [b" ".join(compress((text or b"").split(), (~removed[a:b]).tobytes())) for text, a, b in zip(
        table["text"].cast(pa.large_binary()).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(offsets), "n_removed": np.diff(total),
                     "n_repeats": np.diff(spans), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word inside 13 consecutive words that also start in a document
    with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    a row for each input row: ``doc_id, n_words, n_removed, n_repeats`` (maximal removed
    runs) and ``kept_text``, the other words joined by single spaces. Windows are judged
    on the input. A null or empty text has no words. Rows of one doc_id are no earlier
    documents to each other; a null doc_id comes after all others.
    """
    texts, buckets = slices.sliced(docs)
    hits = (texts.groupBy("slice").applyInArrow(_ask_anchors(buckets), "bucket long, slice long, keys binary, flags binary")
            .groupBy("bucket").applyInArrow(_probe_anchors, slices.ANSWER))
    repeats = (slices.with_answers(texts, hits, _extend_hits(buckets), "bucket long, slice long, keys binary, owners binary")
               .groupBy("bucket").applyInArrow(_earlier_elsewhere, slices.ANSWER))
    return slices.with_answers(texts, repeats, _remove,
                               "doc_id long, n_words long, n_removed long, n_repeats long, kept_text string")
