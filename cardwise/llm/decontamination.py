"""Find documents that contain passages of a benchmark, word substitutions included.

A spaced seed is a mask laid over consecutive words that ignores some of them. Two
masks suffice to meet every stretch of 13 words in which any two are replaced: one of
them can always be placed so that it ignores both. Seeds of the documents are looked up
among the benchmark's seeds; around each hit, text and item are aligned and compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm import hashing
from cardwise.llm.storage import stored

#: 1 marks a word that a seed reads, 0 one that it ignores.
MASKS = ("11101011", "11001111")
#: A passage is a stretch of this many words with at most so many substitutions.
PASSAGE_WORDS = 13
SUBSTITUTIONS = 2
#: Items of fewer words cannot be told from ordinary speech and match nothing.
LEAST_WORDS = 5
#: Benchmark text that one scan of the documents looks for.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22
MATCHES = "doc_id long, item_id long, first_word long, matched_words long, item_words long"


def _words(texts: pa.Array) -> hashing.Words:
    return hashing.split_words(texts, lower=True, between=hashing.PUNCTUATION)


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the mask at every word, also where it crosses into the next text."""
    size = max(0, len(hashes) - len(mask) + 1)
    out = np.full(size, int(mask, 2), np.uint64)
    for k, read in enumerate(mask):
        if read == "1":
            out = out * np.uint64(0xD1342543DE82EF95) + hashes[k:k + size]
    return hashing.mix(out)


class _Index:
    """The seeds of a block of benchmark items. Items shorter than a passage are
    looked up as a whole, by the hash of all their words."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = _words(texts)
        self.ids, self.hashes, self.offsets = ids, words.hashes, words.offsets
        sizes = np.diff(words.offsets)
        self.tables = []
        for mask in MASKS:
            starts, counts = hashing.gram_starts(words.offsets, len(mask))
            owners = np.repeat(np.arange(len(sizes)), counts)
            use = sizes[owners] >= PASSAGE_WORDS
            self._add(mask, _seeds(words.hashes, mask)[starts][use], owners[use], (starts - words.offsets[owners])[use])
        for n in range(LEAST_WORDS, PASSAGE_WORDS):
            owners = np.flatnonzero(sizes == n)
            if len(owners):
                self._add("1" * n, _seeds(words.hashes, "1" * n)[words.offsets[owners]], owners, np.zeros(len(owners), int))

    def _add(self, mask: str, seeds: np.ndarray, owners: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
        self.tables.append((mask, seeds[order], owners[order], places[order], present))

    def alignments(self, words: hashing.Words) -> np.ndarray:
        """Distinct rows (text, item, shift) of texts and items that share a seed;
        the item's first word lies at the text's word ``shift``."""
        found = []
        for mask, seeds, owners, places, present in self.tables:
            own = _seeds(words.hashes, mask)
            at = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(seeds, own[at], "left"), np.searchsorted(seeds, own[at], "right")
            many = high - low
            entry = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
            at = np.repeat(at, many)
            text = np.searchsorted(words.offsets, at, "right") - 1
            inside = at + len(mask) <= words.offsets[text + 1]
            shift = at - words.offsets[text] - places[entry]
            found.append(np.stack([text, owners[entry], shift], axis=1)[inside])
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """For each alignment that holds a passage: text, item, the first matching
        word of the text, matching words and words of the item."""
        words = _words(texts)
        for text, item, shift in self.alignments(words).tolist():
            own = words.hashes[words.offsets[text]:words.offsets[text + 1]]
            asked = self.hashes[self.offsets[item]:self.offsets[item + 1]]
            a, b = max(0, shift), min(len(own), shift + len(asked))
            same = own[a:b] == asked[a - shift:b - shift]
            size = min(PASSAGE_WORDS, len(asked))
            allowed = SUBSTITUTIONS if len(asked) >= PASSAGE_WORDS else 0
            total = np.r_[0, np.cumsum(same)]
            good = np.flatnonzero(total[size:] - total[:-size] >= size - allowed)
            if len(good):
                covered = np.zeros(len(same) + 1, int)
                np.add.at(covered, good, 1)
                np.add.at(covered, good + size, -1)
                hit = same & (np.cumsum(covered[:-1]) > 0)
                yield text, item, a + int(hit.argmax()), int(hit.sum()), len(asked)


def _blocks(benchmark: DataFrame) -> Iterator[_Index]:
    """Cut the benchmark into blocks of bounded size; every document meets each."""
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
                   .dropDuplicates(), "benchmark")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        ids = rows["item_id"].to_pylist()
        yield _Index(np.array(ids, object), pa.array(rows["text"].to_pylist(), pa.string()))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    Words are runs of letters and digits, with A-Z folded. A match holds at least 13
    consecutive words of an item, two of which may differ; an item of 5 to 12 words
    must occur as a whole. Returns a row for each document and item: ``doc_id, item_id,
    first_word`` (its index in the document), ``matched_words, item_words``, of the
    alignment that matches most. Clean documents have no row; null and empty texts are
    clean. Repeated rows give one result, and extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)  # at most BLOCK_BYTES of text

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in hashing.slices(batch):
                    rows = list(shared.value.matches(part.column("text")))
                    ids = part.column("doc_id")
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([r[0] for r in rows], pa.int64())),
                         pa.array([shared.value.ids[r[1]] for r in rows], pa.int64()),
                         *(pa.array([r[k] for r in rows], pa.int64()) for k in (2, 3, 4))],
                        names=["doc_id", "item_id", "first_word", "matched_words", "item_words"])
        found = found.unionByName(docs.mapInArrow(run, MATCHES))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("matched_words"), "first_word", F.desc("item_words"))
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no benchmark passage (see
    :func:`benchmark_matches`). Rows are judged where they are, without a shuffle."""
    for index in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in hashing.slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in shared.value.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
