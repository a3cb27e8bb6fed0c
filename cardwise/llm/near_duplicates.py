"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

Each document's set of word shingles is summarised by a sketch (Dahlgaard, Knudsen
and Thorup, 2017): in every round each shingle is thrown into one of the sketch's
bins with a value that rises from round to round, and each bin keeps its smallest
value. The first rounds pick bins by hash; a second series visits the bins in turn,
so that every bin is filled in the end, and the sketch stops as soon as none is
empty. Documents that agree in all coordinates of a band become candidates. Their
complete shingle sets are then compared, and only exact results count as links.

With 40 bands of 6 coordinates, two sets of similarity 0.8 miss each other with a
probability of 5e-6; more similar ones are safer still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm import hashing
from cardwise.llm.storage import stored
from cardwise.operators.identity import connected_components

BANDS = 40
BAND_WIDTH = 6
#: Candidate groups are compared in blocks of about this many documents.
BLOCK_DOCS = 2000

_ROUND_BITS = np.uint64(54)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, in one array with offsets. A
    text with fewer than ``size`` words has its whole word sequence as its only
    shingle; one without words has none."""
    words = hashing.split_words(texts, lower=True)
    starts, counts = hashing.gram_starts(words.offsets, size)
    found = hashing.grams(words.hashes, size)[starts]
    owners = np.repeat(np.arange(len(counts)), counts)
    n_words = np.diff(words.offsets)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        whole = [hashing.grams(words.hashes[words.offsets[i]:words.offsets[i + 1]], n_words[i])[0] for i in short]
        found = np.concatenate([found, hashing.mix(np.array(whole, np.uint64) + n_words[short].astype(np.uint64))])
        owners = np.concatenate([owners, short])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def sketch(items: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set; equal coordinates of two rows
    estimate the sets' Jaccard similarity. Rows of empty sets stay unfilled."""
    n = len(offsets) - 1
    out = np.full((n, bins), _EMPTY, np.uint64)
    owners = np.repeat(np.arange(n), np.diff(offsets))
    for step in range(2 * bins):
        if not len(items):
            break
        drawn = hashing.mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if step < bins:
            place = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = np.full(len(items), step - bins)
        values = hashing.mix(drawn) >> np.uint64(10) | np.uint64(step) << _ROUND_BITS
        np.minimum.at(out.reshape(-1), owners * bins + place, values)
        open_rows = (out == _EMPTY).any(axis=1)[owners]
        items, owners = items[open_rows], owners[open_rows]
    return out


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                items, offsets = shingle_sets(part.column("text"), size)
                coordinates = sketch(items, offsets, BANDS * BAND_WIDTH).reshape(-1, BANDS, BAND_WIDTH)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (part.num_rows, 1))
                for k in range(BAND_WIDTH):
                    keys = hashing.mix(keys * np.uint64(31) + coordinates[:, :, k])
                sizes = np.diff(offsets)
                set_keys = [hashlib.blake2b(items[a:b], digest_size=16).digest() if b > a else None
                            for a, b in zip(offsets[:-1], offsets[1:])]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * BANDS, pa.int32()),
                                                 pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()), bands],
                    names=["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _candidate_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch):
                items, offsets = shingle_sets(part.column("text"), size)
                sets = [items[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("cluster"), part.column("cluster_size"),
                     pa.array(sets, pa.binary())], names=["doc_id", "cluster", "cluster_size", "items"])
    return run


def link_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that it reaches over links of at
    least ``percent`` per cent similarity.

    One set at a time is compared with all others. Sets inside the largest
    component need no comparison of their own: every pair across two components
    is seen from its other side.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    roots = np.arange(n)
    asked = np.zeros(n, bool)
    member = np.zeros(int(local.max()) + 1, np.int32)
    while True:
        counts = np.bincount(roots, minlength=n)
        waiting = np.flatnonzero(~asked & (roots != counts.argmax()))
        if not len(waiting):
            return roots
        pivot = waiting[0]
        asked[pivot] = True
        own = local[begins[pivot]:begins[pivot] + sizes[pivot]]
        member[own] = 1
        shared = np.add.reduceat(member[local], begins)
        member[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[pivot] - shared)
        joined = np.unique(roots[linked])
        roots[np.isin(roots, joined)] = joined[0]


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.select(["cluster", "doc_id", "items"]).sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        clusters, ids = table["cluster"].to_numpy(), table["doc_id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["items"]]
        cuts = np.flatnonzero(np.r_[True, clusters[1:] != clusters[:-1], True])
        u, v = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            roots = link_roots(sets[a:b], percent)
            far = np.flatnonzero(roots != np.arange(b - a))
            u.append(ids[a:b][far])
            v.append(ids[a:b][roots[far]])
        return pa.table({"u": np.concatenate(u), "v": np.concatenate(v)})
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or over others.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked when their intersection is at least ``percent`` per
    cent of their union. Returns a row for each input row: ``doc_id, n_shingles,
    component_id, kept``, where the component is named by its smallest doc_id and
    only that document is kept. A document without words (or with a null text) is
    linked with nothing and kept. A null doc_id is never a component's name; such
    a row gets the component of its text, or null, and is kept only if no other
    row has its text. Rows that repeat a doc_id share its component.

    Copies with equal sets are folded into one before anything else. Candidate
    groups are compared in blocks, each in a task of its own, and every block
    returns a link per document, never all pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches(shingle_words),
                                      "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    sets = stored(sketches.where("set_key is not null and doc_id is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("first_id")), "shingle-sets")
    firsts = (sketches.join(sets.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    buckets = firsts.groupBy("band").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last")).where("v < last")
    edges = firsts.join(buckets, "band").where("doc_id > v").select(F.col("doc_id").alias("u"), "v").distinct()
    clusters = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sized = stored(clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size")), "cluster"),
                   "candidate-groups")

    bins = sized.count() // BLOCK_DOCS + 1
    blocks = F.ceil(F.col("cluster_size") / BLOCK_DOCS)
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    # The block of a document meets every block of its group once: (low, high).
    meets = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.struct(F.least(other, block).alias("low"), F.greatest(other, block).alias("high")))
    # The candidates grow with the corpus, so they are not for broadcasting.
    links = (docs.join(sized.hint("merge"), "doc_id").select("doc_id", "text", "cluster", "cluster_size")
             .mapInArrow(_candidate_sets(shingle_words), "doc_id long, cluster long, cluster_size long, items binary")
             .select("doc_id", "cluster", "items", F.explode(meets).alias("pair"),
                     F.when(blocks > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("bin"))
             .groupBy("bin", "pair").applyInArrow(_links(percent), "u long, v long"))
    components = connected_components(links)
    named = (sets.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))
