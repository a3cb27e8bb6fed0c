"""Near-duplicate embeddings: quantised tile products with rigorous error bounds.

Every vector is compared with every other one, tile by tile. A tile multiplies vectors
rounded to 8-bit integers. How far rounding can move a cosine follows from the length of
each vector's own rounding error, so most pairs are decided by the product alone; only
those that the error leaves open are computed again in double precision. The result is
that of comparing all pairs exactly.

Equal vectors are folded into one first. Tiles return a count and one edge for each
vector, never pairs. The work grows with the square of the number of distinct vectors and
is spread over tasks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardwise.llm.storage import stored
from cardwise.operators.identity import connected_components

#: A task compares two blocks of at most this many bytes in double precision.
BLOCK_BYTES = 32 << 20
#: Smaller tables still use this many blocks, of no fewer vectors than a tile has.
MIN_BLOCKS = 6
TILE = 1024
#: Products of 8-bit integers add up exactly in single precision over this many dimensions.
EXACT_DIMS = 1024
#: Allowance for rounding in the bounds' own arithmetic.
SLACK = 1e-5
_PAIRS_AT_ONCE = 1 << 15

_PACKED = "vec_id long, vector_key binary, vector binary"


def _packed(kind: np.dtype):
    """Vectors as bytes, with a digest; null where a vector cannot be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column("embedding"):
                values = None if not row.is_valid else row.values.to_numpy(zero_copy_only=False).astype(kind)
                usable = values is not None and np.isfinite(values).all() and values.any()
                rows.append(values.tobytes() if usable else None)
            keys = [None if row is None else hashlib.blake2b(row, digest_size=16).digest() for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(keys, pa.binary()),
                                              pa.array(rows, pa.binary())], names=["vec_id", "vector_key", "vector"])
    return run


class Quantised:
    """Vectors of one length, and their directions rounded to 8-bit integers.

    The unit vector ``u`` equals ``step * q + e`` with integers ``q`` from -127 to 127;
    ``error`` is the length of ``e``.
    """

    def __init__(self, vectors: np.ndarray):
        x = vectors.astype(np.float64)
        # Scaling by powers of two is exact and keeps squares within range.
        self.x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.x, self.x))
        units = self.x / self.norms[:, None]
        step = np.abs(units).max(axis=1) / 127
        self.q = np.rint(units / step[:, None]).astype(np.int8)
        self.error = np.sqrt(((units - self.q * step[:, None]) ** 2).sum(axis=1))
        self.step = step.astype(np.float32)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of two sets of 8-bit vectors."""
    parts = [a[:, k:k + EXACT_DIMS].astype(np.float32) @ b[:, k:k + EXACT_DIMS].astype(np.float32).T
             for k in range(0, a.shape[1], EXACT_DIMS)]
    return sum(parts[1:], parts[0])


def linked_pairs(v: Quantised, rows: slice, columns: slice, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of the tile whose cosine is at least ``min_cosine``."""
    near = products(v.q[rows], v.q[columns])
    near *= v.step[rows, None]
    near *= v.step[None, columns]
    # |u.v - u'.v'| = |e.v + u'.f| <= |e| + |u'| |f| for unit vectors u, v, their rounded
    # forms u', v' and the errors e, f; and |u'| <= 1 + |e|.
    widest = v.error[rows].max() + (1 + v.error[rows].max()) * v.error[columns].max() + SLACK
    i, j = np.nonzero(near >= min_cosine - widest)
    cosine = near[i, j].astype(np.float64)
    i, j = i + rows.start, j + columns.start
    bound = v.error[i] + (1 + v.error[i]) * v.error[j] + SLACK
    linked = cosine - bound >= min_cosine
    open_pairs = np.flatnonzero(~linked & (cosine + bound >= min_cosine))
    for start in range(0, len(open_pairs), _PAIRS_AT_ONCE):
        part = open_pairs[start:start + _PAIRS_AT_ONCE]
        a, b = i[part], j[part]
        linked[part] = np.einsum("ij,ij->i", v.x[a], v.x[b]) / (v.norms[a] * v.norms[b]) >= min_cosine
    return i[linked], j[linked]


def joined(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``i`` and ``j``; ``roots`` names every set by its first member."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return roots
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (above := roots[roots]).tobytes() != roots.tobytes():
            roots = above


def _links(min_cosine: float, kind: np.dtype):
    """Compare the vectors of two blocks, or those of one block with each other."""
    def run(table: pa.Table) -> pa.Table:
        pair = table["pair"][0].as_py()
        lengths = pa.compute.binary_length(table["vector"]).to_numpy()
        found = []
        for length in np.unique(lengths):
            part = table.filter(pa.array(lengths == length)).sort_by("block")
            vectors = np.frombuffer(b"".join(part["vector"].to_pylist()), kind).reshape(part.num_rows, -1)
            v, copies, ids = Quantised(vectors), part["copies"].to_numpy(), part["first_id"].to_numpy()
            cut = np.searchsorted(part["block"].to_numpy(), pair["high"]) if pair["low"] < pair["high"] else 0
            n = part.num_rows
            links, roots = np.zeros(n), np.arange(n)
            for top in range(0, cut or n, TILE):
                rows = slice(top, min(top + TILE, cut or n))
                for left in range(cut or top, n, TILE):
                    i, j = linked_pairs(v, rows, slice(left, min(left + TILE, n)), min_cosine)
                    if left == top and not cut:
                        i, j = i[i < j], j[i < j]
                    links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
                    roots = joined(roots, i, j)
            hit = np.flatnonzero(links)
            found.append(pa.table({"vector_key": part["vector_key"].take(hit), "links": links[hit].astype(np.int64),
                                   "u": ids[hit], "v": ids[roots[hit]]}))
        return pa.concat_tables(found)
    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Group vectors that are linked, directly or over others, by a cosine of at least
    ``min_cosine``.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of float or double);
    other columns are ignored. Returns a row for each input row: ``vec_id, n_links,
    component_id, kept``, where ``n_links`` counts the other rows linked directly, a
    component is named by its smallest vec_id, and only that row is kept. Null and zero
    vectors, those with null or non-finite components and rows without a vec_id are linked
    with nothing and kept. Vectors of different lengths are never linked. Rows that repeat
    a vec_id count as rows of their own, and their vectors share a component if that
    vec_id is the smallest of both.
    """
    kind = np.dtype(np.float64 if vectors.schema["embedding"].dataType.elementType == DoubleType() else np.float32)
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                  .mapInArrow(_packed(kind), _PACKED), "vectors")
    distinct = stored(rows.where("vec_id is not null and vector is not null").groupBy("vector_key", "vector")
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    n, size = distinct.agg(F.count("*"), F.sum(F.length("vector")) * (8 // kind.itemsize)).first()
    blocks = max(-(-(size or 0) // BLOCK_BYTES), min(MIN_BLOCKS, n // TILE), 1)
    block = F.pmod(F.xxhash64("vector_key"), F.lit(blocks))
    # A block meets every block once, itself included: (low, high).
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")))
    found = stored(distinct.withColumn("block", block).withColumn("pair", F.explode(meets))
                   .repartition(blocks * (blocks + 1) // 2, "pair")
                   .groupBy("pair").applyInArrow(_links(min_cosine, kind), "vector_key binary, links long, u long, v long"),
                   "vector-links")
    components = connected_components(found.where("u != v").select("u", "v").distinct())
    named = (distinct.select("vector_key", "first_id", "copies")
             .join(found.groupBy("vector_key").agg(F.sum("links").alias("links")), "vector_key", "left")
             .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    key = F.when(F.col("vec_id").isNotNull(), F.col("vector_key")).alias("vector_key")
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("vec_id", key).join(named, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
