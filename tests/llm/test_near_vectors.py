import numpy as np
import pytest

from cardwise.llm import near_vectors
from cardwise.llm.near_vectors import near_duplicate_vectors


def brute_force(rows, min_cosine):
    """``{vec_id: (n_links, component_id, kept)}`` for rows with different ids."""
    usable = {i: np.array(v, np.float64) for i, v in rows
              if v is not None and None not in v and np.isfinite(np.array(v, np.float64)).all() and np.any(v)}
    near = {i: {j for j, w in usable.items() if i != j and len(v) == len(w)
                and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= min_cosine} for i, v in usable.items()}
    out = {}
    for i, _ in rows:
        reached, waiting = {i}, [i]
        while waiting:
            new = near.get(waiting.pop(), set()) - reached
            reached |= new
            waiting += new
        out[i] = (len(near.get(i, ())), min(reached), min(reached) == i)
    return out


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


@pytest.fixture(scope="module")
def rows():
    """Clusters of growing width, so that many cosines lie near the limit; copies; odd vectors."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    found = [c + rng.normal(size=24) * width for c in centres for width in np.linspace(0.05, 0.6, 25)]
    found += [found[5]] * 30 + [found[9] * 3.5]
    vectors = [np.float32(v).tolist() for v in found] + [
        None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0], [2.0], [-1.0]]
    return list(enumerate(vectors))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_equals_brute_force(spark, rows, kind):
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                               f"vec_id long, embedding array<{kind}>, component int, u string").repartition(4)
    assert result(near_duplicate_vectors(df)) == brute_force(rows, 0.9)


def test_many_blocks_and_tiles(spark, rows, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_BYTES", 12000)
    monkeypatch.setattr(near_vectors, "TILE", 16)
    monkeypatch.setattr(near_vectors, "EXACT_DIMS", 10)
    monkeypatch.setattr(near_vectors, "_PAIRS_AT_ONCE", 7)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert result(near_duplicate_vectors(df, 0.8)) == brute_force(rows, 0.8)


def test_bounds_hold_and_settle_most_pairs():
    rng = np.random.default_rng(4)
    v = near_vectors.Quantised(rng.normal(size=(300, 64)) * 10.0 ** rng.integers(-150, 150, (300, 1)))
    units = v.x / v.norms[:, None]
    off = np.abs(near_vectors.products(v.q, v.q) * v.step[:, None] * v.step - units @ units.T)
    assert (off <= v.error[:, None] + (1 + v.error[:, None]) * v.error + near_vectors.SLACK).all()
    assert v.error.max() < 0.02


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    df = spark.createDataFrame([(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.1])], schema)
    got = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in near_duplicate_vectors(df).collect())
    assert got == [("2", 2, "2", True), ("4", 2, "2", False), ("4", 2, "2", False), ("None", 0, "None", True)]
