import numpy as np

from cardwise.llm import near_duplicates
from cardwise.llm.near_duplicates import near_duplicate_groups


def brute_force(corpus, size, percent):
    sets = {}
    for i, text in corpus:
        words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w)
                 for w in map(bytes.decode, (text or "").encode().split())]
        grams = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)] or [tuple(words)] * bool(words)
        sets[i] = set(grams)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_brute_force(documents, corpus):
    for size in (2, 5):
        assert result(near_duplicate_groups(documents, size)) == brute_force(corpus, size, 80)


def test_groups_larger_than_a_block(documents, corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    assert result(near_duplicate_groups(documents, 2)) == brute_force(corpus, 2, 80)


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "lonely"), (None, None)], schema)
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicate_groups(rows).collect())
    assert got == [("4", "4", True), ("4", "4", True), ("None", "4", False), ("None", "None", True), ("None", "None", True)]


def test_sketch_fills_every_bin_and_estimates_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    items = np.concatenate([pool[:1000], pool[200:1200], pool[:1]])
    rows = near_duplicates.sketch(items, np.array([0, 1000, 2000, 2001]), 240)
    assert (rows != near_duplicates._EMPTY).all()
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.12
