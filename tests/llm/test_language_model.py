import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwise.llm import slices
from cardwise.llm.language_model import ADDED, PRIOR, score_texts

from .conftest import prose


def tokens_of(text):
    words = [bytes(w).decode() for w in (text or "").encode().split()]
    return ["<s>", *("".join(c.lower() if c.isascii() else c for c in w) for w in words), "</s>"]


def brute_force(corpus, held_out, order):
    counts, texts = Counter(), {i: tokens_of(t) for i, t in corpus}
    for i, own in texts.items():
        if not held_out(i):
            counts.update(tuple(own[k:k + n]) for n in range(1, order + 1) for k in range(len(own) - n + 1))
    total = sum(c for g, c in counts.items() if len(g) == 1 and g != ("<s>",))
    distinct = sum(len(g) == 1 and g != ("<s>",) for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + ADDED) / (total + ADDED * (distinct + 1))
        return (counts[gram] + PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + PRIOR)
    return total, {i: (len(own) - 1, sum(counts[w,] > 0 for w in own[1:]),
                       sum(math.log10(chance((w,))) for w in own[1:]),
                       sum(math.log10(chance(tuple(own[max(0, k - order + 1):k + 1]))) for k in range(1, len(own))))
                   for i, own in texts.items()}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(documents, corpus, monkeypatch, order):
    monkeypatch.setattr(slices, "SLICE_BYTES", 50000)
    monkeypatch.setattr(slices, "BUCKET_BYTES", 90000)
    total, expected = brute_force(corpus, lambda i: i % 4 == 0, order)
    rows = score_texts(documents, F.col("doc_id") % 4 != 0, order).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*expected[r.doc_id][:2], total)
        assert (r.base_score, r.score) == pytest.approx(expected[r.doc_id][2:], rel=1e-9)


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    """Made-up texts whose words follow one another in a fixed order most of the time."""
    order = prose(3, 400).split()
    rows = [(i, " ".join(order[(i * 37 + k * (1 + (k % 11 == 0))) % 400] for k in range(80))) for i in range(200)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0).where("not training")
    assert all(r.score > r.base_score for r in got.collect())


def test_two_words_before_count(spark):
    rows = [(i, "red stone falls" if i % 2 else "blue stone rolls") for i in range(40)] + [(100, "red stone falls"), (101, "red stone rolls")]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.01


def test_no_training_texts_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    rows = score_texts(spark.createDataFrame([(None, "a b"), (1, None), (1, None)], schema), F.lit(False)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3] and all(r.score == r.base_score == 0 for r in rows)
