import random
import re
from collections import Counter

import numpy as np
import pytest

from cardwise.llm import collocations
from cardwise.llm.tries import ROOT, DoubleArrayTrie

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, min_count, top, percent=80):
    lower = {c: c + 32 for c in range(65, 91)}
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = Counter()
    for (lang, *words), a in kept.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i:i + n])
                inside[part] = max(inside[part], a)
    found = {}
    for p, a in kept.items():
        if 100 * inside[p] < percent * a:
            cuts = [(counts[p[:k]], counts[p[0], *p[k:]]) for k in range(2, len(p))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    stock = ["New York", "as a matter of fact", "é ü", "the", "of", "the of", "rare", "a\tb", "x.y", "UPPER", "漢 字 漢"]
    texts = ["".join(rng.choice(stock) + rng.choice([" ", " ", "  ", ", ", "\n", ". "]) for _ in range(60)) for _ in range(150)]
    return [(t, rng.choice(["en", "en", "fr", None])) for t in texts] + [
        (None, "en"), ("", "de"), ("word", "de"), ("same " * 500, "de"), (texts[0], "en"), (texts[0], "en")]


def result(spark, rows, *options):
    df = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in collocations.collocations(df, *options).collect())


def test_equals_brute_force(spark, rows):
    expected = brute_force(rows, 30, 2000)
    assert len(expected) > 30 and result(spark, rows) == expected


def test_several_tries_full_map_and_short_lists(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    monkeypatch.setattr(collocations, "MAP_BITS", 3)
    monkeypatch.setattr(collocations, "_HELD", 10)
    assert result(spark, rows, 12, 7) == brute_force(rows, 12, 7)


def test_texts_are_read_equally_often_however_many_tries(spark, rows, monkeypatch):
    read = []
    mapped = type(spark.range(0)).mapInArrow
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow",
                        lambda self, *args: read.append("text" in self.columns) or mapped(self, *args))
    few = result(spark, rows), sum(read)
    read.clear()
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    assert (result(spark, rows), sum(read)) == few


def test_phrases_are_spelled_once_however_many_tasks(spark, rows, monkeypatch):
    mapped, made = type(spark.range(0)).mapInArrow, []

    def recorded(self, *args):
        made.append(mapped(self, *args))
        return made[-1]

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", recorded)

    def reported(tasks):
        made.clear()
        df = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(tasks)
        assert collocations.collocations(df, 5, 1).count() == 4
        return sum(df.count() for df in made if "phrase" in df.columns)

    assert reported(16) < 2 * reported(2)


def test_no_phrases(spark):
    assert result(spark, []) == result(spark, [(None, None), ("too few words", "en")]) == []


def test_trie_holds_exactly_its_sequences():
    rng = np.random.default_rng(1)
    rows = np.minimum(rng.zipf(1.3, (20000, 4)), 900)
    rows[np.arange(4) >= rng.integers(1, 5, 20000)[:, None]] = 0
    trie = DoubleArrayTrie(rows)
    known = {tuple(r[:n]) for r in rows.tolist() for n in range(1, 5) if r[n - 1]}
    asked = np.concatenate([rows, np.minimum(rng.zipf(1.3, (20000, 4)), 900)])
    states = np.full(len(asked), ROOT)
    for n in range(4):
        states = trie.step(states, asked[:, n])
        assert ((states > 0) == [tuple(r[:n + 1]) in known for r in asked.tolist()]).all()


def test_trie_of_one_sequence():
    assert DoubleArrayTrie(np.array([[1, 0]])).ends.tolist() != [ROOT]
