import random
import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cardwise.llm import repeated_strings, slices, suffix_runs
from cardwise.llm.repeated_strings import WINDOW, without_repeated_strings

from .conftest import prose


def brute_force(corpus):
    texts = {i: (text or "").encode() for i, text in corpus}
    seen, out = set(), {}
    for i in sorted(texts):
        data, gone = texts[i], bytearray(len(texts[i]))
        for k in range(len(data) - WINDOW + 1):
            window = data[k:k + WINDOW]
            if window in seen:
                gone[k:k + WINDOW] = b"\1" * WINDOW
            seen.add(window)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in df.collect()}


@pytest.mark.parametrize("crowded", [2, 20_000])
def test_removed_bytes_equal_brute_force(spark, documents, corpus, monkeypatch, crowded):
    monkeypatch.setattr(repeated_strings, "CROWDED", crowded)
    expected = brute_force(corpus)
    assert sum(r[1] > 0 for r in expected.values()) > 60
    assert result(without_repeated_strings(documents)) == expected
    monkeypatch.setattr(slices, "SLICE_BYTES", 9000)
    monkeypatch.setattr(slices, "BUCKET_BYTES", 30000)
    monkeypatch.setattr(repeated_strings, "PIECE_BYTES", 5000)
    assert result(without_repeated_strings(documents)) == expected
    rng = random.Random(6)
    source = prose(77, 600)
    cuts = [(rng.randrange(3000), rng.randrange(60, 260)) for _ in range(300)]
    mixed = [(i, "".join(source[a:a + n] for a, n in rng.sample(cuts, 4)) + "ab" * rng.randrange(90)) for i in range(120)]
    assert result(without_repeated_strings(spark.createDataFrame(mixed, "doc_id long, text string"))) == brute_force(mixed)


def test_merge_gives_order_and_shared_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(rng.randrange(30))) for _ in range(11)]
    coded = [suffix_runs.front_coded(run) for run in runs]
    assert [[string for _, string in suffix_runs.decoded(*c)] for c in coded] == runs
    order = list(suffix_runs.merged([suffix_runs.decoded(*c) for c in coded]))
    strings = [string for *_, string in order]
    assert strings == sorted(sum(runs, []))
    assert [[string for r, _, string in order if r == k] for k in range(len(runs))] == runs
    assert [n for _, n, _ in order[1:]] == [suffix_runs.common_prefix(a, b) for a, b in zip(strings, strings[1:])]


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeated_strings(spark.createDataFrame([], schema)).collect() == []
    text = prose(5, 30)
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None), (5, "x " + text)], schema)
    got = sorted((str(r.doc_id), r.n_bytes - r.n_removed) for r in without_repeated_strings(rows).collect())
    assert got == [("4", len(text)), ("4", len(text)), ("5", 2), ("None", 0), ("None", 0)]


def test_suffixes_take_memory_for_one_bucket_at_a_time(monkeypatch):
    """Made-up words in texts that all come twice, so that every suffix is sorted."""
    monkeypatch.setattr(repeated_strings, "PIECE_BYTES", 1 << 13)
    letters = random.Random(1)
    words = ["".join(letters.choices("abcdefgh", k=7)) for _ in range(40_000)]
    texts = [" ".join(words[k:k + 400]) for k in range(0, len(words), 400)] * 2
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})

    def peak(buckets):
        asked = repeated_strings._ask_seeds(buckets)((pa.scalar(0),), table)
        counts = pa.concat_tables([repeated_strings._count_seeds(asked.filter(pc.equal(asked["bucket"], b)))
                                   for b in asked["bucket"].unique()])
        tracemalloc.start()
        repeated_strings._sort_suffixes(buckets)((pa.scalar(0),), table, counts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(64) < 0.75 * peak(1)
