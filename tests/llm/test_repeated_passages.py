from cardwise.llm import slices
from cardwise.llm.repeated_passages import WINDOW, without_repeated_passages


def brute_force(corpus):
    words = {i: [w.decode() for w in (text or "").encode().split()] for i, text in corpus}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][k:k + WINDOW]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - WINDOW + 1) if first[tuple(own[k:k + WINDOW])] < i for j in range(WINDOW)}
        runs = sum(k - 1 not in gone for k in gone)
        out[i] = (len(own), len(gone), runs, " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.n_repeats, r.kept_text) for r in df.collect()}


def test_removed_words_equal_brute_force(documents, corpus, monkeypatch):
    expected = brute_force(corpus)
    assert sum(r[1] > 0 for r in expected.values()) > 60
    assert result(without_repeated_passages(documents)) == expected
    monkeypatch.setattr(slices, "SLICE_BYTES", 9000)
    monkeypatch.setattr(slices, "BUCKET_BYTES", 20000)
    assert result(without_repeated_passages(documents)) == expected


def test_empty_table_and_null_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(f"w{k}" for k in range(20))
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None), (5, "x " + text)], schema)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in without_repeated_passages(rows).collect())
    assert got == [("4", 20, 0), ("4", 20, 0), ("5", 21, 20), ("None", 0, 0), ("None", 20, 20)]
