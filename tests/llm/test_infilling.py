import hashlib

from cardwise.llm import infilling


def expected(doc_id, text, seed=1):
    """The transformation of one text, written out plainly."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(df, rows):
    got = sorted(map(str, (tuple(r) for r in infilling.fill_in_middle(df).collect())))
    assert got == sorted(str((i, *expected(i, t))) for i, t in rows)
    got = sorted(map(str, (tuple(r) for r in infilling.round_trip(df).collect())))
    assert got == sorted(str((i, *expected(i, t)[:4], sha(expected(i, t)[4]), sha(t or ""))) for i, t in rows)


def test_outputs_and_restored_texts(documents, corpus):
    check(documents, corpus)


def test_short_pieces_marks_and_repeated_rows(spark, corpus, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_CHARS", 7)
    monkeypatch.setattr(infilling, "BATCH_CHARS", 300)
    rows = corpus[:60] + [(5, "same id"), (5, "other text"), (5, "same id"), (5, "same id"), (None, "no id at all"),
                          (None, "no id at all"), (None, None), (7, "has <M> inside"), (8, "<<P"), (9, "\U0001f600" * 50)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), rows)
    assert {expected(i, t)[1] for i, t in rows} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(empty).collect() == infilling.round_trip(empty).collect() == []


def test_one_shuffle(documents):
    plan = infilling.round_trip(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
