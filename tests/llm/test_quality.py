import random

from cardwise.llm import quality

from .conftest import prose


def brute_force(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_equal_brute_force(spark, documents, corpus):
    rng = random.Random(4)
    odd = [(1000 + i, "".join(rng.choice("ab \n\t\x0b\f\r#é\xa0") for _ in range(rng.randrange(80)))) for i in range(300)]
    for docs, texts in ((documents, corpus), (spark.createDataFrame(odd, "doc_id long, text string"), odd)):
        got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in quality.with_text_statistics(docs).collect()}
        assert got == {i: brute_force(t) for i, t in texts}


def test_repeated_windows_with_similar_hashes(spark):
    """The hashes of "w1325644 b c" and "w1355751 b c" agree in their upper 40 bits."""
    text = "w1325644 b c 1 w1355751 b c 2 w1325644 b c 3 w1355751 b c 4"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality.with_text_statistics(docs).first().n_repeat_words == brute_force(text)[-1] == 12


def test_boilerplate_lines(spark):
    notice = "Subscribe to our   newsletter today"
    rows = [(i, prose(i, 90) + "\n" + (notice if i % 2 else notice.upper()), "shop") for i in range(30)]
    long_menu = " ".join(f"menu{k}" for k in range(400))
    rows += [(100 + i, prose(50 + i, 70) + "\n" + long_menu, "blog") for i in range(20)]
    rows += [(200 + i, prose(99, 80), "copies") for i in range(40)]
    rows += [(300, "too short", "shop"), (301, None, None), (302, "again and again " * 40, "shop"), (303, notice, "other")]
    docs = spark.createDataFrame([(*r, 1) for r in rows + rows[:1]], "doc_id long, text string, source string, kept int")
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    assert got[0].n_boilerplate_words == 0 and got[0].clean_text == rows[0][1] and got[0].kept
    assert got[5].n_boilerplate_words == 5 and got[5].clean_text == prose(5, 90) and got[5].kept
    assert got[100].kept and not any(got[100 + i].kept for i in range(1, 20))
    assert all(got[200 + i].kept for i in range(40))
    assert not any(got[i].kept for i in range(300, 304)) and all(got[i].base_failed for i in range(300, 304))


def test_shared_line_of_a_large_host(spark):
    """Twelve of 300 texts share a line: few of the host's, but enough to be boilerplate."""
    rows = [(i, prose(i, 60) + ("\nRead our other pages" if i % 25 == 0 else ""), "large") for i in range(300)]
    got = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("n_boilerplate_words = 4").collect()} == set(range(25, 300, 25))
    assert got.where("n_boilerplate_words not in (0, 4)").count() == 0


def test_empty_table(spark):
    assert quality.judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_filter_on_the_verdict_is_not_copied_into_the_statistics(spark):
    docs = spark.createDataFrame([(1, prose(1, 4000), "shop"), (2, "short", "shop")], "doc_id long, text string, source string")
    assert [r.doc_id for r in quality.judge_documents(docs).where("kept").collect()] == [1]
    plan = quality.judge_documents(docs).where("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert not any("split(" in line for line in plan.split("\n") if line.lstrip(" :+-").startswith("Filter"))
