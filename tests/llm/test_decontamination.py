from itertools import combinations

from cardwise.llm import decontamination
from cardwise.llm.decontamination import MASKS, benchmark_matches, without_benchmark_passages

from .conftest import prose


def test_masks_meet_every_passage_with_two_substitutions():
    for changed in combinations(range(13), 2):
        assert any(all(mask[i - start] == "0" for i in changed if 0 <= i - start < len(mask))
                   for mask in MASKS for start in range(13 - len(mask) + 1)), changed


def tables(spark):
    item = [f"term{i}" for i in range(30)]
    swapped = item[4:17]
    swapped[3] = swapped[9] = "other"
    thrice = item[4:17]
    thrice[2] = thrice[6] = thrice[10] = "other"
    texts = {0: prose(1, 200), 1: f"{prose(2, 80)} {' '.join(item)} {prose(3, 50)}",
             2: "start " + " ".join(item[:13]).upper().replace(" ", ", "), 3: " ".join(item[:12]),
             4: prose(4, 30) + " " + " ".join(swapped), 5: " ".join(thrice), 6: "", 7: None, 8: "x " * 20000,
             9: "He said: one two, three four five! Yes.", 10: "one two three four six", 11: "a b"}
    docs = [(i, t, 5) for i, t in texts.items()] + [(1, texts[1], 5)]
    items = [(70, " ".join(item)), (71, "one two three four five"), (72, "a b"), (73, None), (74, ""), (70, " ".join(item))]
    return (spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
            spark.createDataFrame(items, "item_id long, text string"))


EXPECTED = {(1, 70, 30), (2, 70, 13), (4, 70, 11), (9, 71, 5)}


def test_matches_tolerate_two_substitutions(spark, monkeypatch):
    docs, items = tables(spark)
    for size in (1 << 20, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = benchmark_matches(docs, items).collect()
        assert {(r.doc_id, r.item_id, r.matched_words) for r in rows} == EXPECTED and len(rows) == 4
        kept = without_benchmark_passages(docs, items)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 7, 8, 10, 11]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert benchmark_matches(docs.limit(0), items).collect() == []
    assert benchmark_matches(docs, items.limit(0)).collect() == []
    assert without_benchmark_passages(docs, items.limit(0)).count() == docs.count()
