import random

import pytest

WORDS = ("the of and to a in river stone light over under paper window garden quiet engine "
         "silver market season letter mountain copper train harbour island").split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words over a small vocabulary, in lines of ten words."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ly", str(rng.randrange(50))]) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def edited(text: str, seed: int, share: float) -> str:
    """A near copy: each word is replaced with probability ``share``."""
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"changed{rng.randrange(9999)}" for w in text.split(" "))


@pytest.fixture(scope="session")
def corpus():
    """Documents with copies, near copies, shared passages and odd texts: empty,
    blank, null, one word, one very long word, and a very long text."""
    texts = [prose(i, 30 + 17 * (i % 9)) for i in range(40)]
    texts += [texts[3], texts[3], texts[5] + " ", texts[7].upper(), texts[7]]
    texts += [edited(texts[i % 6], i, 0.01 + 0.02 * (i % 8)) for i in range(60)]
    texts += [prose(100 + i, 25) + "\n" + texts[2][:300] + "\n" + prose(200 + i, 20) for i in range(12)]
    texts += ["", "   \n\t ", None, None, "word", "word", "two words", "x" * 5000, "é ü\x0bß ñ 漢字 \U0001f600",
              "a b " * 300, prose(999, 20000), "<|endoftext|> it's  fine\r\n\r\n<|endoftext|>"]
    return list(enumerate(texts))


@pytest.fixture()
def documents(spark, corpus):
    """The corpus with columns whose names operators might use themselves."""
    rows = [(i, t, "en", f"host{i % 3}", None if t is None else len(t), i, "x") for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "component_id long, word string").repartition(5)
