import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwise.llm.byte_pairs import decode_tokens, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_corpus_round_trip_equals_the_tokenizers_library(documents, corpus, vocabulary, tokenizer):
    rows = decode_tokens(encode_texts(documents, vocabulary), vocabulary).collect()
    assert len(rows) == len(corpus)
    texts = dict(corpus)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_random_characters(vocabulary, tokenizer):
    rng = random.Random(2)
    alphabet = "aabcdeeE '’sst  \t\n\r\x0b\x1c\x1f\x85\xa0 　é漢²½٣_-.!<|>\U0001f600́"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "  <|endoftext|>  ", "<|endoftext|><|endoftext|>x", "it's 'S we'll"]
    got = vocabulary.encode(texts)
    for text, ids, expected in zip(texts, got, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text)


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(none, vocabulary), vocabulary).collect() == []
