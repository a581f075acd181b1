"""Token counts against direct encoding with the tokenizers library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.token_counts import PairMerges, TokenCounter, count_tokens, default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def counter():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return TokenCounter(file.read())


def odd_texts():
    rng = random.Random(3)
    letters = "etaoinshrdlu" * 3 + "cmfwypvbgkjqxz"
    texts = ["", " ", "\n\n", "a", "Hello WORLD's 1234 don't!!", "<|endoftext|>a<|startoftext|><|endoftext|", "x<|END|>", "é é ́",
             "ΑΣ ΣΑΣ. İI", "a\x85b\xa0c d　e\x1cf\x1dg", "𝄞漢字かな", "\0\x01", "A" * 5001, "ab" * 3000, "!?" * 2000, "aaa" * 333]
    texts.append("".join(rng.choice(letters) for _ in range(30_000)))
    texts += [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 25))) for _ in range(200)) for _ in range(20)]
    return texts


def test_counts_equal_the_library(tokenizer, counter):
    texts = odd_texts()
    assert counter.counts(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aAbs'td \n\t<|>end"))))
def test_any_text_counts_like_the_library(tokenizer, counter, text):
    assert counter.counts([text]) == [len(tokenizer.encode(text, add_special_tokens=False).ids)]


def test_forgotten_parts_are_counted_again(tokenizer, counter, monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_counts.KNOWN_CHARS", 10)
    texts = odd_texts()
    assert [counter.counts([t])[0] for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_rules_out_of_order_are_refused():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "a.", "b.", "ab", "abb."])}
    with pytest.raises(ValueError):
        PairMerges({"vocab": vocabulary, "end_of_word_suffix": ".", "merges": ["ab b.", "a b"]})


def test_every_row_is_counted(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())] + [(None, "one two", "x"), (3, None, None), (3, "word " * 2048, None), (3, "word " * 2049, None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")).collect()
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(((i, len((t or "").encode()), n, n > 2048) for (i, t, _), n in zip(rows, expected)), key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
