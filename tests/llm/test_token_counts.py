"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest

from locuslake.llm import token_counts
from locuslake.llm.token_counts import TokenCounter, count_tokens

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, vocabulary):
    rng = random.Random(0)
    signs = ["a", "B", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "漢", "😀", "1", "²", "'s", "'", ".", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)] + ["a" * 20_000, " " * 3000 + "x"]
    library = tokenizers.Tokenizer.from_file(vocabulary)
    counter = TokenCounter(open(vocabulary, encoding="utf-8").read())
    assert [counter.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    rows = count_tokens(spark.createDataFrame([(1, None), (2, "é" * 600)], "doc_id bigint, text string"), vocabulary).collect()
    assert [(r.n_bytes, r.n_tokens > 0) for r in rows] == [(0, False), (1200, True)]


@pytest.fixture(scope="module")
def small_vocabulary():
    """A vocabulary trained on a few made-up lines."""
    library = tokenizers.Tokenizer(tokenizers.models.BPE())
    library.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    lines = ["the cat's hat isn't there, they've said", "we'll see: 12 cats, 123 hats  and\n\n  rain", "déjà vu 漢字漢字 aaaa"]
    library.train_from_iterator(lines * 3, tokenizers.trainers.BpeTrainer(
        vocab_size=400, special_tokens=["<|end|>"], show_progress=False,
        initial_alphabet=tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    return library


def test_words_of_many_texts_are_merged_together(small_vocabulary, monkeypatch):
    def alone(self, word):
        raise AssertionError(f"{word!r} was merged alone")

    monkeypatch.setattr(TokenCounter, "count_word", alone)
    rng = random.Random(1)
    signs = ["the", "cat", "hat", "'s", "'ve", "'re", "'ll", "'", "''", " ", " ", "  ", "\n", "\u3000", "\0", "12", "漢字", "é", "!", "<|end|>"]
    texts = ["", *("".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)), "", "they'", "'s", " "]
    expected = [len(e.ids) for e in small_vocabulary.encode_batch(texts, add_special_tokens=False)]
    counter = TokenCounter(small_vocabulary.to_str())
    assert counter.count_all(texts).tolist() == expected
    assert counter.count_all([]).tolist() == []


def test_long_texts_and_long_words_count_in_full(small_vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "PART_LENGTH", 50)
    texts = ["the cat's hat  \n isn't there " * 40, "aaaa" * 500, " " * 300 + "漢字" * 200 + " rain", "a" * 256 + " " + "a" * 257]
    expected = [len(e.ids) for e in small_vocabulary.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(small_vocabulary.to_str()).count_all(texts).tolist() == expected
