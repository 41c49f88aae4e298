"""Spelling variants against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from locuslake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("list_words", [1 << 15, 5])
def test_variants_match_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rng = random.Random(3)
    words = ["".join(rng.choices("abÀé", k=rng.randint(4, 8))) for _ in range(300)] + ["x" * 3000, "x" * 3001]
    texts = [" ".join(rng.choices(words, [1 + i % 40 for i in range(302)], k=900)) + ", Letters1LETTERS" for _ in range(9)]
    texts += [None, "", "7 !", "word " * 3, texts[0]]
    documents = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, n int, word string")

    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    seen = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in seen if one_edit(w, v)] for w in seen}
    forms = {w: min(near[w], key=lambda v: (-seen[v], v), default=None) for w in seen}
    forms = {w: v if v and seen[v] >= 2 * seen[w] else None for w, v in forms.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {(w, n, len(near[w]), forms[w], seen.get(forms[w]), root(w)) for w, n in seen.items()}
    found = [tuple(r) for r in spelling.spelling_variants(documents).collect()]
    assert len(found) == len(seen) and any(forms.values())
    assert set(found) == expected


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
