"""Near copies by sketches against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from locuslake.llm import near_copies


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("tile_weight", [near_copies.TILE_WEIGHT, 2000])
def test_components_match_all_pairs(spark, monkeypatch, tile_weight):
    monkeypatch.setattr(near_copies, "TILE_WEIGHT", tile_weight)
    rng = random.Random(2)
    texts = [None, "", " \n", "two words", "Two WORDS", " ".join(f"l{i % 7000}" for i in range(9000))]
    for group in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 30, 200]))]
        for copy in range(25):
            share = rng.choice([0, 0.01, 0.03, 0.05])
            texts.append(" ".join(f"x{rng.randrange(500)}" if rng.random() < share else word for word in base))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[0], (None, texts[-1], None), (None, "only a text without a key", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    sets = [shingles(text, 4) for _, text, _ in rows]
    names = [doc for doc, *_ in rows]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in range(len(rows)):
        before = list(names)
        for i, j in links:
            names[i] = names[j] = min((n for n in (names[i], names[j]) if n is not None), default=None)
        if names == before:
            break
    found = near_copies.link_copies(documents, width=4, percent=80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found) == sorted(
        (str(doc), len(s), str(name), doc == name) for (doc, *_), s, name in zip(rows, sets, names))


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    shared, left, right = (rng.integers(0, 1 << 63, n, np.uint64) for n in (800, 150, 50))
    a, b = np.append(shared, left), np.append(shared, right)
    sketches = near_copies.sketch(a), near_copies.sketch(b)
    assert (np.maximum(*sketches) == near_copies.sketch(np.append(a, right))).all()
    above, equal = (sketches[0] > sketches[1]).sum(), (sketches[0] == sketches[1]).sum()
    tried = np.linspace(0, len(b) / len(a), 100)
    best = tried[near_copies.log_likelihood(above, equal, 192 - above - equal, np.array(len(a) / len([*a, *b])), tried).argmax()]
    assert abs(best - 0.8) < 0.09
    one, other = near_copies.sketch(left), near_copies.sketch(right)
    assert not near_copies.likely(one, other[None], 150, np.array([150]), 0.8)[0]


def test_no_documents_have_no_copies(spark):
    assert near_copies.link_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
