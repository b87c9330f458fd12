"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from forumlens.llm import spelling_variants
from forumlens.llm.spelling_variants import group_variants


def edits(word: str, letters: str) -> set[str]:
    """Every string one letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts: dict[str, int], letters: str) -> list[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = edits(word, letters) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(out)


@pytest.mark.parametrize("cell_words, letters", [(8192, "abcé"), (20, "abÿ"), (5, "ae")])
def test_equals_brute_force(spark, monkeypatch, cell_words, letters):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 4)
    draw = random.Random(cell_words)
    counts = {"".join(draw.choices(letters, k=draw.randint(5, 8))): draw.choice([3, 3, 4, 6, 9, 20, 45]) for _ in range(250)}
    texts = [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()]
    texts += [None, "", "tiny four " * 5, "rareword rareword", f"q{'x' * 300} q{'x' * 300} q{'x' * 300}"]
    counts["q" + "x" * 300] = 3
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    assert sorted(tuple(r) for r in group_variants(docs).collect()) == expected(counts, letters + "qx")


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
