"""Periodic runs against a brute-force search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forumlens.llm.periodic_runs import find_periodic_runs, periodic_runs, summarise_runs


def every_run(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """All runs, found by trying every period from every word."""
    out = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and len(stretch) >= max(min_words, 2 * period) and not smaller:
                out.add((start, len(stretch), period))
            start = end + 1
    return sorted(out)


@pytest.mark.parametrize("min_words", [2, 4, 7, 12])
def test_runs_equal_brute_force(min_words):
    draw = random.Random(min_words)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 50))]
        if words and draw.random() < 0.4:
            words += (words[-draw.randint(1, 9):] * 9)[:draw.randint(0, 60)]
        assert periodic_runs(np.array(words, np.int64), min_words) == every_run(words, min_words)


def test_texts_do_not_run_into_each_other(spark):
    texts = ["ha " * 11, "ha " * 11, "ha " * 12, None, "", " \n\t", "a b " * 12, "one two three " * 4, "ha " * 12]
    docs = spark.createDataFrame([(n, "x", t) for n, t in enumerate(texts)], "doc_id long, runs string, text string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(docs.coalesce(1)).collect()}
    eleven = " ".join(["ha"] * 11)
    assert found == {0: ([], eleven), 1: ([], eleven), 2: ([(0, 12, 1)], "ha"), 3: ([], ""), 4: ([], ""), 5: ([], ""),
                     6: ([(0, 12, 1)], "a b"), 7: ([(0, 12, 3)], "one two three"), 8: ([(0, 12, 1)], "ha")}


def test_very_long_text_and_summary(spark):
    long = " ".join(f"w{n}" for n in range(50_000)) + " x y" * 100_000
    docs = spark.createDataFrame([(1, long), (2, "a b"), (2, "a b")], "doc_id long, text string")
    rows = summarise_runs(find_periodic_runs(docs)).collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 1, 50_000, 200_000, 2, 100_000_000)] + [(2, 0, None, None, None, None)] * 2
    assert summarise_runs(find_periodic_runs(docs.limit(0))).count() == 0
