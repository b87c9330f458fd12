"""Removal of repeated passages against a search for every string of every text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forumlens.llm.repeated_spans import equal_windows, remove_repeated_spans


def expected(rows: list[tuple], size: int) -> list[tuple]:
    """``(doc_id, removed, kept)`` by looking up each string among all smaller ids."""
    holder: dict[bytes, int] = {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for at in range(len(text.encode()) - size + 1 if text else 0):
            holder.setdefault(text.encode()[at:at + size], doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = [False] * (len(raw) + 1)
        for at in range(len(raw) - size + 1 if doc is not None else 0):
            if holder[raw[at:at + size]] < doc:
                gone[at:at + size] = [True] * size
        edges = [i for i in range(len(raw) + 1) if gone[i] != (gone[i - 1] if i else False)]
        out.append((doc, [(a, b - a) for a, b in zip(edges[::2], edges[1::2])],
                    bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out, key=repr)


def found(docs, size: int) -> list[tuple]:
    return sorted(((r.doc_id, [tuple(x) for x in r.removed], bytes(r.kept))
                   for r in remove_repeated_spans(docs, min_bytes=size).collect()), key=repr)


@pytest.mark.parametrize("size", [8, 20, 50])
def test_equals_brute_force(spark, size):
    draw = random.Random(size)
    letters = "ab éß"
    shared = ["".join(draw.choices(letters, k=draw.randint(size // 2, 3 * size))) for _ in range(6)]
    rows = [(n, "".join(draw.choice(shared) if draw.random() < 0.5 else "".join(draw.choices(letters, k=size))
                        for _ in range(draw.randint(0, 5)))) for n in range(60)]
    rows += [(3, rows[3][1]), (3, shared[0] * 2), (61, None), (62, "x" * 500), (63, "x" * 400), (None, shared[0])]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, digest string").repartition(5)
    assert found(docs, size) == expected(rows, size)


def test_very_long_texts_and_empty_table(spark):
    draw = np.random.default_rng(5)
    long = draw.integers(97, 123, 3_000_000).astype(np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, long), (2, "new " + long[1_000_000:2_500_000] + " end")], "doc_id long, text string")
    assert found(docs, 50)[1] == (2, [(4, 1_500_000)], b"new  end")
    assert found(docs.limit(0), 50) == []


def test_only_equal_windows_stay_in_a_group():
    raw = np.frombuffer(b"abcdefghijXabcdefghijYabcdefghiZ--", np.uint8)
    window, heads = equal_windows(raw, np.array([0, 11, 22, 1]), 10)
    assert window.tolist() == [0, 1] and heads.tolist() == [0]
