"""Spelling variants: words one typing error apart, and the form that writers mean.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Letter
counts tell most words apart: a replaced letter takes one count down and another up, an inserted
one only takes one up. So the words of each length lie in a k-d tree over their letter counts, and
each word searches two trees, that of its own length and that of the next. A branch whose box
needs more than these steps is left out. What remains is checked letter by letter.

The upper part of each tree is a list of cells, planned from a sample of the words. A word is
stored in one cell and sent as a question to the few others in reach, so every cell is a task of
its own and no pair is missed, whatever the sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import cut_lineage

MIN_LETTERS = 5
MIN_COUNT = 3
#: Letters fall into so many groups by code point; folding two letters never drops a pair.
LETTERS = 32
#: Words stored in one cell, words in a leaf of its tree, and words that the cells are planned from.
CELL_WORDS = 8192
LEAF_WORDS = 48
SAMPLE_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
_WORD = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, A-Z in lower case, with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # The bytes' lower() changes A-Z alone.
                found.update(_WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelled(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each group of letters occurs in each word; counts end at 200."""
    counts, rows = np.zeros((len(codes), LETTERS), np.int32), np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % LETTERS] += 1
    return np.minimum(counts, 200).astype(np.int16)


class LetterTree:
    """A k-d tree over letter counts. ``leaves`` holds the places of the points in each leaf."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        self.leaves: list[np.ndarray] = []
        self.root = self._split(counts, np.arange(len(counts)), leaf_size)

    def _split(self, counts: np.ndarray, members: np.ndarray, leaf_size: float):
        own = counts[members]
        if len(own) > leaf_size:
            letter = int(own.var(axis=0).argmax())
            value = min(int(np.median(own[:, letter])), int(own[:, letter].max()) - 1)
            below = own[:, letter] <= value
            if below.any():
                return (letter, value, self._split(counts, members[below], leaf_size),
                        self._split(counts, members[~below], leaf_size))
        self.leaves.append(members)
        return len(self.leaves) - 1

    def reach(self, asked: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold points with ``up`` letters more and ``down`` fewer than an asked one,
        each with the places of those that ask."""
        none = np.zeros(len(asked), np.int16)
        stack = [(self.root, np.arange(len(asked)), none, none, {})]
        while stack:
            node, places, more, fewer, box = stack.pop()
            if not len(places):
                continue
            if isinstance(node, int):
                yield node, places
                continue
            letter, value, below, above = node
            own = asked[places, letter]
            low, high = box.get(letter, (0, 32_000))
            rest_more, rest_fewer = more - np.maximum(low - own, 0), fewer - np.maximum(own - high, 0)
            for child, a, b in ((below, low, value), (above, value + 1, high)):
                now_more, now_fewer = rest_more + np.maximum(a - own, 0), rest_fewer + np.maximum(own - b, 0)
                near = (now_more <= up) & (now_fewer <= down)
                stack.append((child, places[near], now_more[near], now_fewer[near], box | {letter: (a, b)}))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by one replaced letter, or by one that ``long`` has more."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= width


def near_pairs(stored: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two lists; the words of each have one length, ``asked`` at most one less."""
    if not stored or not asked:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    long, short = spelled(stored), spelled(asked)
    have, want = letter_counts(long), letter_counts(short)
    down = int(long.shape[1] == short.shape[1])
    tree, found = LetterTree(have, LEAF_WORDS), [np.zeros((2, 0), np.int64)]
    for leaf, places in tree.reach(want, 1, down):
        members = tree.leaves[leaf]
        for start in range(0, len(places), 1024):
            some = places[start:start + 1024]
            apart = np.abs(have[members][None] - want[some][:, None]).sum(axis=2, dtype=np.int16)
            a, b = np.nonzero(apart <= 1 + down)
            a, b = some[a], members[b]
            right = one_letter_apart(short[a], long[b])
            found.append(np.stack((b[right], a[right])))
    return tuple(np.concatenate(found, axis=1))


def plan_cells(words: DataFrame) -> dict[int, LetterTree]:
    """A tree of cells for each length with more words than one cell holds."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count()
             .where(F.col("count") > CELL_WORDS).collect()}
    if not sizes:
        return {}
    sample: dict[int, list[str]] = {}
    for row in words.where(F.length("word").isin(*sizes)).orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).select("word").collect():
        sample.setdefault(len(row.word), []).append(row.word)
    return {length: LetterTree(letter_counts(spelled(own)), max(1, len(own) * CELL_WORDS / sizes[length]))
            for length, own in sample.items()}


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, nearest)`` for words with near ones among ``(word, n)``.

    ``nearest`` is the near word with the largest ``n``, of equal ones the first in code-point
    order, as a struct of ``less`` (minus its n) and ``word``.
    """
    cells = words.sparkSession.sparkContext.broadcast(plan_cells(words))
    fields = ["length", "cell", "kind", "word", "n"]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            names = batch.column(0).to_pylist()
            for place, word in enumerate(names):
                by_length.setdefault(len(word), []).append(place)
            for length, places in by_length.items():
                own = letter_counts(spelled([names[p] for p in places]))
                # Stored in one cell, and asking in the trees of its own and the next length.
                for kind, target, up, down in ((0, length, 0, 0), (1, length, 1, 1), (2, length + 1, 1, 0)):
                    tree = cells.value.get(target)
                    reached = tree.reach(own, up, down) if tree else [(0, np.arange(len(own)))]
                    for cell, some in reached:
                        rows = batch.take(pa.array(np.array(places)[some]))
                        same = [pa.array(np.full(len(some), x, np.int32)) for x in (target, cell, kind)]
                        yield pa.RecordBatch.from_arrays([*same, *rows.columns], fields)

    def match(group: pa.Table) -> pa.Table:
        kind, n = group["kind"].to_numpy(), group["n"].to_numpy()
        names = np.array(group["word"].to_pylist(), object)
        stored = np.flatnonzero(kind == 0)
        pairs = []
        for asks in (1, 2):
            asked = np.flatnonzero(kind == asks)
            b, a = near_pairs(names[stored].tolist(), names[asked].tolist())
            pairs.append((asked[a], stored[b]))
            if asks == 2:                           # a longer word does not search for shorter ones
                pairs.append((stored[b], asked[a]))
        word, other = (np.concatenate(x) for x in zip(*pairs))
        place = np.empty(len(names), np.int64)
        place[np.argsort(names, kind="stable")] = np.arange(len(names))
        order = np.lexsort((place[other], -n[other], word))
        word, other = word[order], other[order]
        head = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(word) else order
        best = other[head]
        return pa.table({
            "word": pa.array(names[word[head]], pa.string()), "n_near": np.diff(np.append(head, len(word))),
            "less": -n[best], "best": pa.array(names[best], pa.string())})

    found = (words.select("word", "n").mapInArrow(scatter, "length int, cell int, kind int, word string, n long")
             .groupBy("length", "cell").applyInArrow(match, "word string, n_near long, less long, best string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("less", F.col("best").alias("word"))).alias("nearest"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the end of each word's chain of forms.

    Each form occurs twice as often as the word before, so six doublings reach the end of any chain.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    for _ in range(6):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                   min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of the texts that is long and frequent enough.

    ``n`` counts its occurrences, repeated rows included, and ``n_near`` its near words. ``form`` is
    the most frequent near word (of equal ones the first in code-point order) if it occurs at least
    twice as often, else null. ``root`` is the end of the chain of forms, the word itself if it has
    none. Null and empty texts and an empty table give no words; other columns are ignored.
    """
    words = cut_lineage(count_words(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    meant = F.when(-F.col("nearest.less") >= 2 * F.col("n"), F.col("nearest"))
    known = cut_lineage(words.join(near_words(words), "word", "left").withColumn("meant", meant).select(
        "word", F.col("meant.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("meant.less")).alias("form_n")))
    return (known.join(follow_forms(known.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
