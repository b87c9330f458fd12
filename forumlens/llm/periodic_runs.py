"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that holds
at least two periods and at least ``min_words`` words, and that no neighbouring word extends.

The words of a text form an enhanced suffix array: suffixes in order, their places (the inverse
array) and the lengths that neighbours share. Every run ends in a branching square, two equal
halves of ``d`` words after which the period breaks. Its first half starts a suffix of an LCP
interval of depth ``d``, and so does its second half. So it is enough to look, for each interval,
at the suffixes outside its largest child, and to ask the inverse array whether the suffix ``d``
words before or behind lies in the interval too. Squares are then rotated to the left as far as
the period holds, and squares of one run merge. No tree is built.

A task handles many short texts at once: their words get disjoint numbers, so nothing that
repeats ever crosses from one text into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table

MIN_WORDS = 12
#: Words sorted together; a longer text is sorted alone.
BLOCK_WORDS = 400_000


def sort_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each, and the places whose suffix shares its first
    ``least`` words (a power of two) with another, with the first place of those that do.

    Each pass doubles the number of words compared, and only suffixes still tied take part.
    """
    n = len(words)
    order, place = np.empty(n, np.int64), np.empty(n, np.int64)
    at = suffixes = np.arange(n)
    key, depth = words, 1
    repeated = heads = np.zeros(0, np.int64)
    while len(at):
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        first = np.ones(len(at), bool)
        first[1:] = key[1:] != key[:-1]
        head = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        order[at], place[suffixes] = suffixes, head
        tied = ~first
        tied[:-1] |= ~first[1:]
        at, suffixes, head = at[tied], suffixes[tied], head[tied]
        if depth == least:
            repeated, heads = at, head
        behind = suffixes + depth
        key = head * (n + 1) + np.where(behind < n, place[np.minimum(behind, n - 1)] + 1, 0)
        depth *= 2
    return order, place, repeated, heads


def shared_lengths(words: list[int], suffixes: list[int], before: list[int], least: int) -> list[int]:
    """How many words each of the ascending ``suffixes`` shares with the one ``before`` it in order.

    All share ``least`` words. The next suffix of the text shares at most one word less, so no
    word is compared twice. ``words`` ends with a number that occurs nowhere else.
    """
    out, last, length = [], -2, least
    for i, j in zip(suffixes, before):
        length = length - 1 if i == last + 1 and length > least else least
        while words[i + length] == words[j + length]:
            length += 1
        out.append(length)
        last = i
    return out


def lcp_intervals(places: list[int], shared: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(low, high, depth, low of the largest child, its high)`` of each interval of places.

    ``shared`` is what the suffix at each place shares with the one before, 0 where an outermost
    interval begins.
    """
    out, last = [], -1
    stack: list[list[int]] = []             # open intervals: depth, low, largest child
    for place, length in zip([*places, -1], [*shared, 0]):
        end = place if length else last + 1
        low = end - 1                       # the suffix before is a child by itself
        while stack and stack[-1][0] > length:
            depth, left, a, b = stack.pop()
            if end - low > b - a:
                a, b = low, end
            out.append((left, end, depth, a, b))
            low = left
        if stack and stack[-1][0] == length:
            if end - low > stack[-1][3] - stack[-1][2]:
                stack[-1][2:] = low, end
        elif length:
            stack.append([length, low, low, end])
        last = place
    return out


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low`` to ``high``, and which range each is from."""
    sizes = high - low
    own = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes), own


def branching_squares(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """``(d, end)`` of the squares with halves of ``d >= least`` words whose period breaks at ``end``."""
    n = len(words)
    order, place, repeated, heads = sort_suffixes(words, least)
    if not len(repeated):
        return []
    padded = np.append(words, -1)
    inner = np.flatnonzero(repeated != heads)
    suffixes, before = order[repeated[inner]], order[repeated[inner] - 1]
    by = np.argsort(suffixes)
    shared = np.zeros(len(repeated), np.int64)
    shared[inner[by]] = shared_lengths(padded.tolist(), suffixes[by].tolist(), before[by].tolist(), least)
    low, high, depth, big_low, big_high = np.array(lcp_intervals(repeated.tolist(), shared.tolist())).T

    found = []
    for a, b in ((low, big_low), (big_high, high)):
        at, own = _ranges(a, b)
        i, d = order[at], depth[own]
        for start in (i, i - d):            # the suffix begins the first or the second half
            partner = np.where(start == i, i + d, start)
            held = (partner >= 0) & (partner < n)
            where = place[np.where(held, partner, 0)]
            held &= (where >= low[own]) & (where < high[own])
            s, e = start[held], d[held]
            breaks = padded[s + e] != padded[s + 2 * e]
            found.append(np.stack((e[breaks], (s + 2 * e)[breaks]), axis=1))
    return [tuple(x) for x in np.unique(np.concatenate(found), axis=0).tolist()]


def _reach_left(words: list[int], start: int, period: int) -> int:
    """The first word from which the period holds up to ``start``."""
    step = 1
    while step:
        if step <= start and words[start - step:start] == words[start - step + period:start + period]:
            start -= step
            step *= 2
        else:
            step //= 2
    return start


def _smallest_period(words: list[int], start: int, end: int) -> int:
    """The smallest period of a square."""
    half = (end - start) // 2
    small = [d for d in range(1, int(half ** 0.5) + 1) if half % d == 0]
    for d in sorted({*small, *(half // d for d in small)}):
        if words[start:end - d] == words[start + d:end]:
            return d
    return half


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs among numbered words, in ascending order."""
    # Every run of min_words holds a square whose halves have so many words at least.
    least = 1 << (min_words // 4 + 1).bit_length() - 1
    squares = branching_squares(words, least)
    text = words.tolist() if squares else []
    runs: dict[int, list[tuple[int, int]]] = {}
    for half, end in squares:
        first = end - 2 * half
        known = runs.setdefault(end, [])
        if any(start <= first and half % period == 0 for start, period in known):
            continue                        # a longer square of a run already found
        known.append((_reach_left(text, first, half), _smallest_period(text, first, end)))
    return sorted((start, end - start, period) for end, known in runs.items() for start, period in known
                  if end - start >= min_words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of texts that are sorted together."""
    block, size = [], 0
    for text in texts:
        # Bytes split at \x20 and \x09 to \x0D alone, characters would at other spaces too.
        words = (text.as_py() or "").encode().split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)``: the runs of each text, and its words without their repetitions.

    Words are separated by spaces, tabs and line breaks. ``runs`` holds ``start`` (a word's number
    from 0), ``length`` and ``period``, ascending. ``collapsed`` keeps the first period of each run
    and all words outside runs, joined by one space. A null, empty or blank text has no runs and an
    empty ``collapsed``. Each row is judged on its own, so repeated rows give equal results and an
    empty table an empty one; other columns are ignored, whatever their names.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1)):
                numbers, names = [], 0
                for words in block:
                    own = {word: names + k for k, word in enumerate(dict.fromkeys(words))}
                    numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
                    names += len(own)
                begins = np.cumsum([0, *map(len, numbers)])
                found: list[list] = [[] for _ in block]
                for start, length, period in periodic_runs(np.concatenate(numbers), min_words):
                    text = int(np.searchsorted(begins, start, "right")) - 1
                    found[text].append({"start": start - int(begins[text]), "length": length, "period": period})
                kept = []
                for words, runs in zip(block, found):
                    if runs:
                        keep = np.ones(len(words), bool)
                        for r in runs:
                            keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                        words = [words[k] for k in np.flatnonzero(keep).tolist()]
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(block)), pa.array(found, run_type), pa.array(kept, pa.string())],
                    ["doc_id", "runs", "collapsed"])
                done += len(block)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(run, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, the longest of them, and digests of all runs and of
    the collapsed text. ``exponent_milli`` is the number of periods in the longest run, in thousandths."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("negative"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.negative")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-longest.negative * 1000 div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, base: str) -> DataFrame:
    """Periodic runs of all stored documents."""
    return summarise_runs(find_periodic_runs(read_table(spark, base, "documents")))
