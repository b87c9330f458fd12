"""Packing tokenised documents into fixed windows with little padding.

A document longer than a window fills whole windows first; its rest is one piece. The pieces'
length histogram has at most one entry per length, whatever the number of documents, so the
plan is made from it alone: combinations of few pieces that fill a window exactly are listed,
their repeat counts solved as a non-negative least-squares fit to the histogram and rounded,
and what is left is packed greedily, largest piece first. Every piece then finds its window
from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.token_ids import END_ID, encoder, vocabulary_path
from forumlens.llm.workers import frees_memory
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

WINDOW = 4096
#: Most pieces of a listed combination, and steps of the fit.
COMBINATION_PIECES = 8
FIT_STEPS = 400


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows ``(a, b, k)``: one piece of length ``a`` and ``k`` of length ``b`` fill the window."""
    present = np.zeros(window + 1, dtype=bool)
    present[lengths] = True
    rows = []
    for k in range(1, COMBINATION_PIECES):
        b = np.arange(1, window // k + 1)
        a = window - k * b
        fits = (a > 0) & present[a] & present[b] & ((a != b) | (k == 1)) & ((k > 1) | (a >= b))
        rows.append(np.stack([a[fits], b[fits], np.full(fits.sum(), k)], axis=1))
    return np.concatenate(rows)


def fit_counts(combos: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose piece totals are nearest to ``counts`` in least squares.

    Multiplicative steps keep every count non-negative and never raise the error.
    """
    a, b, k = combos.T
    target = counts[a] + k * counts[b]
    x = np.full(len(combos), counts.sum() / max(1, len(combos)), float)
    for _ in range(FIT_STEPS):
        used = np.bincount(a, x, len(counts)) + np.bincount(b, k * x, len(counts))
        x *= target / np.maximum(used[a] + k * used[b], 1e-12)
    return x


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """How pieces enter windows: ``(length, first_rank, last_rank, together, sequence, offset)``.

    ``counts[n]`` is the number of pieces of length ``n``. Of the pieces ranked ``first_rank``
    to ``last_rank``, every ``together`` enter one window side by side from ``offset`` on; the
    first window is ``sequence``. Every piece has one row.
    """
    left = counts.astype(np.int64).copy()
    done = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int, int]] = []
    sequence = 0

    def place(parts: list[tuple[int, int]], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, together in parts:
            first = int(done[length])
            plan.append((int(length), first, first + times * together - 1, together, sequence, offset))
            done[length] += times * together
            left[length] -= times * together
            offset += int(length) * together
        sequence += times

    if left[window]:
        place([(window, 1)], int(left[window]))
    combos = combinations(np.flatnonzero(left), window)
    if len(combos):
        fitted = np.rint(fit_counts(combos, left.astype(float))).astype(np.int64)
        for i in np.argsort(-fitted, kind="stable"):
            a, b, k = (int(v) for v in combos[i])
            most = left[a] // 2 if a == b else min(left[a], left[b] // k)
            if times := int(min(fitted[i], most)):
                place([(a, 2)] if a == b else [(a, 1), (b, k)], times)
    while left.any():
        parts, room, below = [], window, window + 1
        while len(fitting := np.flatnonzero(left[:min(room + 1, below)])):
            below = int(fitting[-1])
            together = int(min(left[below], room // below))
            parts.append((below, together))
            room -= below * together
        place(parts, int(min(left[length] // together for length, together in parts)))
    return plan


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, window: int) -> DataFrame:
    """One row per piece, with its rank among the pieces of its length in the same task."""
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, place long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        encode = words.encode
        end = END_ID.to_bytes(4, "little")
        part, ranks = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    own = ids[4 * start:4 * (start + window)]
                    length = len(own) // 4
                    rows.append((doc, start, length, zlib.crc32(own), total, part, int(ranks[length])))
                    ranks[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, pa.int32() if i == 5 else pa.int64()) for i, v in enumerate(zip(*rows))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])
        words.forget()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(frees_memory(run), schema)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    A null text counts as empty; every document ends with the end id, so an empty one has one
    token. Repeated rows are packed each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, id_col, text_col, vocabulary, window))
    per_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    plan = spark.createDataFrame(
        plan_windows(counts, window),
        "length long, first_rank long, last_rank long, together long, sequence long, base long")
    before = per_task.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    rank = F.col("place") + F.col("before")
    step = F.col("rank") - F.col("first_rank")
    return (pieces.join(before.drop("n"), ["part", "length"]).withColumn("rank", rank)
            .join(F.broadcast(plan), "length").where("rank BETWEEN first_rank AND last_rank")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(step / F.col("together"))).cast("long").alias("sequence_id"),
                    (F.col("base") + step % F.col("together") * F.col("length")).cast("long").alias("offset")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All stored documents packed into windows of 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), vocabulary_path())
