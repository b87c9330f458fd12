"""Document rates that bring a corpus to target domain weights, with soft membership.

A classifier trained on labelled documents gives each document a chance of belonging to each
domain; a domain is one combination of the 0/1 labels. A document's rate says how often it is
drawn. The rates solve a least-squares fit: the expected tokens of each domain, summed over all
documents by rate and chance, shall match the target. The fit runs as projected gradient
descent from rates of one: each step sums the domains' expected tokens over the whole table and
moves every rate against the gradient, never below zero. Only one number per domain returns to
the driver at each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.language_id import BUCKETS, _trigrams
from forumlens.llm.workers import frees_memory
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

LABELS = ("quality", "toxic")
#: Labelled documents that train the classifier.
SAMPLE_DOCUMENTS = 4_000
TRAINING_STEPS = 80
LEARNING_RATE = 1.5
#: Most steps of the rate fit, and the relative miss of the targets that ends it.
FIT_STEPS = 40
TOLERANCE = 1e-3
#: Share of the corpus's tokens that each domain shall have; the others fill up. Clean documents
#: have a small chance of being toxic, so a share of zero would cost many of them.
TARGETS = {"quality=0,toxic=1": 0.001, "quality=1,toxic=1": 0.01}


def domains(labels: tuple[str, ...] = LABELS) -> list[str]:
    """Domain names; bit ``i`` of a domain's number is the value of label ``i``."""
    return [",".join(f"{name}={d >> i & 1}" for i, name in enumerate(labels)) for d in range(1 << len(labels))]


def _features(text: str | None) -> np.ndarray:
    """The distinct trigram buckets of a text."""
    return np.flatnonzero(np.bincount(_trigrams((text or "").encode()), minlength=BUCKETS))


def train_labels(labelled: DataFrame, text_col: str = "text", labels: tuple[str, ...] = LABELS) -> np.ndarray:
    """Logistic weights, one column per label and a last row of offsets, from labelled texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(t.as_py()).astype(np.int32) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]],
                                             ["features", *labels])

    known = labelled.select(text_col, *[F.col(c).cast("double").alias(c) for c in labels]).dropna(subset=list(labels))
    rows = known.mapInArrow(frees_memory(run), "features array<int>, " + ", ".join(f"{c} double" for c in labels)).toPandas()
    weights = np.zeros((BUCKETS + 1, len(labels)))
    if rows.empty:
        return weights
    sizes = rows["features"].map(len).to_numpy()
    at, owner = np.concatenate(rows["features"].to_numpy()), np.repeat(np.arange(len(rows)), sizes)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    truth = rows[list(labels)].to_numpy()
    seen = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        for k in range(len(labels)):
            z = np.bincount(owner, weights[at, k], len(rows)) * scale + weights[-1, k]
            miss = (1 / (1 + np.exp(-z)) - truth[:, k]) / len(rows)
            slope = np.append(np.bincount(at, (miss * scale)[owner], BUCKETS), miss.sum()) + 1e-7 * weights[:, k]
            seen[:, k] += slope ** 2
            weights[:, k] -= LEARNING_RATE * slope / np.sqrt(seen[:, k] + 1e-16)
    return weights


def domain_posteriors(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, chances)``: white-space tokens and the chance of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            tokens, chances = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = _features(text)
                one = 1 / (1 + np.exp(-(table[own].sum(axis=0) / np.sqrt(max(1, len(own))) + table[-1])))
                each = np.ones(1)
                for p in one:
                    each = np.concatenate((each * (1 - p), each * p))
                tokens.append(len(text.split()))
                chances.append(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(chances, pa.list_(pa.float64()))],
                ["doc_id", "tokens", "chances"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(frees_memory(run), "doc_id long, tokens long, chances array<double>")


def fit_rates(members: DataFrame, targets: dict[str, float], names: list[str], relative: bool = False) -> DataFrame:
    """Adds ``rate``, the non-negative weight of each document.

    ``targets`` gives domains their share of all tokens, or, if ``relative``, the part of their
    present share that they keep; the others divide what is left as they do now. A table without tokens keeps rates of one.
    """
    count = len(names)
    sums = lambda rate: [F.coalesce(F.sum(F.get("chances", F.lit(k)) * F.col("tokens") * rate), F.lit(0.0)) for k in range(count)]
    now = np.array(members.agg(*sums(F.lit(1.0))).first(), float)
    total = now.sum()
    if not total:
        return members.withColumn("rate", F.lit(1.0))
    now /= total
    fixed = np.array([name in targets for name in names])
    goal = np.array([targets.get(name, 0.0) for name in names])
    rest = now[~fixed].sum()
    if relative:
        goal *= now
    goal[~fixed] = now[~fixed] * (1 - goal[fixed].sum()) / rest if rest else 0.0
    scale = np.maximum(now, 1e-9)

    slopes: list[list[float]] = []

    def rate():
        """All steps so far, replayed from a rate of one."""
        steps = F.array(*[F.array(*[F.lit(float(g)) for g in s]) for s in slopes])
        dot = lambda s: sum((F.get("chances", F.lit(k)) * F.get(s, F.lit(k)) for k in range(count)), F.lit(0.0))
        return F.aggregate(steps, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - dot(s)))

    for _ in range(FIT_STEPS):
        miss = now - goal
        if np.abs(miss).sum() <= TOLERANCE:
            break
        slopes.append((miss / scale).tolist())
        now = np.array(members.agg(*sums(rate())).first(), float) / total
    return members.withColumn("rate", rate() if slopes else F.lit(1.0))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                  id_col: str = "doc_id", relative: bool = False) -> DataFrame:
    """``(doc_id, tokens, domain, chance, rate, draws)`` for every row of ``docs``.

    ``draws`` is the rate rounded up or down by a hash of the id, so that it averages the rate. A
    null or empty text has no tokens and takes the rate of its chances. Rows of ``labels`` with a
    null label are ignored; without any label all domains are equally likely. ``labels`` go by
    ``doc_id``; the result's ``doc_id`` holds ``id_col``. For ``relative`` see ``fit_rates``.
    """
    names = domains()
    chosen = (labels.dropna(subset=["doc_id", *LABELS]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
              .dropDuplicates(["doc_id"]).select("doc_id", *LABELS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    members = cut_lineage(domain_posteriors(docs, train_labels(sample), id_col))
    best = F.array_max("chances")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    return (fit_rates(members, targets, names, relative)
            .select("doc_id", "tokens",
                    F.get(F.array(*[F.lit(n) for n in names]), F.array_position("chances", best).cast("int") - 1).alias("domain"),
                    best.alias("chance"), "rate", F.floor(F.col("rate") + chance).cast("long").alias("draws")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Rates of all stored documents for the default targets."""
    return mix_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
