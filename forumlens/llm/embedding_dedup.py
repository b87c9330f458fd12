"""Near-duplicate embeddings, by cross-polytope hashing with verified pairs.

Each table turns the vectors by random signs and fast Hadamard transforms and names the axis
nearest to the result; two such names make a bucket. Vectors also probe the buckets of the
next nearest axes. Vectors that meet in a bucket are compared exactly, in blocks, so that even a
bucket with a large part of all rows gives counts and a few links, never its pairs. A pair that
meets several times counts at the smallest of its shared buckets only.

Equal vectors with equal labels are one node with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.ngram_join import spanning_forest
from forumlens.llm.shingles import mix
from forumlens.operators.graph import connected_components
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

MIN_COSINE = 0.93
TABLES = 8
SEED = 7
#: Vectors of one bucket compared with as many others in a task, and small buckets per task.
BLOCK_VECTORS = 512
CELL_ROWS = 4096


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate((x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]), axis=2)
        x, step = x.reshape(len(x), width), step * 2
    return x


def bucket_codes(vectors: np.ndarray, label: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Buckets of unit vectors, shaped ``(vectors, tables, 3)``: the own one and two probes.

    A bucket is a 64-bit name made from the label, the vectors' width, the table and two signed
    axes, so that only comparable vectors meet.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(tables, 2, 3, width))
    out = np.zeros((len(vectors), tables, 3), np.uint64)
    rows = np.arange(len(vectors))
    kind = mix(mix(label.astype(np.int64).view(np.uint64) + np.uint64(0x51ED27)) + np.uint64(vectors.shape[1]))
    for t in range(tables):
        names = []
        for k in range(2):
            turned = padded
            for flips in signs[t, k]:
                turned = _hadamard(turned * flips)
            size = np.abs(turned)
            for _ in range(2):
                axis = size.argmax(axis=1)
                names.append((axis * 2 + (turned[rows, axis] < 0)).astype(np.uint64))
                size[rows, axis] = -1
        first, first_next, second, second_next = names
        for p, (a, b) in enumerate(((first, second), (first_next, second), (first, second_next))):
            key = (a * np.uint64(2 * width) + b) * np.uint64(tables) + np.uint64(t)
            out[:, t, p] = mix(key ^ kind)
    return out


def hashed_vectors(vectors: DataFrame) -> DataFrame:
    """``(node, copies, vector, buckets)`` of unit vectors from ``(node, copies, label, vector)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.asarray(v, np.float64) for v in batch.column(3).to_pylist()]
            for width in {len(v) for v in raw}:
                at = np.array([i for i, v in enumerate(raw) if len(v) == width])
                own = np.stack([raw[i] for i in at])
                own /= np.abs(own).max(axis=1, keepdims=True)
                own /= np.sqrt((own * own).sum(axis=1, keepdims=True))
                label = batch.column(2).to_numpy(zero_copy_only=False)[at]
                buckets = bucket_codes(own, label).reshape(len(at), -1).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                    pa.array([v.tobytes() for v in own], pa.binary()), pa.array([b.tobytes() for b in buckets], pa.binary()),
                    pa.array(list(buckets), pa.list_(pa.int64()))], ["node", "copies", "vector", "codes", "buckets"])

    return vectors.mapInArrow(run, "node long, copies long, vector binary, codes binary, buckets array<long>")


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket in which each pair meets; one of the two must own it."""
    out = np.full(len(a), np.iinfo(np.int64).max)
    for p, q in ((0, 0), (0, 1), (0, 2), (1, 0), (2, 0)):
        met = np.where(a[:, :, p] == b[:, :, q], a[:, :, p], np.iinfo(np.int64).max)
        out = np.minimum(out, met.min(axis=1))
    return out


def compare_cell(cell: pa.Table) -> pa.Table:
    """Links found in a cell's buckets: counts per node (``other`` null), and links that span them."""
    bucket, node, copies, block = (cell[c].to_numpy() for c in ("bucket", "node", "copies", "block"))
    split = bool(cell["low"][0].as_py() != cell["high"][0].as_py())
    vectors, codes = cell["vector"].to_pylist(), cell["codes"].to_pylist()
    width = np.array([len(v) for v in vectors])
    order = np.lexsort((width, bucket))         # names of two widths' buckets may be equal by chance
    edges = np.flatnonzero((np.diff(bucket[order]) != 0) | (np.diff(width[order]) != 0)) + 1
    nodes, others, links = [], [], []
    for own in np.split(order, edges):
        v = np.stack([np.frombuffer(vectors[i], np.float64) for i in own])
        near = v @ v.T >= MIN_COSINE
        np.fill_diagonal(near, False)
        if split:
            near &= block[own][:, None] != block[own][None, :]
        a, b = np.nonzero(np.triu(near))
        if not len(a):
            continue
        c = np.stack([np.frombuffer(codes[i], np.int64) for i in own]).reshape(len(own), -1, 3)
        here = np.concatenate([_first_meeting(c[a[i:i + 50_000]], c[b[i:i + 50_000]]) == bucket[own[0]]
                               for i in range(0, len(a), 50_000)])
        a, b = a[here], b[here]
        near[:] = False
        near[a, b] = near[b, a] = True          # links join exactly the pairs that are counted
        count = np.bincount(a, copies[own[b]], len(own)) + np.bincount(b, copies[own[a]], len(own))
        some = np.flatnonzero(count)
        nodes += node[own[some]].tolist()
        links += count[some].astype(np.int64).tolist()
        others += [None] * len(some)
        for x, y in spanning_forest(node[own], near):
            nodes.append(max(x, y))
            others.append(min(x, y))
            links.append(0)
    return pa.table({"node": pa.array(nodes, pa.int64()), "other": pa.array(others, pa.int64()),
                     "links": pa.array(links, pa.int64())})


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    Only vectors with equal labels are compared. Vectors that are null, empty or zero, or hold a
    null or non-finite number, and those without a label, link with nothing. Two rows with one id
    and one vector link with each other.
    """
    spark = rows.sparkSession
    number = F.col(vector_col).cast("array<double>")
    sound = (F.col(label_col).isNotNull() & (F.size(number) > 0)
             & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(number, lambda x: x != 0))
    rows = rows.select(F.col(id_col).alias("vec_id"), F.when(F.coalesce(sound, F.lit(False)), number).alias("vector"),
                       F.col(label_col).cast("long").alias("label"))
    rows = rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.transform("vector", lambda x: (x + 0.0).cast("string"))), 256)))
    groups = cut_lineage(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")))
    hashed = cut_lineage(hashed_vectors(groups.select("node", "copies", "label", "vector")))

    entries = hashed.select("node", F.posexplode("buckets").alias("place", "bucket"))
    met = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("place") % 3).alias("probe"))
           .where("n > 1 AND probe = 0"))
    cells = max(1, met.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // CELL_ROWS)
    blocks = F.when(F.col("n") <= 2 * BLOCK_VECTORS, 1).otherwise(F.ceil(F.col("n") / BLOCK_VECTORS)).cast("int")
    spread = (entries.join(met.select("bucket", blocks.alias("blocks")), "bucket")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "bucket", "block", F.least("block", "facing").alias("low"),
                      F.greatest("block", "facing").alias("high"),
                      F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(cells))).otherwise(F.col("bucket")).alias("cell")))
    found = cut_lineage(spread.join(hashed.drop("buckets"), "node").groupBy("cell", "low", "high")
                        .applyInArrow(compare_cell, "node long, other long, links long"))

    links = found.where("other IS NOT NULL").select(F.col("node").alias("src"), F.col("other").alias("dst")).distinct()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    labels = connected_components(ends.withColumn("author", F.lit(None).cast("string")), links).select(
        F.col("id").alias("node"), "component")
    counts = found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))
    linked = (groups.select("same", "node", "copies").join(counts, "node", "left").join(labels, "node", "left")
              .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id", "same").join(linked, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
