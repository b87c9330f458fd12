"""Token files: the ids of all documents in document order, range-coded in blocks.

A token file set is a Parquet table whose rows are stripes. A stripe holds whole documents in
ascending id order: their ids and token counts, and the coded blocks of all their token ids
(see ``range_coder``). ``part`` and ``stripe`` order the stripes of the whole set.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.range_coder import BLOCK_IDS, STRIPE_BLOCKS, decode_blocks, encode_blocks
from forumlens.llm.token_ids import END_ID, encoder, vocabulary_path
from forumlens.session import checkpoint_dir
from forumlens.sources.tables import read_table

STRIPE_SCHEMA = "part int, stripe int, doc_ids array<long>, n_tokens array<long>, blocks array<binary>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, add the end id, and write the set to the folder ``path``.

    A null text counts as empty. Documents are dealt to tasks by ranges of their ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        encode, end = words.encode, END_ID.to_bytes(4, "little")
        part, stripe = TaskContext.get().partitionId(), 0
        docs, counts, held, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            blocks = encode_blocks(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([stripe], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                ["part", "stripe", "doc_ids", "n_tokens", "blocks"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(encode(text.as_py()) + end)
                docs.append(doc)
                counts.append(len(held[-1]) // 4)
                size += counts[-1]
                if size >= BLOCK_IDS * STRIPE_BLOCKS:
                    yield close()
                    docs, counts, held, size, stripe = [], [], [], 0, stripe + 1
        words.forget()
        if docs:
            yield close()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, STRIPE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the files: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned
    32-bit values. A damaged block fails the read.
    """
    stored = spark.read.schema(STRIPE_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, docs, counts, blocks, start = (c[row].as_py() for c in batch.columns)
                ids = decode_blocks(blocks)
                ends = np.cumsum(counts)
                for k in range(0, len(docs), 1000):
                    stop = ends[k:k + 1000]
                    first = stop - counts[k:k + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(docs[k:k + 1000], pa.int64()), pa.array(first + start),
                        pa.array(stop - first), pa.array([ids[a:b].tobytes() for a, b in zip(first, stop)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    sizes = stored.select("part", "stripe", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("total"))         # one row per writing task
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    starts = (sizes.join(before, "part")
              .select("part", "stripe", (F.sum("n").over(Window.partitionBy("part").orderBy("stripe"))
                                         - F.col("n") + F.col("before")).alias("start")))
    return (stored.join(F.broadcast(starts), ["part", "stripe"]).select("part", "doc_ids", "n_tokens", "blocks", "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """All stored documents written as token files and read back, with a checksum of their ids."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, base, "documents"), path, vocabulary_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
