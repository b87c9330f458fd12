"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``, and its decisions take effect: documents in no certain language go, one
document of each group of near duplicates stays, credentials are blanked out, toxic documents go
however many there are, and what is left is packed into windows of tokens.

Ids may repeat. What a stage finds out about one text never touches another text of the same id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.language_id import identify_languages, labelled_sample, train_trigrams
from forumlens.llm.ngram_join import near_duplicate_components
from forumlens.llm.packing import pack_documents
from forumlens.llm.secret_scan import find_secrets, redact
from forumlens.llm.source_mixing import mix_documents
from forumlens.llm.token_ids import vocabulary_path
from forumlens.session import checkpoint_dir, cut_lineage, cut_lineage_counted
from forumlens.sources.tables import read_table

#: A number for each pair of id and text.
KEY = "row_key"
#: Part of their present tokens that the toxic domains shall keep. A part, not a share of the
#: corpus, so that toxic documents have low rates in a mostly clean corpus too.
TOXIC_PARTS = {"quality=0,toxic=1": 0.01, "quality=1,toxic=1": 0.01}
#: Removed keys sent to all tasks (8 bytes each); beyond it the tables are joined on the id.
BROADCAST_IDS = 4_000_000


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``: the id, or for further texts of one id a number above all ids."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    mixed, count = cut_lineage_counted(
        texts.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least <> most"))
    if not count:
        return docs.withColumn(KEY, F.col("doc_id"))
    top = docs.agg(F.max("doc_id")).first()[0]
    further = cut_lineage(texts.join(mixed, "doc_id").where("digest <> least").select("doc_id", "digest").distinct()
                          .withColumn("further", F.monotonically_increasing_id() + F.lit(top + 1)))
    return (docs.withColumn("digest", F.xxhash64("text")).join(further, ["doc_id", "digest"], "left")
            .select(*docs.columns, F.coalesce("further", "doc_id").alias(KEY)))


def one_of_repeated(rows: DataFrame) -> DataFrame:
    """One row for each ``row_key``."""
    repeated, count = cut_lineage_counted(rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(KEY))
    if not count:
        return rows
    return rows.join(repeated, KEY, "left_anti").unionByName(rows.join(repeated, KEY, "left_semi").dropDuplicates([KEY]))


def _without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """``rows`` without those whose ``row_key`` is in ``removed``, and without that column."""
    keys, count = cut_lineage_counted(removed.select(KEY).distinct())
    return rows.join(F.broadcast(keys) if count <= BROADCAST_IDS else keys, KEY, "left_anti").drop(KEY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain enough."""
    rows = keyed(docs)
    found = identify_languages(rows, *train_trigrams(labelled_sample(docs)), id_col=KEY)
    return _without(rows, found.where("NOT accepted"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest key of each group, and one of each repeated row."""
    rows = one_of_repeated(keyed(docs))
    found = near_duplicate_components(rows, id_col=KEY).where("component_id <> doc_id")
    return _without(rows, found.withColumnRenamed("doc_id", KEY))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    rows = keyed(docs)
    clean = redact(rows, find_secrets(rows, id_col=KEY), id_col=KEY)
    return clean.select(*[F.length("text").cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars" else c
                          for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All but the toxic documents, those of a toxic domain whose rate rounds to zero.

    Where hardly any document is toxic, the fit also lowers the rates of clean documents that
    have a small chance of it; these stay.
    """
    rows = keyed(docs)
    found = mix_documents(rows, read_table(spark, sf_dir, "labels"), TOXIC_PARTS, id_col=KEY, relative=True)
    toxic = found.where((F.col("rate") < 0.5) & F.col("domain").isin(*TOXIC_PARTS))
    return _without(rows, toxic.withColumnRenamed("doc_id", KEY))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document, with its window and place there."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", blank_out_secrets),
    ("mixing", mix_to_targets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
