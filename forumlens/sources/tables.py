"""Readers for the stored forum tables.

Each reader takes the folder that holds the tables (``<base>/<name>.parquet``)
and returns a lazily evaluated DataFrame. Projection and filters applied
later reach the Parquet scan through Catalyst (column pruning and predicate
pushdown), so readers select nothing themselves unless they rename.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_FIELDS = ("topic", "author", "join_date", "content")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def scan_post_store(spark: SparkSession, base: str) -> DataFrame:
    """The post store with canonical names: ``joinDate`` becomes ``join_date``.

    All rows are kept, nulls and repeated posts included.
    """
    return read_table(spark, base, "post_store").withColumnRenamed("joinDate", "join_date")


def scan_scraped_items(spark: SparkSession, base: str) -> DataFrame:
    """Raw crawler items: ``content`` is an array of text fragments."""
    return read_table(spark, base, "scraped_items").withColumnRenamed("joinDate", "join_date")


def scan_forum_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "forum_pages")


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Pages that were fetched successfully: status 200 and html present."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def scan_stop_list(spark: SparkSession, base: str, list_name: str) -> DataFrame:
    """Words of one stop list (``english`` or ``nlp``), one row per line."""
    return (read_table(spark, base, "stop_words")
            .where(F.col("list") == list_name)
            .select("line", "word"))


def scan_stop_words(spark: SparkSession, base: str, list_name: str = "english",
                    extra: tuple[str, ...] = tuple(str(i) for i in range(1, 11))) -> DataFrame:
    """The word-counting stop list plus the strings ``1`` to ``10``.

    Words are kept exactly as written (case, punctuation, blank lines);
    repeated lines give one row.
    """
    words = scan_stop_list(spark, base, list_name).select("word")
    extras = spark.createDataFrame([(w,) for w in extra], "word string")
    return words.unionByName(extras).distinct()


def scan_lemma_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """``(form, lemma)`` pairs; repeated rows collapse to one."""
    return read_table(spark, base, "lemma_lexicon").select("form", "lemma").distinct()


ENTITY_TABLES = {"user": "member_accounts", "topic": "thread_topics", "post": "topic_posts"}


def scan_entities(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All rows of one table of the relational model: ``user``, ``topic`` or ``post``."""
    if name not in ENTITY_TABLES:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITY_TABLES)}")
    return read_table(spark, base, ENTITY_TABLES[name])


def scan_entities_jdbc(spark: SparkSession, url: str, name: str, *, table: str | None = None,
                       partitions: int = 16, properties: dict[str, str] | None = None) -> DataFrame:
    """One table of the relational model read from a database over JDBC.

    The read is split into ``partitions`` parallel range queries on ``id``;
    the id bounds come from one ``min``/``max`` query, so every executor
    reads its own slice and no single connection carries the table.
    """
    if name not in ENTITY_TABLES and table is None:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITY_TABLES)}")
    dbtable = table or ENTITY_TABLES[name]
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {dbtable}) b",
                              properties=props).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, dbtable, properties=props)
    return spark.read.jdbc(url, dbtable, column="id", lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=partitions,
                           properties=props)
