"""Ingestion jobs: stored pages and crawler items to clean posts, stores and feeds.

The registered query functions take ``(spark, base)`` and return the rows a
job would write. The ``run_*`` functions perform the writes as well: cleaned
posts are appended to the post store, rejected ones go to a quarantine with
the name of the first missing field, and messages are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import encode_json
from forumlens.functions import text
from forumlens.operators import cleaning, crawl, linguistic, pages as page_ops, posts
from forumlens.operators.lemma_model import model_lemmatize as lemmatise
from forumlens.sources import stores
from forumlens.sources.messages import publish
from forumlens.sources.tables import (scan_forum_pages, scan_lemma_lexicon,
                                      scan_post_store, scan_scraped_items, scan_stop_list)

def _item_columns() -> list:
    return ["item_id", "topic", "author", F.col("join_date").alias("joinDate"), "content"]


# -- column transforms on the raw tables -------------------------------------

def flatten_lines(spark: SparkSession, base: str) -> DataFrame:
    return scan_scraped_items(spark, base).select(
        "item_id", text.flatten_lines("content").alias("content"))


def strip_brace_blocks(spark: SparkSession, base: str) -> DataFrame:
    return scan_scraped_items(spark, base).select(
        "item_id", text.strip_brace_blocks("content").alias("content"))


def collapse_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return scan_post_store(spark, base).select(
        "doc_id", text.collapse_whitespace("content").alias("content"))


def remove_stop_tokens(spark: SparkSession, base: str) -> DataFrame:
    store = scan_post_store(spark, base).select("doc_id", "content")
    return linguistic.remove_stop_tokens(store, scan_stop_list(spark, base, "nlp"))


def remove_symbol_tokens(spark: SparkSession, base: str) -> DataFrame:
    return scan_post_store(spark, base).select(
        "doc_id", text.remove_symbol_tokens("content").alias("content"))


def lemmatize(spark: SparkSession, base: str) -> DataFrame:
    store = scan_post_store(spark, base).select("doc_id", "content")
    return linguistic.lemmatize(store, scan_lemma_lexicon(spark, base))


def encode_rows(spark: SparkSession, base: str) -> DataFrame:
    store = spark.read.parquet(f"{base.rstrip('/')}/post_store.parquet")
    return store.select("doc_id", encode_json("doc_id", "topic", "author", "joinDate",
                                              "content").alias("value"))


# -- crawler items -----------------------------------------------------------

def _validated_items(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.flag_missing_items(scan_scraped_items(spark, base))


def clean_items(items_flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned, rejected) from validated items."""
    accepted, rejected = posts.split_valid(items_flagged)
    return cleaning.basic_clean_fragments(accepted), rejected


def clean_scraped_items(spark: SparkSession, base: str) -> DataFrame:
    cleaned, _ = clean_items(_validated_items(spark, base))
    return cleaned.select(*_item_columns())


def _linguistic(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    steps = cleaning.linguistic_steps(scan_stop_list(spark, base, "nlp"),
                                      scan_lemma_lexicon(spark, base))
    return cleaning.clean_posts(df, steps)


def clean_scraped_items_linguistic(spark: SparkSession, base: str) -> DataFrame:
    cleaned, _ = clean_items(_validated_items(spark, base))
    return _linguistic(spark, base, cleaned).select(*_item_columns())


def run_clean_scraped_items(spark: SparkSession, base: str, store: str, quarantine: str,
                            linguistic: bool = False) -> None:
    """Validate and clean the crawler items; append clean posts to ``store``
    and rejected items (with ``reject_reason``) to ``quarantine``."""
    cleaned, rejected = clean_items(_validated_items(spark, base))
    if linguistic:
        cleaned = _linguistic(spark, base, cleaned)
    stores.write_quarantine(rejected.select(*_item_columns(), "reject_reason"), quarantine)
    stores.append_store(cleaned.select(*_item_columns()), store)


def export_json_feed(spark: SparkSession, base: str) -> DataFrame:
    return clean_scraped_items_linguistic(spark, base).select(
        "item_id", F.col("topic").alias("title"), "author", "content")


def run_export_json_feed(spark: SparkSession, base: str, path: str) -> None:
    """Write the linguistically cleaned crawl as JSON array feed files."""
    stores.write_json_feed(export_json_feed(spark, base), path)


def store_scraped_items(spark: SparkSession, base: str) -> DataFrame:
    """The rows a crawl run appends to the document store (items unchanged)."""
    return scan_scraped_items(spark, base).select(*_item_columns())


def run_store_scraped_items(spark: SparkSession, base: str, store: str) -> None:
    stores.append_store(store_scraped_items(spark, base), store)


def publish_scraped_items(spark: SparkSession, base: str) -> DataFrame:
    """Every raw item as one JSON message value (content as an array)."""
    items = spark.read.parquet(f"{base.rstrip('/')}/scraped_items.parquet")
    return items.select("item_id", encode_json("topic", "author", "joinDate", "content")
                        .alias("value"))


def run_publish_scraped_items(spark: SparkSession, base: str, topic: str, **sink) -> None:
    publish(publish_scraped_items(spark, base).select("value"), topic, **sink)


# -- stored pages --------------------------------------------------------------

def extract_posts(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.extract_posts(scan_forum_pages(spark, base))


def extract_own_text(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.extract_own_text(scan_forum_pages(spark, base))


def extract_thread_links(spark: SparkSession, base: str, scope: str = "list") -> DataFrame:
    return page_ops.extract_thread_links(scan_forum_pages(spark, base), scope)


def extract_next_page(spark: SparkSession, base: str) -> DataFrame:
    return page_ops.extract_next_page(scan_forum_pages(spark, base))


def _page_posts_flagged(spark: SparkSession, base: str) -> DataFrame:
    extracted = page_ops.extract_posts(scan_forum_pages(spark, base))
    return posts.validate_posts(extracted, ("topic", "author", "join_date", "content"),
                                names={"join_date": "joinDate"})


def _page_post_columns() -> list:
    return ["page_id", "pos", "topic", "author", F.col("join_date").alias("joinDate"), "content"]


def ingest_pages_basic(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = posts.split_valid(_page_posts_flagged(spark, base))
    return cleaning.basic_clean_text(accepted).select(*_page_post_columns())


def ingest_pages_linguistic(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = posts.split_valid(_page_posts_flagged(spark, base))
    return _linguistic(spark, base, cleaning.basic_clean_text(accepted)).select(*_page_post_columns())


def run_ingest_pages(spark: SparkSession, base: str, store: str, quarantine: str,
                     linguistic: bool = False) -> None:
    """Stored pages to validated, cleaned posts appended to ``store``;
    rejected posts go to ``quarantine`` with the first missing field."""
    flagged = _page_posts_flagged(spark, base)
    accepted, rejected = posts.split_valid(flagged)
    cleaned = cleaning.basic_clean_text(accepted)
    if linguistic:
        cleaned = _linguistic(spark, base, cleaned)
    stores.write_quarantine(rejected.select(*_page_post_columns(), "reject_reason"), quarantine)
    stores.append_store(cleaned.select(*_page_post_columns()), store)


def crawl_to_post_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each post's own text as one JSON message value, as the embedded crawler sends."""
    own = page_ops.extract_own_text(scan_forum_pages(spark, base))
    return own.select("page_id", "pos", encode_json("topic", "author", "content").alias("value"))


def run_crawl_to_post_stream(spark: SparkSession, base: str, topic: str, **sink) -> None:
    publish(crawl_to_post_stream(spark, base).select("value"), topic, **sink)


# -- crawl graph -------------------------------------------------------------

def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    stored = scan_forum_pages(spark, base)
    return crawl.crawl_frontier(page_ops.page_links(stored), stored)


def crawl_reachability(spark: SparkSession, base: str) -> DataFrame:
    stored = scan_forum_pages(spark, base)
    links = page_ops.page_links(stored)
    return crawl.reachable_pages(links, crawl.list_page_seeds(stored))


def model_lemmatize(spark: SparkSession, base: str) -> DataFrame:
    """Post bodies lemmatised by the suffix-rule model learned from the lexicon."""
    store = scan_post_store(spark, base).select("doc_id", "content")
    return lemmatise(store, scan_lemma_lexicon(spark, base))
