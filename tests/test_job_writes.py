"""The writing jobs: stores, quarantines, topics, feeds and analysis tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from forumlens.plans import community, ingest
from forumlens.sources.messages import read_topic


def test_clean_scraped_items_writes_store_and_quarantine(spark, odd, tmp_path):
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    ingest.run_clean_scraped_items(spark, odd, store, quarantine)
    items = spark.read.parquet(f"{odd}/scraped_items.parquet").count()
    kept, rejected = spark.read.parquet(store), spark.read.parquet(quarantine)
    assert kept.count() + rejected.count() == items
    assert kept.count() == ingest.clean_scraped_items(spark, odd).count()
    reasons = {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= {"topic", "author", "joinDate", "content"} and reasons
    # The store is append-only: a second run stores every item again.
    ingest.run_clean_scraped_items(spark, odd, store, quarantine)
    assert spark.read.parquet(store).count() == 2 * kept.count()


def test_ingest_pages_appends_clean_posts(spark, sf001, tmp_path):
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    ingest.run_ingest_pages(spark, sf001, store, quarantine, linguistic=True)
    assert spark.read.parquet(store).count() == ingest.ingest_pages_linguistic(spark, sf001).count()
    total = ingest.extract_posts(spark, sf001).count()
    assert spark.read.parquet(store).count() + spark.read.parquet(quarantine).count() == total


def test_published_messages_form_a_topic(spark, odd, tmp_path):
    topic = str(tmp_path / "topic")
    ingest.run_publish_scraped_items(spark, odd, "forum-posts", path=topic)
    records = read_topic(spark, topic)
    assert records.count() == spark.read.parquet(f"{odd}/scraped_items.parquet").count()
    assert records.where(F.col("key").isNotNull()).count() == 0
    assert records.select("partition", "offset").distinct().count() == records.count()
    first = json.loads(records.select(F.col("value").cast("string")).first()[0])
    assert set(first) <= {"topic", "author", "joinDate", "content"}


def test_community_analysis_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "analysis")
    summary = community.run_community_analysis(spark, sf001, out).first()
    assert summary == community.community_report(spark, sf001).first()
    for table in ("vertices", "edges", "components", "community_sizes", "triangle_counts",
                  "top_words", "year_counts"):
        assert spark.read.parquet(f"{out}/{table}").count() > 0, table


def test_feed_store_counts_and_post_stream_writes(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    ingest.run_export_json_feed(spark, sf001, feed)
    assert spark.read.option("multiLine", "true").json(feed).count() == \
        ingest.export_json_feed(spark, sf001).count()
    store = str(tmp_path / "store")
    ingest.run_store_scraped_items(spark, sf001, store)
    ingest.run_store_scraped_items(spark, sf001, store)
    assert spark.read.parquet(store).count() == 2 * spark.read.parquet(
        f"{sf001}/scraped_items.parquet").count()
    counts = str(tmp_path / "post_counts")
    from forumlens.plans import entities
    entities.run_user_post_counts(spark, sf001, counts)
    entities.run_user_post_counts(spark, sf001, counts)
    assert spark.read.parquet(counts).count() == entities.user_post_counts(spark, sf001).count()
    topic = str(tmp_path / "posts-topic")
    ingest.run_crawl_to_post_stream(spark, sf001, "forum-posts", path=topic)
    assert read_topic(spark, topic).count() == ingest.extract_own_text(spark, sf001).count()
