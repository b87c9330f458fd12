"""Encodings read back exactly; approximate answers stay within their bounds."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest

from forumlens.plans import community, ingest, messages
from forumlens.sources import stores
from forumlens.sources.messages import read_topic, to_records


def test_encode_rows_round_trip(spark, odd):
    got = {r.doc_id: json.loads(r.value) for r in ingest.encode_rows(spark, odd).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT doc_id, topic, author, joinDate, content FROM "
                       f"read_parquet('{odd}/post_store.parquet')").fetchall()
    for doc_id, topic, author, join_date, content in rows:
        v = got[doc_id]
        assert (v.get("topic"), v.get("author"), v.get("joinDate"), v.get("content")) == (
            topic, author, join_date, content)


def test_publish_scraped_items_round_trip(spark, odd):
    got = {r.item_id: json.loads(r.value) for r in ingest.publish_scraped_items(spark, odd).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT item_id, topic, author, joinDate, content FROM "
                       f"read_parquet('{odd}/scraped_items.parquet')").fetchall()
    assert len(got) == len(rows)
    for item_id, topic, author, join_date, content in rows:
        v = got[item_id]
        assert (v.get("topic"), v.get("author"), v.get("joinDate"), v.get("content")) == (
            topic, author, join_date, content)


def test_publish_leaderboard_parses_back(spark, sf001):
    board = {r["rank"]: r for r in messages.top_closed_authors(spark, sf001).collect()}
    for r in messages.publish_leaderboard(spark, sf001).collect():
        v = json.loads(r.value)
        b = board[r["rank"]]
        assert v.get("author") == b.author and v["count"] == b["count"]
        assert v["window"]["start"] == v["start"] and v["start"].startswith(b.start.strftime("%Y-%m-%dT%H:%M"))
        assert v["start"].endswith("Z") and "current_timestamp" in v


def test_json_feed_round_trip(spark, odd, tmp_path):
    rows = ingest.export_json_feed(spark, odd)
    path = str(tmp_path / "feed")
    stores.write_json_feed(rows.select("item_id", "title", "author", "content"), path, rows_per_file=300,
                           fields=("item_id", "title", "author", "content"))
    files = [f for f in os.listdir(path) if f.endswith(".txt")]
    assert len(files) >= 2
    for name in files:
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            assert isinstance(json.load(fh), list)
    back = stores.scan_json_feed(spark, path).select("topic", "author", "content").collect()
    want = rows.select("title", "author", "content").collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, want))


def test_topic_table_round_trip(spark, sf001, tmp_path):
    values = ingest.crawl_to_post_stream(spark, sf001).select("value")
    path = str(tmp_path / "topic")
    to_records(values, "forum-posts").write.parquet(path)
    back = read_topic(spark, path)
    assert back.count() == values.count()
    assert back.select("partition", "offset").distinct().count() == values.count()


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in community.exclude_stopwords(spark, sf001).collect()}
    twentieth = sorted(exact.values(), reverse=True)[19]
    approx = community.approx_top_words(spark, sf001).orderBy("rank").collect()
    assert len(approx) == 20
    for r in approx:
        assert exact[r.word] >= 0.99 * twentieth
        assert abs(r.estimate - exact[r.word]) <= 0.01 * exact[r.word]


def test_approx_distinct_authors_bounds(spark, sf001):
    exact = {r.topic: r.authors for r in community.thread_participation(spark, sf001).collect()}
    for r in community.approx_distinct_authors(spark, sf001).collect():
        assert abs(r.authors - exact[r.topic]) <= 0.05 * exact[r.topic]
        if exact[r.topic] == 1:
            assert r.authors == 1


@pytest.mark.parametrize("start,expect_rows", [("earliest", True), ("latest", False)])
def test_read_post_stream_start(spark, sf001, start, expect_rows):
    assert (messages.read_post_stream(spark, sf001, start).count() > 0) == expect_rows


def test_validate_posts_required_fields(spark, odd):
    none_required = community.validate_stored_posts(spark, odd, required=())
    assert none_required.where("reject_reason is not null").count() == 0
    only_author = community.validate_stored_posts(spark, odd, required=("author",))
    reasons = {r.reject_reason for r in only_author.select("reject_reason").distinct().collect()}
    assert reasons <= {None, "author"}
    spaces = spark.createDataFrame([("1", " ", "a", "j", "c")],
                                   "doc_id string, topic string, author string, join_date string, content string")
    from forumlens.operators.posts import validate_posts
    assert validate_posts(spaces).first().reject_reason is None
