"""Batch queries over the post topic: decoding, windows and leaderboards.

These are the batch forms of the streaming jobs in ``forumlens.streaming``;
they share every transform with them, so a replayed stream and the batch
query give the same rows. ``now`` defaults to the newest record timestamp,
the moment the stored topic ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions import text
from forumlens.operators import words
from forumlens.sources import messages as msg
from forumlens.sources.tables import scan_stop_words, table_path
from forumlens.streaming import windows


def _records(spark: SparkSession, base: str) -> DataFrame:
    return msg.read_topic(spark, table_path(base, "post_messages"))


def newest_timestamp(records: DataFrame) -> dt.datetime | None:
    """The latest record timestamp: one scalar aggregate."""
    return records.agg(F.max("timestamp")).first()[0]


def _now(spark: SparkSession, base: str, now):
    return now if now is not None else newest_timestamp(_records(spark, base))


def read_post_stream(spark: SparkSession, base: str, start: str = "earliest") -> DataFrame:
    return msg.record_text(msg.read_topic(spark, table_path(base, "post_messages"), start=start))


def decode_posts(spark: SparkSession, base: str) -> DataFrame:
    return msg.decode_posts(_records(spark, base))


def stamp_time(spark: SparkSession, base: str, mode: str = "message") -> DataFrame:
    return windows.stamp_time(_records(spark, base), mode).select("partition", "offset", "ts")


def split_fields(spark: SparkSession, base: str) -> DataFrame:
    records = _records(spark, base)
    topic, author, content = text.split_fields(msg.value_text("value"))
    return records.select("partition", "offset", topic.alias("topic"), author.alias("author"),
                          content.alias("content"))


def strip_field_label(spark: SparkSession, base: str) -> DataFrame:
    return split_fields(spark, base).select(
        "partition", "offset", text.strip_field_label("content").alias("text"))


def explode_words(spark: SparkSession, base: str) -> DataFrame:
    return windows.explode_words(decode_posts(spark, base)).select(
        "partition", "offset", F.col("pos").cast("int"), "ts", "word")


def author_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_counts(decode_posts(spark, base), "author")


def word_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.sliding_counts(windows.explode_words(decode_posts(spark, base)), "word")


def sliding_author_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.flatten_window(author_counts(spark, base), "author")


def sliding_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return windows.flatten_window(word_window_counts(spark, base), "word")


def recent_windows(spark: SparkSession, base: str, now=None) -> DataFrame:
    counts = windows.recent_windows(author_counts(spark, base), _now(spark, base, now))
    return windows.flatten_window(counts, "author")


def closed_windows(spark: SparkSession, base: str, now=None) -> DataFrame:
    return windows.closed_windows(author_counts(spark, base), _now(spark, base, now)).select(
        "author", "count", "start", "end", "now")


def top_recent_authors(spark: SparkSession, base: str, now=None, k: int = 10) -> DataFrame:
    top = windows.top_recent(author_counts(spark, base), "author", _now(spark, base, now), k)
    return top.select("rank", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "author", "count")


def top_recent_words(spark: SparkSession, base: str, now=None, k: int = 10) -> DataFrame:
    top = windows.top_recent(word_window_counts(spark, base), "word", _now(spark, base, now), k)
    return top.select("rank", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "word", "count")


def top_closed_authors(spark: SparkSession, base: str, now=None, k: int = 10) -> DataFrame:
    top = windows.top_closed(author_counts(spark, base), "author", _now(spark, base, now), k)
    return top.select("rank", "author", "count", "start", "end", "now")


def top_authors_per_window(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    top = windows.top_per_window(author_counts(spark, base), "author", k)
    return top.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "rank", "author", "count")


def publish_leaderboard(spark: SparkSession, base: str, now=None, k: int = 10) -> DataFrame:
    board = windows.top_closed(author_counts(spark, base), "author", _now(spark, base, now), k)
    return windows.board_json(board)


def malformed_messages(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of records that are not JSON objects: ``(partition,
    offset, ts, value)`` with the raw value as text (null stays null)."""
    return msg.malformed_records(_records(spark, base))


def rising_words(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per hour of the post topic, the words most over-represented against all earlier hours.

    Repeated deliveries, records of one partition with equal value and timestamp, count once.
    """
    records = _records(spark, base)
    once = (records.groupBy("partition", "timestamp", F.sha2("value", 256).alias("digest"))
            .agg(F.min("offset").alias("offset")).select("partition", "offset"))
    posts = msg.decode_posts(records).join(once, ["partition", "offset"], "left_semi")
    return words.rising_words(posts.select(F.date_trunc("hour", "ts").alias("hour"), "content"),
                              scan_stop_words(spark, base), k)
