"""Replays of the streaming jobs over a stored topic.

Each function drains the stored ``post_messages`` topic through the real
streaming job (``availableNow`` trigger, its own checkpoint under the shared
checkpoint folder) and returns what the job emitted, read back with Spark.
This is how the jobs are checked against their batch forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.plans.messages import newest_timestamp
from forumlens.operators.activity import SUMMARY_SCHEMA, active_in_spans
from forumlens.sources.messages import decode_posts, read_topic
from forumlens.sources.tables import table_path
from forumlens.streaming import jobs, landing, windows


def _topic(base: str) -> str:
    return table_path(base, "post_messages")


def leaderboard_stream(spark: SparkSession, base: str, now=None) -> DataFrame:
    """The board after the whole topic was read, at ``now`` (default: the
    newest record timestamp)."""
    run = jobs.run_folder(spark, "leaderboard")
    if now is None:
        now = newest_timestamp(read_topic(spark, _topic(base)))
    q = jobs.leaderboard_stream(spark, _topic(base), f"{run}/checkpoint", f"{run}/board",
                                f"{run}/result_topic", now=now, trigger=jobs.DRAIN_TRIGGER)
    jobs.drain(q)
    return spark.read.parquet(f"{run}/board")


def top_authors_console_stream(spark: SparkSession, base: str) -> DataFrame:
    run = jobs.run_folder(spark, "top-authors-console")
    q = jobs.console_top_stream(spark, _topic(base), f"{run}/checkpoint", "author",
                                f"{run}/out", trigger=jobs.DRAIN_TRIGGER)
    jobs.drain(q)
    return spark.read.parquet(f"{run}/out").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "rank", "author", "count")


def top_words_console_stream(spark: SparkSession, base: str) -> DataFrame:
    run = jobs.run_folder(spark, "top-words-console")
    q = jobs.console_top_stream(spark, _topic(base), f"{run}/checkpoint", "word",
                                f"{run}/out", trigger=jobs.DRAIN_TRIGGER)
    jobs.drain(q)
    return spark.read.parquet(f"{run}/out").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "rank", "word", "count")


def watermarked_author_counts(spark: SparkSession, base: str,
                              watermark: str = "10 minutes") -> DataFrame:
    run = jobs.run_folder(spark, "watermarked-counts")
    q = jobs.watermarked_author_counts(spark, _topic(base), f"{run}/checkpoint", f"{run}/out",
                                       watermark, trigger=jobs.DRAIN_TRIGGER)
    jobs.drain(q)
    return spark.read.parquet(f"{run}/out")


def console_sink(spark: SparkSession, base: str) -> DataFrame:
    """Print sliding author counts to the console, whole and untruncated,
    and return them."""
    run = jobs.run_folder(spark, "console")
    counts = windows.flatten_window(
        windows.sliding_counts(decode_posts(read_topic(spark, _topic(base), streaming=True)),
                               "author"), "author")
    q = jobs.console_sink(counts, f"{run}/checkpoint", trigger=jobs.DRAIN_TRIGGER)
    jobs.drain(q)
    return windows.flatten_window(
        windows.sliding_counts(decode_posts(read_topic(spark, _topic(base))), "author"), "author")


def active_authors(spark: SparkSession, base: str, spans: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """About how many authors post within spans of hours, from hourly summaries alone."""
    run = jobs.run_folder(spark, "active-authors")
    jobs.drain(jobs.author_summary_stream(spark, _topic(base), f"{run}/checkpoint", f"{run}/out",
                                          trigger=jobs.DRAIN_TRIGGER))
    return active_in_spans(spark.read.schema(SUMMARY_SCHEMA).parquet(f"{run}/out"), spans)


def store_post_stream(spark: SparkSession, base: str) -> DataFrame:
    """The post table after the whole topic was landed: every published post once."""
    run = jobs.run_folder(spark, "post-store")
    jobs.drain(jobs.post_store_stream(spark, _topic(base), f"{run}/checkpoint", f"{run}/store", f"{run}/rejected",
                                      trigger=jobs.DRAIN_TRIGGER))
    return spark.read.schema(landing.POST_STREAM_SCHEMA).parquet(f"{run}/store").drop("batch")
