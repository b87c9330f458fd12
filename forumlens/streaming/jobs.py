"""Structured Streaming jobs over the post topic.

Each job reads the topic as a stream, decodes messages, keeps sliding-window
counts in the state store and emits a result every trigger. Jobs are
restartable: counts live in the query's own checkpoint folder, so a restart
resumes from the last committed offsets without losing or double-counting
records. Sinks are written per micro-batch through ``foreachBatch`` with the
batch id in the output, which makes a replayed batch overwrite its own
output instead of duplicating it.

``trigger`` is ``{"processingTime": "60 seconds"}`` for a live job and
``{"availableNow": True}`` to drain what is stored and stop.

``topic_path`` names a stored topic. For a Kafka topic it is None, and the
further arguments go to ``read_topic``: ``servers``, ``topic`` and ``start``
(``earliest`` or ``latest``). A job on a stored topic that starts from ``latest``
keeps the moment of its first start beside its checkpoint, so that after a restart it
also reads what arrived while it was down.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.messages import text_author, value_text
from forumlens.operators.activity import SUMMARY_SCHEMA, hourly_summaries
from forumlens.session import checkpoint_dir
from forumlens.sources.console import print_table
from forumlens.sources.messages import decode_posts, malformed_records, publish, read_topic, to_records
from forumlens.streaming import landing, windows

LIVE_TRIGGER = {"processingTime": "60 seconds"}
DRAIN_TRIGGER = {"availableNow": True}


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/forumlens-runs/{name}-{uuid.uuid4().hex}"


def first_start(spark: SparkSession, checkpoint: str) -> dt.datetime:
    """When the job with this checkpoint first started; the first call sets it to now."""
    path = f"{checkpoint.rstrip('/')}-started"
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.range(1).select(F.lit(now).alias("started")).write.mode("ignore").parquet(path)
    return dt.datetime.fromisoformat(spark.read.schema("started string").parquet(path).first()[0])


def _records(spark: SparkSession, topic_path: str | None, checkpoint: str, **source) -> DataFrame:
    """The topic as a stream, from where the job with this checkpoint began."""
    if topic_path is not None and source.get("start") == "latest" and source.get("since") is None:
        source["since"] = first_start(spark, checkpoint)
    return read_topic(spark, topic_path, streaming=True, **source)


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict, on_batch,
           name: str | None = None):
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(**trigger).foreachBatch(on_batch))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(query) -> None:
    """Wait for a query started with the ``availableNow`` trigger to finish."""
    _drain(query)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- leaderboard -------------------------------------------------------------

def leaderboard_stream(spark: SparkSession, topic_path: str | None, checkpoint: str, board_path: str,
                       result_topic_path: str | None = None, now: dt.datetime | None = None,
                       trigger: dict = LIVE_TRIGGER, k: int = windows.BOARD_SIZE,
                       result_servers: str | None = None, result_topic: str = "leaderboard", **source):
    """Top ``k`` authors of the newest closed windows, re-emitted every trigger.

    Late records always count. Each micro-batch gets only the counts that it
    changed and merges them into the best rows of each window
    (``windows.merge_boards``), kept beside the checkpoint. It then overwrites the board table and
    publishes the board rows, one JSON message each, to the result topic: the
    stored one at ``result_topic_path``, or ``result_topic`` on the Kafka
    brokers ``result_servers``, where a replayed batch is sent again.
    ``now`` fixes the clock (for replays); by default the batch clock is used.
    """
    records = _records(spark, topic_path, checkpoint, **source)
    counts = windows.sliding_counts(decode_posts(records), "author")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        kept = f"{checkpoint.rstrip('/')}-boards"
        before = None if batch_id == 0 else spark.read.parquet(f"{kept}/batch={batch_id - 1}")
        windows.merge_boards(before, batch, "author", clock, k).write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")
        board = windows.top_closed(spark.read.parquet(f"{kept}/batch={batch_id}"), "author", clock, k).persist()
        board.select("window", "author", "count", "start", "end", "now").write.mode(
            "overwrite").parquet(board_path)
        if result_topic_path is not None:
            msgs = windows.board_json(board).withColumn("_order", F.col("rank"))
            recs = to_records(msgs, result_topic, partitions=1, start_offset=batch_id * k)
            recs.write.mode("overwrite").parquet(f"{result_topic_path}/batch={batch_id}")
        if result_servers is not None:
            publish(windows.board_json(board).orderBy("rank"), result_topic, servers=result_servers)
        board.unpersist()

    return _start(counts, "update", checkpoint, trigger, on_batch, "leaderboard")


def console_top_stream(spark: SparkSession, topic_path: str | None, checkpoint: str, key: str = "author",
                       out_path: str | None = None, trigger: dict = LIVE_TRIGGER,
                       k: int = windows.BOARD_SIZE, **source):
    """Top ``k`` authors (``key='author'``) or space-split words (``key='word'``)
    over sliding windows, stamped with the micro-batch clock and printed in
    full, untruncated, on every trigger. ``out_path`` also keeps each batch's
    result for later inspection."""
    records = windows.stamp_time(_records(spark, topic_path, checkpoint, **source), "processing")
    posts = decode_posts(records.drop("timestamp").withColumnRenamed("ts", "timestamp"))
    if key == "word":
        posts = windows.explode_words(posts)
    counts = windows.sliding_counts(posts, key)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        top = windows.top_recent(batch, key, F.current_timestamp(), k).persist()
        top.orderBy("rank").select("window", key, "count").show(k, truncate=False)
        if out_path is not None:
            top.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        top.unpersist()

    return _start(counts, "complete", checkpoint, trigger, on_batch, f"top_{key}s_console")


def console_sink(df: DataFrame, checkpoint: str, mode: str = "complete",
                 trigger: dict = LIVE_TRIGGER, rows: int | None = None):
    """Print the whole streaming result (or its first ``rows``), untruncated, on every trigger.

    Results of any size can be printed: they reach the console one part after another
    (``sources.console``), never as a whole.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        print_table(batch if rows is None else batch.limit(rows))

    return _start(df, mode, checkpoint, trigger, on_batch)


def watermarked_author_counts(spark: SparkSession, topic_path: str | None, checkpoint: str,
                              out_path: str, watermark: str = "10 minutes",
                              trigger: dict = LIVE_TRIGGER, **source):
    """Sliding author counts in append mode: a window is written once, when
    the watermark (latest event time minus ``watermark``) passes its end, and
    its state is dropped. Records later than the watermark are not counted."""
    records = _records(spark, topic_path, checkpoint, **source)
    counts = windows.sliding_counts(decode_posts(records), "author", watermark=watermark)
    flat = windows.flatten_window(counts, "author")
    return (flat.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", out_path)
            .trigger(**trigger).start())


def quarantine_stream(spark: SparkSession, topic_path: str | None, checkpoint: str, out_path: str,
                      trigger: dict = LIVE_TRIGGER, **source):
    """Append every record that is not one JSON object, with its raw value, to
    the table at ``out_path``."""
    rejected = malformed_records(_records(spark, topic_path, checkpoint, **source))
    return (rejected.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", out_path)
            .trigger(**trigger).start())


def author_summary_stream(spark: SparkSession, topic_path: str | None, checkpoint: str, out_path: str,
                          trigger: dict = LIVE_TRIGGER, **source):
    """Keep one small summary of the authors of each hour in the table at ``out_path``.

    Every micro-batch adds its own summaries, late records to those of their hour;
    ``operators.activity.active_in_spans`` merges them. The table can be read from the start on.
    """
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("ignore").parquet(f"{out_path}/batch=-1")
    posts = _records(spark, topic_path, checkpoint, **source).select(
        F.col("timestamp").alias("ts"), text_author(value_text("value")).alias("author"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_summaries(batch).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _start(posts, "append", checkpoint, trigger, on_batch, "author_summaries")


def post_store_stream(spark: SparkSession, topic_path: str | None, checkpoint: str, store_path: str,
                      rejected_path: str, trigger: dict = LIVE_TRIGGER, **source):
    """Append every published post once to the table at ``store_path``, however late it arrives.

    Records that are not one JSON object go with their raw value to the table at ``rejected_path``;
    repeated deliveries go nowhere. Both tables can be read from the start on.
    """
    landing.start_table(spark, landing.POST_STREAM_SCHEMA, f"{store_path}/batch=-1")
    landing.start_table(spark, landing.REJECTED_SCHEMA, f"{rejected_path}/batch=-1")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landing.land_batch(batch, batch_id, store_path, rejected_path, f"{checkpoint.rstrip('/')}-taken")

    return _start(_records(spark, topic_path, checkpoint, **source), "append", checkpoint, trigger, on_batch, "post_store")
