"""Streaming jobs replayed over stored records equal their batch forms,
across several micro-batches and after a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumlens.plans import messages
from forumlens.sources.messages import decode_posts, publish, read_topic, record_text
from forumlens.sources.tables import table_path
from forumlens.streaming import jobs, windows


def _split_topic(spark, base, folder, parts):
    """Write the stored topic as ``parts`` files, one per time slice."""
    records = read_topic(spark, table_path(base, "post_messages"))
    sliced = records.withColumn("_slice", F.pmod(F.col("offset"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/slice={i}"
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return records, paths


def _board_rows(df):
    return sorted((r.start, r.author, r["count"]) for r in df.collect())


def test_leaderboard_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    records, _ = _split_topic(spark, sf001, str(tmp_path / "staging"), 3)
    now = messages.newest_timestamp(records)
    batch = windows.top_closed(windows.sliding_counts(decode_posts(records), "author"), "author", now)
    # First run sees two slices, one file per micro-batch.
    import shutil
    for i in range(2):
        shutil.copytree(str(tmp_path / "staging" / f"slice={i}"), f"{topic}/slice={i}")
    ck, board, result = str(tmp_path / "ck"), str(tmp_path / "board"), str(tmp_path / "result")
    q = jobs.leaderboard_stream(spark, topic, ck, board, result, now=now,
                                trigger=jobs.DRAIN_TRIGGER, max_files_per_trigger=1)
    jobs.drain(q)
    # The rest arrives; the job restarts from its checkpoint.
    shutil.copytree(str(tmp_path / "staging" / "slice=2"), f"{topic}/slice=2")
    q = jobs.leaderboard_stream(spark, topic, ck, board, result, now=now,
                                trigger=jobs.DRAIN_TRIGGER, max_files_per_trigger=1)
    jobs.drain(q)
    assert _board_rows(spark.read.parquet(board)) == _board_rows(batch)
    published = spark.read.parquet(result)
    assert published.select("batch").distinct().count() >= 3
    assert published.groupBy("offset").count().where("count > 1").count() == 0


def test_watermarked_counts_emit_closed_windows_once(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    records, _ = _split_topic(spark, sf001, topic, 4)
    out = str(tmp_path / "out")
    q = jobs.watermarked_author_counts(spark, topic, str(tmp_path / "ck"), out, "10 minutes",
                                       trigger=jobs.DRAIN_TRIGGER, max_files_per_trigger=1)
    jobs.drain(q)
    got = spark.read.parquet(out)
    assert got.groupBy("window_start", "author").count().where("count > 1").count() == 0
    full = messages.sliding_author_counts(spark, sf001)
    # Every emitted window closed before the final watermark, and no window
    # ever counts more records than the full batch answer.
    f = full.select(F.col("window_start").alias("ws"), F.col("author").alias("a"), F.col("count").alias("all"))
    joined = got.join(f, (got.window_start == f.ws) & got.author.eqNullSafe(f.a), "left")
    assert joined.where(F.col("all").isNull() | (F.col("count") > F.col("all"))).count() == 0


def test_latest_stream_returns_only_later_records(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    send = lambda text: publish(spark.createDataFrame([(text,)], "value string"), "posts", path=topic)
    send("before")
    records = read_topic(spark, topic, start="latest", streaming=True)
    send("after")
    query = (record_text(records).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination(60)
    assert [r.value for r in spark.read.parquet(out).collect()] == ["after"]


def test_a_restarted_job_reads_what_arrived_while_it_was_down(spark, tmp_path):
    """The values are made up for the test; the job keeps the malformed ones."""
    topic, out, state = (str(tmp_path / name) for name in ("topic", "out", "state"))
    send = lambda text: publish(spark.createDataFrame([(text,)], "value string"), "posts", path=topic)

    def run():
        jobs.drain(jobs.quarantine_stream(spark, topic, state, out, trigger=jobs.DRAIN_TRIGGER, start="latest"))
        return sorted(r.value for r in spark.read.parquet(out).collect())

    send("before the first start")
    assert run() == []
    send("while it was down")
    assert run() == ["while it was down"]
    send("later")
    assert run() == ["later", "while it was down"]


@pytest.mark.parametrize("partitions", [None, 3])
def test_offsets_go_on_after_each_publish(spark, tmp_path, partitions):
    topic = str(tmp_path / "topic")
    for size in (10, 1, 7):
        values = spark.range(size).repartition(2).select(F.col("id").cast("string").alias("value"))
        publish(values, "posts", path=topic, partitions=partitions)
    stored = read_topic(spark, topic)
    assert stored.count() == 18
    spans = stored.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"),
                                            F.countDistinct("offset").alias("own"), F.count("*").alias("n")).collect()
    assert all(r["first"] == 0 and r["last"] + 1 == r["own"] == r["n"] for r in spans)


def test_quarantine_keeps_the_raw_values(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    jobs.drain(jobs.quarantine_stream(spark, table_path(sf001, "post_messages"), str(tmp_path / "state"), out,
                                      trigger=jobs.DRAIN_TRIGGER))
    kept, expected = spark.read.parquet(out), messages.malformed_messages(spark, sf001)
    assert expected.count() > 0
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, expected.collect()))


class _Calls:
    """Stands for Spark's reader or writer and records the options it is given."""

    def __init__(self):
        self.seen = {}

    readStream = write = property(lambda self: self)

    def select(self, *columns):
        return self

    def format(self, name):
        self.seen["format"] = name
        return self

    def option(self, key, value):
        self.seen[key] = value
        return self

    def load(self):
        return self

    save = load


def test_kafka_options_reach_reader_and_writer(spark, sf001, tmp_path, monkeypatch):
    reader, writer, sent = _Calls(), _Calls(), []

    def kafka_read(_, path, **source):
        assert path is None
        read_topic(reader, path, **source)
        return read_topic(spark, table_path(sf001, "post_messages"), streaming=True)

    def kafka_publish(values, topic, servers):
        sent.extend(r.value for r in values.collect())
        publish(writer, topic, servers=servers)

    monkeypatch.setattr(jobs, "read_topic", kafka_read)
    monkeypatch.setattr(jobs, "publish", kafka_publish)
    now = messages.newest_timestamp(read_topic(spark, table_path(sf001, "post_messages")))
    jobs.drain(jobs.leaderboard_stream(
        spark, None, str(tmp_path / "state"), str(tmp_path / "board"), now=now, trigger=jobs.DRAIN_TRIGGER,
        servers="broker:9092", topic="posts", start="latest", result_servers="broker:9092", result_topic="board"))
    assert reader.seen == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts",
                           "startingOffsets": "latest"}
    assert writer.seen == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "board"}
    assert len(sent) == spark.read.parquet(str(tmp_path / "board")).count() > 0
