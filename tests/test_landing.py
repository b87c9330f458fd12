"""The landed post table: each post once, over several batches and a restart. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from forumlens.sources.messages import RECORD_SCHEMA
from forumlens.streaming import jobs

START = dt.datetime(2024, 3, 4, 23, 59, tzinfo=dt.timezone.utc)


def record(partition: int, offset: int, value: str | None, minutes: int = 0) -> tuple:
    return (None, None if value is None else bytearray(value.encode()), "posts", partition, offset,
            START + dt.timedelta(minutes=minutes), 0)


def test_posts_land_once_over_batches_and_a_restart(spark, tmp_path):
    post = json.dumps({"topic": " t ", "author": "a", "joinDate": "2011", "content": ["x", "y"]})
    portions = [
        [record(0, 0, post), record(0, 1, post), record(0, 2, post, 5), record(1, 0, post), record(0, 3, None)],
        [record(0, 4, None), record(0, 5, post), record(0, 6, '{"topic": null, "author": "b"}', -9000), record(1, 1, "{}{}")],
        [record(0, 7, '{"topic": null, "author": "b"}', -9000), record(1, 2, post, 5), record(1, 3, "", 1), record(1, 4, post)],
    ]
    topic, state, store, rejected = (str(tmp_path / n) for n in ("topic", "state", "store", "rejected"))

    def run():
        jobs.drain(jobs.post_store_stream(spark, topic, state, store, rejected, trigger=jobs.DRAIN_TRIGGER,
                                          max_files_per_trigger=1))

    for i, portion in enumerate(portions):
        spark.createDataFrame(portion, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        if i:
            run()
    run()                                                      # nothing new: nothing changes
    full = (" t ", "a", "2011", "x y")
    got = {(r.partition, r.offset): (r.topic, r.author, r.joinDate, r.content) for r in spark.read.parquet(store).collect()}
    assert got == {(0, 0): full, (0, 2): full, (1, 0): full, (1, 2): full, (0, 6): (None, "b", None, None)}
    assert spark.read.parquet(store).count() == len(got)
    assert sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(rejected).collect()) == [
        (0, 3, None), (1, 1, "{}{}"), (1, 3, "")]
