"""Distinct authors over spans of hours, against exact sets."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from forumlens.operators.activity import SUMMARY_SCHEMA, active_in_spans
from forumlens.sources.messages import read_topic
from forumlens.sources.tables import table_path
from forumlens.streaming import jobs, replay

SPANS = (1, 6, 24)


def exact(records) -> dict:
    """Authors by (end of the span, its hours), from all records at once."""
    by_hour = defaultdict(set)
    for r in records:
        try:
            post = json.loads(bytes(r.value).decode("utf-8"))
        except (TypeError, ValueError):
            continue
        if isinstance(post, dict) and isinstance(post.get("author"), str):
            by_hour[int(r.seconds) // 3600].add(post["author"])
    return {(hour + 1, n): len(set().union(*(by_hour.get(hour - k, set()) for k in range(n))))
            for hour in by_hour for n in SPANS}


def rows(frame) -> dict:
    return {(r.hour, r.hours): r.authors for r in
            frame.selectExpr("unix_seconds(span_end) div 3600 AS hour", "hours", "authors").collect()}


def near(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(abs(got[k] - n) <= -(-n // 20) for k, n in want.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spans_are_near_the_exact_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    records = read_topic(spark, table_path(base, "post_messages"))
    want = exact(records.selectExpr("value", "unix_seconds(timestamp) AS seconds").collect())
    assert want and near(rows(replay.active_authors(spark, base, SPANS)), want)


def test_batches_repeats_and_late_records_change_nothing(spark, tmp_path):
    """The messages are made up for the test."""
    day = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    posts = [(json.dumps({"author": a}).encode(), day + dt.timedelta(hours=h)) for h, a in
             ((0, "x"), (9, "y"), (9, "Y"), (0, "x"), (1, "z"), (9, 5), (9, None))] 
    posts += [(value, day) for value in (None, b"[1]", b'{"author": "q"} q', b'{"author": "q", "author": "x"}')]
    topic, state, out = (str(tmp_path / name) for name in ("topic", "state", "out"))

    def answer():
        jobs.drain(jobs.author_summary_stream(spark, topic, state, out, trigger=jobs.DRAIN_TRIGGER))
        return rows(active_in_spans(spark.read.schema(SUMMARY_SCHEMA).parquet(out), SPANS))

    schema = "value binary, timestamp timestamp"
    spark.createDataFrame([], schema).write.parquet(topic)
    assert answer() == {}
    for part in (posts[:3], posts[3:], posts):
        spark.createDataFrame(part, schema).write.mode("append").parquet(topic)
        got = answer()
    first = int(day.timestamp()) // 3600
    assert got == {(first + 1, 1): 1, (first + 1, 6): 1, (first + 1, 24): 1, (first + 2, 1): 1, (first + 2, 6): 2,
                   (first + 2, 24): 2, (first + 10, 1): 2, (first + 10, 6): 2, (first + 10, 24): 4}
