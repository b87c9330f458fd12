"""Leaderboard messages read back into rows and chart arrays. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from forumlens.sources.messages import RECORD_SCHEMA
from forumlens.streaming import windows

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def records(spark, values: list[str | None]):
    rows = [(None, None if v is None else bytearray(v.encode()), "board", 0, i, START + dt.timedelta(seconds=i // 2), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows[::-1], RECORD_SCHEMA)


def test_first_messages_become_rows_and_a_chart(spark):
    values = ['{"author": "b", "count": 7}', "no json", '{"author": "é", "count": 5}', '{"count": 4}', None,
              '{"author": "b", "count": 3}', '{"author": "too late", "count": 1}']
    rows = windows.read_board_messages(records(spark, values), 6)
    assert sorted(tuple(r) for r in rows.collect()) == [(0, "b", 7), (2, "é", 5), (5, "b", 3)]
    chart = windows.chart_arrays(rows, "author", "count", "pos").first()
    assert (chart.labels, chart.data) == (["b", "é", "b"], [7, 5, 3])


def test_no_messages_give_an_empty_chart(spark):
    rows = windows.read_board_messages(records(spark, [None]).limit(0))
    chart = windows.chart_arrays(rows, "author", "count", "pos").first()
    assert (rows.count(), chart.labels, chart.data) == (0, [], [])


def test_boards_merged_from_changes_equal_one_ranking(spark):
    """Counts grow over three batches, with a late window and a missing author."""
    schema = "window struct<start: timestamp, end: timestamp>, author string, count long"
    window = lambda m: (START + dt.timedelta(minutes=m), START + dt.timedelta(minutes=m + 2))
    batches = [[(window(m), a, n) for m in range(6) for a, n in (("a", 3), ("b", 2), (None, 1), ("c", 1))],
               [(window(5), None, 9), (window(4), "c", 4), (window(-3), "late", 50)],
               [(window(5), "c", 10), (window(4), "b", 4), (window(0), "c", 7)]]
    now, boards, counts = START + dt.timedelta(minutes=7, seconds=1), None, {}
    for batch in batches:
        counts |= {(w, a): n for w, a, n in batch}
        merged = windows.merge_boards(boards, spark.createDataFrame(batch, schema), "author", now, 3)
        boards = spark.createDataFrame(merged.collect(), schema)
        every = spark.createDataFrame([(w, a, n) for (w, a), n in counts.items()], schema)
        ranked = [sorted((r["rank"], r.start, r.author, r["count"]) for r in windows.top_closed(c, "author", now, 3).collect())
                  for c in (boards, every)]
        assert ranked[0] == ranked[1]
        assert boards.select("window").distinct().count() <= 3
