"""Sliding-window counts and leaderboards over post messages.

The transforms take decoded post records ``(ts, author, content, ...)`` and
work unchanged on batch DataFrames and on streaming ones. Windows are two
minutes long and slide by one minute, aligned on whole UTC minutes, so each
record falls in exactly two half-open windows. Spark expands each record to
its windows and aggregates with a partial (map-side) count keyed by
``(window, key)``; a hot author is spread over windows and pre-aggregated in
every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import space_pieces

WINDOW = "2 minutes"
SLIDE = "1 minute"
BOARD_SIZE = 10
RECENT_SECONDS = 60


def stamp_time(records: DataFrame, mode: str = "message") -> DataFrame:
    """Attach the event time ``ts``: the record timestamp (``message``) or the
    micro-batch clock (``processing``)."""
    if mode == "message":
        return records.withColumn("ts", F.col("timestamp"))
    if mode == "processing":
        return records.withColumn("ts", F.current_timestamp())
    raise ValueError(f"unknown mode {mode!r}")


def explode_words(posts: DataFrame) -> DataFrame:
    """One row per piece of ``content`` split on single spaces (empty pieces
    kept, case and punctuation kept), with its 0-based position."""
    return (posts.where(F.col("content").isNotNull())
            .select(*[c for c in posts.columns if c != "content"],
                    F.posexplode(space_pieces("content")).alias("pos", "word")))


def sliding_counts(df: DataFrame, key: str, size: str = WINDOW, slide: str = SLIDE,
                   watermark: str | None = None) -> DataFrame:
    """``(window, key, count)`` over sliding windows of event time ``ts``.

    With ``watermark`` the aggregate can run in append mode and its state is
    dropped once the watermark passes a window's end.
    """
    if watermark is not None:
        df = df.withWatermark("ts", watermark)
    return df.groupBy(F.window("ts", size, slide).alias("window"), key).agg(
        F.count(F.lit(1)).alias("count"))


def flatten_window(counts: DataFrame, key: str) -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), key, "count")


def _now(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def recent_windows(counts: DataFrame, now, seconds: int = RECENT_SECONDS) -> DataFrame:
    """Windows that started at most ``seconds`` whole seconds before ``now``.

    There is no upper bound, so windows starting after ``now`` stay.
    """
    start_s = F.unix_timestamp(F.col("window.start"))
    return counts.where(start_s - F.unix_timestamp(_now(now)) >= -seconds)


def closed_windows(counts: DataFrame, now) -> DataFrame:
    """Windows whose end is strictly before ``now``, with bounds and ``now``."""
    return (counts.where(F.col("window.end") < _now(now))
            .withColumn("start", F.col("window.start"))
            .withColumn("end", F.col("window.end"))
            .withColumn("now", _now(now)))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_recent(counts: DataFrame, key: str, now, k: int = BOARD_SIZE) -> DataFrame:
    """Top ``k`` rows over all recent windows together: count descending,
    then window start descending, then key (nulls last)."""
    order = [F.desc("count"), F.desc("window.start"), F.asc_nulls_last(key)]
    return _ranked(recent_windows(counts, now), order, k)


def top_closed(counts: DataFrame, key: str, now, k: int = BOARD_SIZE) -> DataFrame:
    """The board of the newest closed windows: window start descending, then
    count descending, then key (nulls last); older windows fill the board
    when the newest has fewer than ``k`` rows."""
    order = [F.desc("window.start"), F.desc("count"), F.asc_nulls_last(key)]
    return _ranked(closed_windows(counts, now), order, k)


def merge_boards(boards: DataFrame | None, changed: DataFrame, key: str, now, k: int = BOARD_SIZE) -> DataFrame:
    """``(window, key, count)``: the best ``k`` rows of each window that ``top_closed`` may still need.

    ``boards`` is the previous result (None at first) and ``changed`` holds the new counts of all keys that have
    changed since. Counts only grow, so a key that was not among the best and has not changed cannot enter. Of
    the windows closed at ``now`` the newest ``k`` stay, since each fills at least one row of a board; ``now``
    must not go back from one call to the next.
    """
    rows = changed.select("window", key, "count")
    if boards is not None:
        new = rows.select(F.col("window").alias("_w"), F.col(key).alias("_k"))
        same = (F.col("window") == F.col("_w")) & F.col(key).eqNullSafe(F.col("_k"))
        rows = boards.select("window", key, "count").join(new, same, "left_anti").unionByName(rows)
    best = top_per_window(rows, key, k).drop("rank")
    closed = F.col("window.end") < _now(now)
    newest = best.where(closed).select("window").distinct().orderBy(F.desc("window.start")).limit(k)
    return best.where(~closed).unionByName(best.join(F.broadcast(newest), "window", "left_semi"))


def top_per_window(counts: DataFrame, key: str, k: int = BOARD_SIZE) -> DataFrame:
    """The top ``k`` keys of every window, ranked inside the window."""
    w = Window.partitionBy("window").orderBy(F.desc("count"), F.asc_nulls_last(key))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def board_json(board: DataFrame) -> DataFrame:
    """``(rank, value)``: each board row as one JSON message.

    ``value`` holds ``window {start, end}``, ``author``, ``count``, ``start``,
    ``end`` and ``current_timestamp``; timestamps are ISO 8601 with an offset;
    a null author is left out.
    """
    payload = F.struct(
        F.struct(F.col("start").alias("start"), F.col("end").alias("end")).alias("window"),
        "author", "count", "start", "end", F.col("now").alias("current_timestamp"))
    return board.select("rank", F.to_json(payload, {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"))


LEADERBOARD_MESSAGE_SCHEMA = "author string, count long"


def read_board_messages(records: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """``(pos, author, count)`` from the first ``n`` result messages.

    Messages are taken by timestamp then offset (then partition); ``pos`` is
    the 0-based arrival position before any is dropped; a message whose
    author or count is missing or does not parse is dropped.
    """
    first = records.orderBy("timestamp", "offset", "partition").limit(n)
    w = Window.orderBy("timestamp", "offset", "partition")
    text = F.make_valid_utf8(F.col("value").cast("string"))
    v = F.try_parse_json(text)
    parsed = first.select(
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.try_variant_get(v, "$.author", "string").alias("author"),
        F.try_variant_get(v, "$.count", "long").alias("count"))
    return parsed.where(F.col("author").isNotNull() & F.col("count").isNotNull())


def chart_arrays(rows: DataFrame, label: str, value: str, order: str) -> DataFrame:
    """One row of two aligned arrays, ``labels`` and ``data``, in ``order``.

    ``rows`` must already be bounded (a top-n board); it is gathered into a
    single sorted list of structs and split into the two arrays.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                 F.col(label).alias("l"),
                                                 F.col(value).alias("d"))))
    return (rows.agg(items.alias("_items"))
            .select(F.transform("_items", lambda s: s["l"]).alias("labels"),
                    F.transform("_items", lambda s: s["d"].cast("long")).alias("data")))
