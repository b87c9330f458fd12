"""Hand-worked cases for the text, message and window expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forumlens.functions import messages, text
from forumlens.streaming import windows


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_basic_cleaning_chain(spark):
    frags = ["\ta {x\ny}  b "]
    flat = one(spark, text.flatten_lines("s"), frags, "s array<string>")
    assert flat == ["a {x y}  b"]
    cleaned = one(spark, text.collapse_whitespace(text.strip_brace_blocks(text.flatten_lines("s"))),
                  frags, "s array<string>")
    assert cleaned == "a b"


def test_brace_blocks_ignore_nesting_and_stop_at_newlines(spark):
    assert one(spark, text.strip_brace_blocks("s"), ["a {x {y} z} b"], "s array<string>") == "a  z} b"
    assert one(spark, text.strip_brace_blocks("s"), ["a {x\ny} b"], "s array<string>") == "a {x\ny} b"
    assert one(spark, text.strip_brace_blocks("s"), [], "s array<string>") is None


def test_flatten_keeps_nulls_and_empty_arrays(spark):
    assert one(spark, text.flatten_lines("s"), None, "s array<string>") is None
    assert one(spark, text.flatten_lines("s"), [], "s array<string>") == []
    assert one(spark, text.flatten_lines("s"), [None, " x\t"], "s array<string>") == [None, "x"]


def test_collapse_whitespace_unicode(spark):
    assert one(spark, text.collapse_whitespace("s"), "a b​") == "a b​"
    assert one(spark, text.collapse_whitespace("s"), " 　x \x85 y\t") == "x y"
    assert one(spark, text.collapse_whitespace("s"), None) is None


def test_symbol_tokens(spark):
    assert one(spark, text.remove_symbol_tokens("s"), "pay $ 20 ( 2.5 or 3k ) !") == "pay 2.5 or 3k"
    assert one(spark, text.remove_symbol_tokens("s"), "“quoted” « » ¥ ٣") == "“quoted”"


def test_word_tokens(spark):
    assert one(spark, text.word_tokens("s"), "Café don't a_b") == ["café", "don", "t", "a_b"]
    assert one(spark, text.word_tokens("s"), "") == []
    assert one(spark, text.word_tokens("s"), None) is None
    assert one(spark, text.word_tokens("s"), "x​y 🙂z") == ["x", "y", "z"]


def test_field_label_and_split(spark):
    assert one(spark, text.strip_field_label("s"), "body: ann said: hi") == "ann said"
    assert one(spark, text.strip_field_label("s"), "no label") is None
    parts = spark.createDataFrame([('{"topic": "t", "author": "a", "content": "c"}',)], "s string") \
        .select(*text.split_fields("s")).first()
    assert tuple(parts) == ('{"topic": "t', ' "author": "a', ' "content": "c"}')
    empty = spark.createDataFrame([("",)], "s string").select(*text.split_fields("s")).first()
    assert tuple(empty) == ("", None, None)


def test_space_pieces_keep_empty_pieces(spark):
    assert one(spark, text.space_pieces("s"), "a  B") == ["a", "", "B"]


def test_join_date_year(spark):
    cases = {"Mar 5, 2004": 2004, "1,234": None, "Yesterday": None, "842": 842, "": None}
    for value, year in cases.items():
        assert one(spark, text.join_date_year("s"), value) == year, value


def test_decode_both_content_shapes_and_malformed(spark):
    rows = [(b'{"content": ["x y", "z"], "author": "ann"}',), (b'{oops',), (None,), (b"",),
            (b'{"topic": "t", "content": "s", "author": null}',), (b"b'{}'",), (b"[1]",)]
    df = spark.createDataFrame(rows, "value binary")
    fields = messages.decode_post_fields(messages.value_text("value"))
    got = [tuple(r) for r in df.select(fields["author"], fields["content"], fields["malformed"]).collect()]
    assert got == [("ann", "x y z", False), (None, None, True), (None, None, True), (None, None, True),
                   (None, "s", False), (None, None, True), (None, None, True)]


def test_decode_takes_exactly_one_object(spark):
    # Made-up messages: trailing text, joined objects, repeated keys.
    cases = {'{"author":"a"} trailing': True, '{"author":"a"}{"author":"b"}': True,
             '{"author":"a"},{"author":"b"}': True, '{"author":"a"}] x': True, "{'author':'a'}": True,
             '["a"]': True, '{"author":"a"': True, "": True,
             '{"author":"b","author":"a"}': False, ' {"author":"a"}\n': False}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    fields = messages.decode_post_fields(F.col("v"))
    got = {r.v: (r.author, r.malformed) for r in df.select("v", fields["author"].alias("author"),
                                                           fields["malformed"].alias("malformed")).collect()}
    assert got == {v: (None if bad else "a", bad) for v, bad in cases.items()}


def _counts(spark, times):
    df = spark.createDataFrame([(t, "ann") for t in times], "ts timestamp, author string")
    return windows.sliding_counts(df, "author")


def test_each_record_falls_in_two_windows(spark):
    counts = _counts(spark, [dt.datetime(2024, 3, 4, 12, 1, 0)])
    starts = sorted(r["window"]["start"] for r in counts.collect())
    assert starts == [dt.datetime(2024, 3, 4, 12, 0), dt.datetime(2024, 3, 4, 12, 1)]


def test_recent_windows_boundaries(spark):
    counts = _counts(spark, [dt.datetime(2024, 3, 4, 12, 2, 30), dt.datetime(2024, 3, 4, 12, 3, 30)])
    def starts(now):
        return sorted({r["window"]["start"].minute for r in windows.recent_windows(counts, now).collect()})
    assert starts(dt.datetime(2024, 3, 4, 12, 3, 0)) == [2, 3]
    assert starts(dt.datetime(2024, 3, 4, 12, 3, 1)) == [3]


def test_closed_windows_end_strictly_before_now(spark):
    counts = _counts(spark, [dt.datetime(2024, 3, 4, 12, m, 30) for m in range(4)])
    closed = windows.closed_windows(counts, dt.datetime(2024, 3, 4, 12, 3, 0)).collect()
    assert max(r["end"] for r in closed) == dt.datetime(2024, 3, 4, 12, 2)


def test_board_fills_from_older_windows(spark):
    # Made-up authors: 3 in the newest closed window, 12 in the one before.
    rows = [(dt.datetime(2024, 3, 4, 12, 1, 10), f"new{i}") for i in range(3)]
    rows += [(dt.datetime(2024, 3, 4, 12, 0, 10), f"old{i:02d}") for i in range(12)]
    df = spark.createDataFrame(rows, "ts timestamp, author string")
    counts = windows.sliding_counts(df, "author")
    board = windows.top_closed(counts, "author", dt.datetime(2024, 3, 4, 12, 3, 30)).orderBy("rank").collect()
    assert len(board) == 10
    assert [r["start"].minute for r in board] == [1] * 3 + [0] * 7
    assert [r["rank"] for r in board] == list(range(1, 11))


def test_text_functions_agree_with_python_unicode_rules(spark):
    """Brute force: the same rules written with Python's ``regex`` module,
    over random strings of letters, digits, marks, spaces and separators."""
    import random

    import regex

    chars = list("aZé İıßẞΣσςǅ²½Ⅳ٣_-'’  ​ 　\t\n\x85\x1c🙂日本ǲﬁ")
    rng = random.Random(3)
    samples = ["".join(rng.choice(chars) for _ in range(rng.randrange(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select("s", text.word_tokens("s").alias("w"), text.collapse_whitespace("s").alias("c"),
                     text.ws_tokens("s").alias("t")).collect()
    ws = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
    for r in rows:
        assert r.w == regex.findall(r"[\p{L}\p{N}_]+", r.s.lower()), repr(r.s)
        assert r.c == regex.sub(f"^{ws}+|{ws}+$", "", regex.sub(f"{ws}+", " ", r.s)), repr(r.s)
        assert r.t == regex.findall(r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+", r.s), repr(r.s)
