"""The post cleaning chain, applied to raw crawler items or extracted posts.

Basic cleaning validates the required fields and normalises the body:
tabs and newlines become spaces, brace-delimited image-viewer debris is
deleted, whitespace runs collapse. Linguistic cleaning continues with stop
tokens, symbol tokens and lemmas. Each step is a ``DataFrame -> DataFrame``
function, so a chain is ``df.transform(step1).transform(step2)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions import text
from forumlens.operators import linguistic

ITEM_FIELDS = ("topic", "author", "join_date", "content")
REPORTED_NAMES = {"join_date": "joinDate"}


def flag_missing_items(items: DataFrame, required: Sequence[str] = ITEM_FIELDS) -> DataFrame:
    """Add ``reject_reason``: the first required field that is missing.

    String fields are missing when null or ''; an array ``content`` is missing
    when null or empty (``['']`` is present).
    """
    checks = []
    for c in required:
        dtype = dict(items.dtypes)[c]
        if dtype.startswith("array"):
            missing = F.col(c).isNull() | (F.size(c) == 0)
        else:
            missing = F.col(c).isNull() | (F.col(c) == "")
        checks.append(F.when(missing, F.lit(REPORTED_NAMES.get(c, c))))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return items.withColumn("reject_reason", reason)


def basic_clean_fragments(items: DataFrame, content: str = "content") -> DataFrame:
    """Array content: flatten lines per fragment, keep fragment 0 without
    brace blocks, collapse whitespace. Later fragments are dropped."""
    flattened = text.flatten_lines(content)
    return items.withColumn(
        content, text.collapse_whitespace(text.strip_brace_blocks(flattened)))


def basic_clean_text(posts: DataFrame, content: str = "content") -> DataFrame:
    """String content: newlines and tabs to spaces, brace blocks deleted,
    whitespace collapsed and trimmed."""
    flat = F.translate(F.col(content), "\t\n", "  ")
    return posts.withColumn(content, text.collapse_whitespace(text.strip_brace_blocks_text(flat)))


def linguistic_steps(stop_nlp: DataFrame, lexicon: DataFrame, content: str = "content") -> list[Callable[[DataFrame], DataFrame]]:
    """Stop tokens (any case), symbol tokens, then lemmas; tokens are the
    single-space pieces of the basically cleaned body."""
    return [
        lambda df: linguistic.remove_stop_tokens(df, stop_nlp, content, split="space"),
        lambda df: linguistic.remove_symbol_tokens(df, content, split="space"),
        lambda df: linguistic.lemmatize(df, lexicon, content, split="space"),
    ]


def clean_posts(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply an ordered chain of cleaning steps."""
    for step in steps:
        df = df.transform(step)
    return df
