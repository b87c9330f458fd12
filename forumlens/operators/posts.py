"""Row-level operators on the post table: completeness, validation, projections.

The post table has the canonical columns ``topic, author, join_date, content``
(plus an identifying column such as ``doc_id``). A thread is identified by its
title and an author by display name; both compare exactly, byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.sources.tables import POST_FIELDS


def drop_incomplete(posts: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Keep posts with no null in any post field; empty strings stay.

    This is the first step of every batch analysis.
    """
    return posts.na.drop(how="any", subset=list(fields))


def reject_reason(required: Sequence[str], names: dict[str, str] | None = None):
    """Column naming the first required field that is null or '' (else null).

    ``names`` maps a column to the name reported for it.
    """
    names = names or {}
    checks = [F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(names.get(c, c)))
              for c in required]
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*checks)


def validate_posts(posts: DataFrame, required: Sequence[str] = POST_FIELDS,
                   names: dict[str, str] | None = None) -> DataFrame:
    """Add ``reject_reason``: the first missing required field, or null.

    A field is missing when null or ''; a value of only spaces is present.
    With ``required=[]`` nothing is rejected.
    """
    return posts.withColumn("reject_reason", reject_reason(required, names))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a validated frame into (accepted, rejected) by ``reject_reason``."""
    accepted = flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = flagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def topic_members(complete: DataFrame) -> DataFrame:
    """Thread participation: distinct ``(topic, author)`` pairs."""
    return complete.select("topic", "author").distinct()


def distinct_authors(complete: DataFrame) -> DataFrame:
    return complete.select("author").distinct()


def distinct_contents(complete: DataFrame) -> DataFrame:
    """Distinct bodies, compared exactly, so repeated bodies count once."""
    return complete.select("content").distinct()


def concat_contents(complete: DataFrame, by: str = "topic", sep: str = " ") -> DataFrame:
    """All bodies of each key, repeats kept, sorted in code-point order and
    joined with ``sep`` so that two posts never fuse into one word.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    Note: each key's text is one value, so a single key's text must fit in
    one row (Spark's 2 GiB value limit).
    """
    return (complete.groupBy(by)
            .agg(F.array_join(F.array_sort(F.collect_list("content")), sep).alias("text")))


def thread_participation(complete: DataFrame) -> DataFrame:
    """Posts and distinct authors per topic, and the edges the topic implies."""
    per_author = complete.groupBy("topic", "author").agg(F.count(F.lit(1)).alias("n"))
    return (per_author.groupBy("topic")
            .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"))
            .withColumn("pairs", F.expr("authors * (authors - 1) div 2"))
            .select("topic", F.col("posts").cast("long"), F.col("authors").cast("long"),
                    F.col("pairs").cast("long")))
