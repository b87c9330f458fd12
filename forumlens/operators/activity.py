"""How many different authors post within spans of hours, from stored summaries.

Each hour keeps one sketch of its authors, a few kilobytes however many posts it has.
Sketches of the same hour or of neighbouring hours merge without counting anyone
twice, so repeated records and any cut of the posts into batches leave the answer as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 14 registers: a standard error of about 0.8 %.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "hour timestamp, sketch binary"


def hourly_summaries(posts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(hour, sketch)`` of the authors in ``posts (ts, author)``; null authors and times are left out."""
    return (posts.where("author IS NOT NULL AND ts IS NOT NULL")
            .groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.hll_sketch_agg("author", bits).alias("sketch")))


def active_in_spans(summaries: DataFrame, spans: Sequence[int] = (1, 6, 24)) -> DataFrame:
    """``(span_end, hours, authors)``: about how many authors posted in the ``hours`` before ``span_end``.

    One row for each length in ``spans`` and each hour with posts, which is the last hour of its span.
    ``summaries (hour, sketch)`` may hold several sketches of an hour.
    """
    hours = summaries.groupBy("hour").agg(F.hll_union_agg("sketch").alias("sketch"))
    one = F.expr("INTERVAL 1 HOUR")
    later = (hours.withColumn("hours", F.explode(F.array(*[F.lit(int(s)) for s in sorted(set(spans))])))
             .withColumn("ahead", F.explode(F.sequence(F.lit(1), "hours")))
             .withColumn("span_end", F.col("hour") + F.col("ahead") * one))
    ends = hours.select((F.col("hour") + one).alias("span_end"))
    return (later.join(ends, "span_end", "left_semi").groupBy("span_end", "hours")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors")))
