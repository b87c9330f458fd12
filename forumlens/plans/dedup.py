"""Repeats and late records in the stored data: messages delivered twice or late, posts crawled twice.

Repeats are found the same way: group the rows on everything that makes them
the same, keep the first row of each group (a partial min aggregate, so a
group never has to be gathered in one place), and report every other row
with the row it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.sources.messages import read_topic
from forumlens.sources.stores import write_snapshot
from forumlens.sources.tables import read_table, table_path


def first_of_groups(df: DataFrame, same: list[str], order: list[str]) -> DataFrame:
    """Rows that repeat an earlier row (in ``order``) with equal ``same`` columns,
    with the ``order`` columns of the first row as ``first_<name>``.

    Null values compare equal here, as repeats of a missing value.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")).alias(f"_k{i}")
            for i, c in enumerate(same)]
    keyed = df.select(*order, F.xxhash64(*[F.col(c) for c in same]).alias("_h"), *keys)
    key_cols = ["_h"] + [f"_k{i}" for i in range(len(same))]
    firsts = keyed.groupBy(*key_cols).agg(F.min(F.struct(*order)).alias("_first"))
    joined = keyed.join(firsts, key_cols)
    is_first = F.struct(*order) == F.col("_first")
    return joined.where(~is_first).select(
        *order, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """``(partition, offset, first_partition, first_offset)`` for every record
    whose value and timestamp repeat an earlier record (by partition, offset)."""
    records = read_topic(spark, table_path(base, "post_messages"))
    return first_of_groups(records, ["value", "timestamp"], ["partition", "offset"])


def repeat_crawl_posts(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, first_doc_id)`` for every stored post whose topic, author,
    joinDate and content repeat a post with a smaller doc_id."""
    store = read_table(spark, base, "post_store")
    return first_of_groups(store, ["topic", "author", "joinDate", "content"], ["doc_id"])


def deduplicated_post_store(spark: SparkSession, base: str) -> DataFrame:
    """The post store without the copies that a repeat crawl stored again.

    Of posts with equal topic, author, joinDate and content the one with the smallest doc_id
    stays. Posts are compared by a digest, in which null differs from an empty string, so their
    bodies are not shuffled as keys.
    """
    store = read_table(spark, base, "post_store")
    same = F.sha2(F.to_json(F.struct("topic", "author", "joinDate", "content")), 256)
    firsts = store.groupBy(same.alias("same")).agg(F.min("doc_id").alias("doc_id"))
    return store.join(firsts.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", "topic", "author", "joinDate", "content")


def run_deduplicated_post_store(spark: SparkSession, base: str, out: str) -> None:
    """Write the store without copies as ``<out>/post_store.parquet``, so that ``out`` can take the place
    of ``base`` for the batch analyses."""
    write_snapshot(deduplicated_post_store(spark, base), table_path(out, "post_store"))


def find_late_records(records: DataFrame, delay: str = "10 minutes", stretch: int = 1_000_000) -> DataFrame:
    """``(partition, offset, timestamp, watermark, missed_windows, value)`` of records behind the watermark.

    When a record arrives, the watermark is the greatest timestamp before it in its partition, less
    ``delay``. ``missed_windows`` counts the two-minute windows of the record (they start every whole
    minute) that had ended by then, so that append-mode counts leave the record out. The greatest
    timestamp is carried from one stretch of offsets to the next, so no task sorts a whole partition.
    """
    records = records.select("partition", "offset", "timestamp", "value", F.expr(f"offset div {stretch}").alias("stretch"))
    before = Window.partitionBy("partition").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (records.groupBy("partition", "stretch").agg(F.max("timestamp").alias("newest"))
               .select("partition", "stretch", F.max("newest").over(before).alias("carried")))
    inside = Window.partitionBy("partition", "stretch").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("carried", F.max("timestamp").over(inside))
    minute = F.date_trunc("minute", "timestamp")
    missed = sum((minute + F.expr(f"INTERVAL {n} MINUTES") <= F.col("watermark")).cast("int") for n in (1, 2))
    return (records.join(carried, ["partition", "stretch"])
            .withColumn("watermark", newest - F.expr(f"INTERVAL {delay}"))
            .where(F.col("timestamp") < F.col("watermark"))
            .select("partition", "offset", "timestamp", "watermark", missed.alias("missed_windows"), "value"))


def late_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the stored post topic that were behind the watermark when they arrived."""
    return find_late_records(read_topic(spark, table_path(base, "post_messages")))
