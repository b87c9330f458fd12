"""Writers: the append-only post store, table snapshots, quarantines, JSON feeds.

Every writer is a bulk DataFrame write; nothing is inserted row by row.
Paths are arguments; nothing is ever deleted here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def append_store(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append rows to a document store. There is no key: running the same
    crawl twice stores every item twice, as a schemaless store would."""
    df.write.mode("append").format(fmt).options(**options).save(path)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a new full version of a table (replacing the previous one)."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected rows, with their reason, apart from the accepted ones."""
    rejected.write.mode("append").parquet(path)


FEED_SCHEMA = StructType([
    StructField("title", StringType()),
    StructField("author", StringType()),
    StructField("content", StringType()),
])


def write_json_feed(posts: DataFrame, path: str, rows_per_file: int = 50_000,
                    fields: tuple[str, ...] = ("title", "author", "content")) -> None:
    """Write posts as JSON feed files, each one array of objects.

    Rows are spread over ``ceil(n / rows_per_file)`` buckets by a hash of the
    row position (so repeated posts spread out too), and each bucket becomes one file, so every file (and every group
    assembled in one task) holds about ``rows_per_file`` posts. Null fields are
    written as JSON null.
    """
    n = posts.count()
    buckets = max(1, math.ceil(n / rows_per_file))
    objects = posts.select(
        F.xxhash64(F.monotonically_increasing_id()).alias("_h"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("_j"))
    files = (objects.groupBy(F.pmod("_h", F.lit(buckets)).alias("_b"))
             .agg(F.concat(F.lit("["), F.array_join(F.collect_list("_j"), ","), F.lit("]"))
                  .alias("value")))
    # One row per bucket, one file per row.
    files.select("value").write.mode("append").option("maxRecordsPerFile", 1).text(path)


def scan_json_feed(spark: SparkSession, path: str, schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Read feed files (JSON arrays) into posts: ``title`` becomes ``topic`` and
    ``join_date`` is null because feeds carry none."""
    feed = spark.read.schema(schema).option("multiLine", "true").json(path)
    extra = [c for c in feed.columns if c not in ("title", "author", "content")]
    return feed.select(*extra, F.col("title").alias("topic"), "author",
                       F.lit(None).cast("string").alias("join_date"), "content")
