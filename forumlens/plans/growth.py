"""How the forum's communities grow and merge while the crawl stores posts.

``run_community_update`` is the job that a crawl starts after storing posts; it keeps the table of labels.
``community_growth`` goes through a whole post store in the same way, one hour of storing after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.growth import add_posts, community_totals, no_communities
from forumlens.plans.community import complete_posts
from forumlens.session import cut_lineage
from forumlens.sources.stores import write_snapshot

GROWTH_SCHEMA = "hour timestamp, authors long, communities long, largest long"


def run_community_update(posts: DataFrame, out: str, before: str | None = None) -> DataFrame:
    """Write the labels of all communities to the folder ``out`` after new ``posts (topic, author)``.

    ``before`` is the folder that the previous update wrote, or None for the first one. It stays as it is, so an
    update that was interrupted can run again.
    """
    spark = posts.sparkSession
    updated = add_posts(no_communities(spark) if before is None else spark.read.parquet(before), posts)
    write_snapshot(updated, out)
    return updated


def stored_hour(doc_id: str = "doc_id"):
    """The UTC hour in which a post was stored: its id starts with the Unix second as eight
    hexadecimal digits. Null for other ids."""
    second = F.when(F.col(doc_id).rlike("^[0-9A-Fa-f]{8}"), F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("long"))
    return F.timestamp_seconds(second - second % 3600)


def community_growth(spark: SparkSession, base: str) -> DataFrame:
    """``(hour, new_authors, authors, communities, largest, merged)`` for each hour in which posts were stored.

    ``merged`` counts the communities that ceased to exist by merging with others in that hour.
    """
    posts = cut_lineage(complete_posts(spark, base).select("topic", "author", stored_hour().alias("hour"))
                        .where("hour IS NOT NULL").distinct())
    hours = posts.select("hour").distinct()
    known, rows = no_communities(spark), []
    for hour in sorted(r.hour.timestamp() for r in hours.collect()):       # one short row per hour of crawling
        at = dt.datetime.fromtimestamp(hour, dt.timezone.utc)
        known = add_posts(known, posts.where(F.col("hour") == F.lit(at)).select("topic", "author"))
        rows.append((at, *community_totals(known).first()))
    earlier = Window.orderBy("hour")
    before = lambda name: F.coalesce(F.lag(name).over(earlier), F.lit(0))
    return (spark.createDataFrame(rows, GROWTH_SCHEMA)
            .withColumn("new_authors", F.col("authors") - before("authors"))
            .withColumn("merged", before("communities") + F.col("new_authors") - F.col("communities"))
            .select("hour", "new_authors", "authors", "communities", "largest", "merged"))
