"""Communities of authors kept up to date as posts are stored.

One table holds what is known: ``(kind, name, community)`` for every author and every topic, since
the authors of a topic all belong together. New posts are joined with these labels, never with
earlier posts. What they connect is a small graph between labels; its components say which
communities merge.

A community is named by one of its authors, so a name never stands for two communities.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.graph import component_labels
from forumlens.session import cut_lineage, cut_lineage_counted

#: Up to this many links between communities are followed in one task (a name has some 20 bytes).
ONE_TASK_LINKS = 100_000


def no_communities(spark: SparkSession) -> DataFrame:
    """The labels before the first post."""
    nothing = F.lit("")
    return spark.range(0).select(nothing.alias("kind"), nothing.alias("name"), nothing.alias("community"))


def add_posts(labels: DataFrame, posts: DataFrame, one_task_links: int = ONE_TASK_LINKS) -> DataFrame:
    """The labels after ``posts (topic, author)``, which may repeat earlier ones.

    Posts without a topic or an author connect nobody and are left out. The communities are the connected
    components of all posts so far, in whatever order and portions they came.
    """
    def held(kind: str, column: str) -> DataFrame:
        # Sorted and merged: sending all labels through the driver with each update would add up.
        return (labels.where(F.col("kind") == kind)
                .select(F.col("name").alias(kind), F.col("community").alias(column)).hint("merge"))

    pairs = posts.select("topic", "author").where("topic IS NOT NULL AND author IS NOT NULL").distinct()
    # A new author starts as a community of one, under the author's own name.
    found = cut_lineage(pairs.join(held("author", "own"), "author", "left").join(held("topic", "held"), "topic", "left")
                        .withColumn("label", F.coalesce("own", "author")))
    # A new topic belongs to the first of its authors' communities.
    hubs = (found.groupBy("topic").agg(F.max("held").alias("held"), F.min("label").alias("least"))
            .select("topic", "held", F.coalesce("held", "least").alias("hub")))
    links, count = cut_lineage_counted(
        found.join(hubs.select("topic", "hub").hint("merge"), "topic").where("label <> hub")
        .select(F.greatest("label", "hub").alias("src"), F.least("label", "hub").alias("dst")).distinct())
    new_authors = found.where("own IS NULL").select(F.lit("author").alias("kind"), F.col("author").alias("name"),
                                                    F.col("label").alias("community")).distinct()
    new_topics = hubs.where("held IS NULL").select(F.lit("topic").alias("kind"), F.col("topic").alias("name"),
                                                   F.col("hub").alias("community"))
    updated = labels.unionByName(new_authors).unionByName(new_topics)
    if count:
        small = count <= one_task_links
        merged = _components_in_one_task(links) if small else cut_lineage(component_labels(links))
        merged = merged.where("u <> component").withColumnRenamed("u", "community")
        updated = (updated.join(F.broadcast(merged) if small else merged, "community", "left")
                   .select("kind", "name", F.coalesce("component", "community").alias("community")))
    return cut_lineage(updated)


def _components_in_one_task(links: DataFrame) -> DataFrame:
    """``component_labels`` of a few links, without a round of jobs for each step."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[str, str] = {}

        def top(name: str) -> str:
            while (above := parent.setdefault(name, name)) != name:
                parent[name] = parent[above]
                name = above
            return name

        for batch in batches:
            for a, b in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
        yield pa.RecordBatch.from_pydict({"u": pa.array(list(parent), pa.string()),
                                          "component": pa.array([top(name) for name in list(parent)], pa.string())})

    return links.select("src", "dst").coalesce(1).mapInArrow(follow, "u string, component string")


def community_totals(labels: DataFrame) -> DataFrame:
    """One row ``(authors, communities, largest)``; all 0 without authors."""
    sizes = labels.where("kind = 'author'").groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("authors"), F.count(F.lit(1)).alias("communities"),
                     F.coalesce(F.max("size"), F.lit(0)).alias("largest"))
