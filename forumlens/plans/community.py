"""Batch community analysis of the post store.

Every function here takes a session and the folder holding the stored
tables and returns a lazily evaluated DataFrame; nothing is collected.
``run_community_analysis`` additionally writes the intermediate tables a
data team keeps (vertices, edges, components, triangle counts, words, years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import word_tokens as tokens
from forumlens.operators import cohorts, graph, posts, words
from forumlens.sources.tables import scan_post_store, scan_stop_words


def complete_posts(spark: SparkSession, base: str) -> DataFrame:
    """Post-store rows with all four post fields present."""
    return posts.drop_incomplete(scan_post_store(spark, base))


# -- scans and projections ---------------------------------------------------

def scan_post_store_table(spark: SparkSession, base: str) -> DataFrame:
    return scan_post_store(spark, base).select("doc_id", "topic", "author", "join_date", "content")


def drop_incomplete_posts(spark: SparkSession, base: str) -> DataFrame:
    return complete_posts(spark, base).select(
        "doc_id", "topic", "author", F.col("join_date").alias("joinDate"), "content")


def validate_stored_posts(spark: SparkSession, base: str,
                          required=("topic", "author", "join_date", "content")) -> DataFrame:
    flagged = posts.validate_posts(scan_post_store(spark, base), required,
                                   names={"join_date": "joinDate"})
    return flagged.select("doc_id", "topic", "author", F.col("join_date").alias("joinDate"),
                          "content", "reject_reason")


def topic_members(spark: SparkSession, base: str) -> DataFrame:
    return posts.topic_members(complete_posts(spark, base))


def distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    return posts.distinct_authors(complete_posts(spark, base))


def distinct_contents(spark: SparkSession, base: str) -> DataFrame:
    return posts.distinct_contents(complete_posts(spark, base))


def concat_contents(spark: SparkSession, base: str, sep: str = " ") -> DataFrame:
    return posts.concat_contents(complete_posts(spark, base), "topic", sep)


def thread_participation(spark: SparkSession, base: str) -> DataFrame:
    return posts.thread_participation(complete_posts(spark, base))


# -- graph -------------------------------------------------------------------

def author_ids(spark: SparkSession, base: str) -> DataFrame:
    return graph.author_ids(complete_posts(spark, base))


def _graph(spark: SparkSession, base: str):
    return graph.coposting_graph(complete_posts(spark, base))


def canonical_edges(spark: SparkSession, base: str) -> DataFrame:
    return _graph(spark, base)[1]


def encode_pairs(spark: SparkSession, base: str) -> DataFrame:
    vertices, edges = _graph(spark, base)
    return graph.ordered_pairs(vertices, edges)


def coposting_pairs(spark: SparkSession, base: str) -> DataFrame:
    vertices, edges = _graph(spark, base)
    return graph.name_pairs(graph.ordered_pairs(vertices, edges), vertices).select(
        "src_author", "dst_author")


def coposting_graph(spark: SparkSession, base: str) -> DataFrame:
    vertices, edges = _graph(spark, base)
    return graph.name_pairs(edges, vertices).select("src", "dst", "src_author", "dst_author")


def graph_size(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_size(*_graph(spark, base))


def author_degrees(spark: SparkSession, base: str) -> DataFrame:
    return graph.degrees(*_graph(spark, base))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.connected_components(*graph.component_graph(complete_posts(spark, base)))


def community_sizes(spark: SparkSession, base: str) -> DataFrame:
    return graph.community_sizes(connected_components(spark, base))


def community_members(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return graph.community_members(connected_components(spark, base), k)


def triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    return graph.triangle_counts(*_graph(spark, base))


def cohesion_summary(spark: SparkSession, base: str) -> DataFrame:
    return graph.cohesion_summary(*_graph(spark, base))


def approx_triangle_total(spark: SparkSession, base: str) -> DataFrame:
    """One row with the sampled triangle estimate (exact on small graphs)."""
    estimate = graph.approx_triangles(_graph(spark, base)[1])
    return spark.createDataFrame([(float(estimate),)], "triangles double")


# -- words -------------------------------------------------------------------

def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    return scan_post_store(spark, base).select("doc_id", tokens("content").alias("tokens"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    return words.word_counts(distinct_contents(spark, base))


def exclude_stopwords(spark: SparkSession, base: str) -> DataFrame:
    return words.exclude_stopwords(word_counts(spark, base), scan_stop_words(spark, base))


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return words.top_words(exclude_stopwords(spark, base), k)


def approx_top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return words.approx_top_words(distinct_contents(spark, base), scan_stop_words(spark, base), k)


def community_top_words(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per component, its ``k`` most frequent non-stop words (distinct bodies)."""
    complete = complete_posts(spark, base)
    comps = graph.connected_components(*graph.component_graph(complete)).select("author", "component")
    bodies = complete.select("author", "content").join(comps, "author").select(
        "component", "content").distinct()
    counts = (bodies.select("component", F.explode(tokens("content")).alias("word"))
              .groupBy("component", "word").agg(F.count(F.lit(1)).alias("count")))
    counts = counts.join(scan_stop_words(spark, base), "word", "left_anti")
    return words.top_per_group(counts, "component", [F.desc("count"), F.asc("word")], k).select(
        "component", "rank", "word", "count")


def approx_distinct_authors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per topic (relative sd ``rsd``)."""
    return (complete_posts(spark, base).groupBy("topic")
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors")))


# -- cohorts -----------------------------------------------------------------

def author_join_years(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.author_join_years(complete_posts(spark, base)).select(
        "author", F.col("join_date").alias("joinDate"), "year")


def authors_per_year(spark: SparkSession, base: str) -> DataFrame:
    return cohorts.authors_per_year(cohorts.author_join_years(complete_posts(spark, base)))


def cohort_totals(spark: SparkSession, base: str, cutoff: int = cohorts.DEFAULT_CUTOFF) -> DataFrame:
    return cohorts.cohort_totals(cohorts.author_join_years(complete_posts(spark, base)), cutoff)


def community_join_cohorts(spark: SparkSession, base: str) -> DataFrame:
    complete = complete_posts(spark, base)
    comps = graph.connected_components(*graph.component_graph(complete))
    return cohorts.community_join_cohorts(cohorts.author_join_years(complete), comps)


# -- the whole analysis ------------------------------------------------------

def community_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One summary row: graph size, communities, cohesion and cohorts.

    With ``out`` set, the intermediate tables are written under it first
    (see ``run_community_analysis``) and the summary is read from them.
    """
    if out is not None:
        return run_community_analysis(spark, base, out)
    complete = complete_posts(spark, base)
    return _summary(complete, *graph.coposting_graph(complete))


def _summary(complete: DataFrame, vertices: DataFrame, edges: DataFrame,
             components: DataFrame | None = None, tri: DataFrame | None = None) -> DataFrame:
    if components is None:
        components = graph.connected_components(vertices, graph.topic_star_edges(
            graph.member_ids(complete, vertices)))
    sizes = graph.community_sizes(components).agg(
        F.count(F.lit(1)).alias("components"), F.max("count").alias("largest_component"))
    size = graph.graph_size(vertices, edges)
    coh = graph.cohesion_summary(vertices, edges) if tri is None else tri
    years = cohorts.cohort_totals(cohorts.author_join_years(complete))
    # Four one-row frames side by side: the first is the row, the others
    # contribute their values as scalar subqueries.
    row = size
    for part in (sizes, coh, years):
        for name in part.columns:
            row = row.withColumn(name, part.select(name).scalar())
    return row.select(
        "authors", "pairs", "edges", F.col("components").cast("long"),
        F.col("largest_component").cast("long"),
        F.col("total").cast("long").alias("triangle_total"),
        F.col("triangles").cast("long"),
        F.col("average").alias("average_triangles"), "younger", "older")


def run_community_analysis(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the analysis tables under ``out`` and return the summary row.

    Tables: ``vertices (author, id)``, ``edges (src, dst)``, ``components
    (author, id, component)``, ``community_sizes``, ``triangle_counts
    (id, count)``, ``top_words``, ``year_counts``.
    """
    out = out.rstrip("/")
    complete = complete_posts(spark, base)
    v, e = graph.coposting_graph(complete)
    v.write.mode("overwrite").parquet(f"{out}/vertices")
    e.write.mode("overwrite").parquet(f"{out}/edges")
    vertices = spark.read.parquet(f"{out}/vertices")
    edges = spark.read.parquet(f"{out}/edges")
    stars = graph.topic_star_edges(graph.member_ids(complete, vertices))
    graph.connected_components(vertices, stars).write.mode("overwrite").parquet(f"{out}/components")
    components = spark.read.parquet(f"{out}/components")
    graph.community_sizes(components).write.mode("overwrite").parquet(f"{out}/community_sizes")
    graph.triangle_counts(vertices, edges).write.mode("overwrite").parquet(f"{out}/triangle_counts")
    tri_counts = spark.read.parquet(f"{out}/triangle_counts")
    stop = scan_stop_words(spark, base)
    words.top_words(words.exclude_stopwords(words.word_counts(posts.distinct_contents(complete)),
                                            stop)).write.mode("overwrite").parquet(f"{out}/top_words")
    cohorts.authors_per_year(cohorts.author_join_years(complete)).write.mode("overwrite").parquet(
        f"{out}/year_counts")
    tri = tri_counts.agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("n")).select(
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
        F.try_divide(F.col("total"), F.col("n").cast("double")).alias("average"),
        F.expr("coalesce(total, 0) div 3").alias("triangles"))
    return _summary(complete, vertices, edges, components, tri)


def scan_stop_word_list(spark: SparkSession, base: str) -> DataFrame:
    """The word-counting stop list (list ``english``) plus the strings 1 to 10."""
    return scan_stop_words(spark, base)
