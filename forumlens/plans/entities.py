"""Jobs on the relational forum model (users, topics, posts).

Query functions return the rows of the new state; ``run_*`` functions also
write the new table snapshots, quarantines and summaries under a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import entities as ent
from forumlens.session import cut_lineage
from forumlens.sources import stores
from forumlens.sources.tables import read_table, scan_entities as scan, scan_post_store


def _model(spark: SparkSession, base: str):
    return scan(spark, base, "user"), scan(spark, base, "topic"), scan(spark, base, "post")


def scan_entities(spark: SparkSession, base: str, name: str = "user") -> DataFrame:
    return scan(spark, base, name)


def load_entity_model(spark: SparkSession, base: str) -> DataFrame:
    flat = scan_post_store(spark, base).select("doc_id", "topic", "author", "content")
    _, _, facts, _ = ent.normalize_posts(flat)
    return facts


def run_load_entity_model(spark: SparkSession, base: str, out: str) -> None:
    """Write ``users``, ``topics``, ``posts`` and ``rejected`` under ``out``."""
    flat = scan_post_store(spark, base).select("doc_id", "topic", "author", "content")
    users, topics, facts, rejected = ent.normalize_posts(flat)
    out = out.rstrip("/")
    stores.write_snapshot(users, f"{out}/users")
    stores.write_snapshot(topics, f"{out}/topics")
    stores.write_snapshot(facts, f"{out}/posts")
    stores.write_quarantine(rejected, f"{out}/rejected")


def post_listing(spark: SparkSession, base: str) -> DataFrame:
    users, topics, facts = _model(spark, base)
    return ent.post_listing(facts, users, topics)


def topic_related(spark: SparkSession, base: str) -> DataFrame:
    users, topics, facts = _model(spark, base)
    return ent.nest_related(facts, topics, users, "topic_id", "user_id", "users")


def user_related(spark: SparkSession, base: str) -> DataFrame:
    users, topics, facts = _model(spark, base)
    return ent.nest_related(facts, users, topics, "user_id", "topic_id", "topics")


def _checked(spark: SparkSession, base: str) -> DataFrame:
    users, topics, _ = _model(spark, base)
    return ent.check_submissions(read_table(spark, base, "post_submissions"), users, topics)


def accept_submissions(spark: SparkSession, base: str) -> DataFrame:
    return _checked(spark, base).select("submission_id", "accepted", "errors")


def run_accept_submissions(spark: SparkSession, base: str, posts: str, rejected: str) -> None:
    """Append accepted submissions to the stored table ``posts``, with new ids after its
    largest one, and rejected submissions with their errors to ``rejected``.

    Posts already stored are neither read in full nor written again.
    """
    checked = cut_lineage(_checked(spark, base))
    stores.append_store(ent.accepted_as_posts(checked, spark.read.parquet(posts)), posts)
    stores.write_quarantine(checked.where(~F.col("accepted")), rejected)


def apply_removals(spark: SparkSession, base: str) -> DataFrame:
    _, _, facts = _model(spark, base)
    removals = read_table(spark, base, "removals")
    return ent.cascade_delete(facts, ent.removed_ids(removals, "user"),
                              ent.removed_ids(removals, "topic")).select(
        "id", "content", "topic_id", "user_id")


def run_apply_removals(spark: SparkSession, base: str, out: str) -> None:
    """Write new ``users``, ``topics`` and ``posts`` snapshots without the
    removed rows and the posts that belonged to them."""
    users, topics, facts = _model(spark, base)
    removals = read_table(spark, base, "removals")
    gone_u, gone_t = ent.removed_ids(removals, "user"), ent.removed_ids(removals, "topic")
    out = out.rstrip("/")
    stores.write_snapshot(users.join(gone_u, "id", "left_anti"), f"{out}/users")
    stores.write_snapshot(topics.join(gone_t, "id", "left_anti"), f"{out}/topics")
    stores.write_snapshot(ent.cascade_delete(facts, gone_u, gone_t), f"{out}/posts")


def user_post_counts(spark: SparkSession, base: str) -> DataFrame:
    users, _, facts = _model(spark, base)
    return ent.user_post_counts(facts, users)


def run_user_post_counts(spark: SparkSession, base: str, path: str) -> None:
    """Replace the post-count summary table at ``path``."""
    stores.write_snapshot(user_post_counts(spark, base), path)


def chart_series(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return ent.chart_series(user_post_counts(spark, base), n)
