"""The relational forum model: users, topics and the posts linking them.

``users (id, name)`` and ``topics (id, name)`` are dimensions; ``posts (id,
content, topic_id, user_id)`` is the fact table. Every operation is a bulk
join or aggregate producing a new snapshot; nothing is looked up per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.text import WS_CLASS
from forumlens.operators.graph import dense_ids
from forumlens.operators.words import rank_top
from forumlens.session import cut_lineage, cut_lineage_counted
from forumlens.streaming.windows import chart_arrays

MAX_NAME_LENGTH = 200
#: A name with at least one in so many rows is looked up by broadcast; there are at most so many.
FREQUENT_ONE_IN = 1000


def resolve_names(rows: DataFrame, count: int, names: DataFrame, column: str, id_col: str,
                  one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """``rows`` with the id of the name in ``column``, from ``names (id, name)``.

    ``count`` is the number of rows. Rows of frequent names stay in their tasks, and the
    others are shuffled by name, so that no task gets all rows of a frequent one.
    """
    known = names.select(F.col("name").alias(column), F.col("id").alias(id_col))
    frequent = cut_lineage(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") * one_in >= count).select(column).join(known, column))
    rare = rows.join(F.broadcast(frequent.select(column)), column, "left_anti")
    return rows.join(F.broadcast(frequent), column).unionByName(rare.join(known, column))


def normalize_posts(flat: DataFrame, key: str = "doc_id",
                    max_name: int = MAX_NAME_LENGTH) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Fill the model from flat posts ``(key, topic, author, content)``.

    Posts need topic, author and content; one whose author or topic is
    longer than ``max_name`` code points is rejected. Users and topics get
    1-based ids in code-point order of their names; posts get ids in order of
    ``key``. Returns ``(users, topics, posts, rejected)``; ``posts`` keeps
    ``key`` for tracing. All ids are resolved without the contents, which are joined once, by post.
    """
    usable = flat.where(F.col("topic").isNotNull() & F.col("author").isNotNull()
                        & F.col("content").isNotNull())
    too_long = (F.char_length("author") > max_name) | (F.char_length("topic") > max_name)
    accepted = usable.where(~too_long)
    rejected = usable.where(too_long).withColumn(
        "reject_reason", F.when(F.char_length("author") > max_name, F.lit("author"))
        .otherwise(F.lit("topic")))
    heads, count = cut_lineage_counted(accepted.select(key, "topic", "author").distinct())
    users = dense_ids(heads.select(F.col("author").alias("name")), "name")
    topics = dense_ids(heads.select(F.col("topic").alias("name")), "name")
    ids = resolve_names(resolve_names(heads, count, topics, "topic", "topic_id"), count, users, "author", "user_id")
    facts = (accepted.select(key, "topic", "author", "content")
             .join(ids.join(dense_ids(heads.select(key), key), key), [key, "topic", "author"])
             .select("id", "content", "topic_id", "user_id", key))
    return users, topics, facts, rejected


def post_listing(facts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Posts whose topic and user exist, with the topic title and author name."""
    t = topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic"))
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("author"))
    return facts.join(t, "topic_id").join(u, "user_id").select(
        F.col("id").alias("post_id"), "topic", "author", "content")


def nest_related(facts: DataFrame, owners: DataFrame, others: DataFrame,
                 owner_key: str, other_key: str, other_label: str) -> DataFrame:
    """For each owner row, the distinct related rows (sorted by id) and its
    post ids (sorted), as the API exposes a many-to-many relation.

    ``owner_key``/``other_key`` are the fact columns pointing at owners and
    others. Owners without posts get two empty arrays.
    """
    o = others.select(F.col("id").alias(other_key), F.col("name").alias("_other_name"))
    related = (facts.select(owner_key, other_key).distinct().join(o, other_key)
               .groupBy(owner_key)
               .agg(F.array_sort(F.collect_list(F.struct(F.col(other_key).alias("id"),
                                                         F.col("_other_name").alias("name"))))
                    .alias(other_label)))
    post_ids = facts.groupBy(owner_key).agg(F.array_sort(F.collect_list("id")).alias("posts"))
    empty_rel = F.array().cast(f"array<struct<id:long,name:string>>")
    return (owners.select("id", "name")
            .join(related.withColumnRenamed(owner_key, "id"), "id", "left")
            .join(post_ids.withColumnRenamed(owner_key, "id"), "id", "left")
            .select("id", "name", F.coalesce(other_label, empty_rel).alias(other_label),
                    F.coalesce("posts", F.array().cast("array<long>")).alias("posts")))


def check_submissions(new: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """Flag each submission: ``errors`` lists 'content' (null or blank),
    'topic' (unknown or null id) and 'user' (unknown or null id), in order."""
    known_topics = topics.select(F.col("id").alias("topic_id"), F.lit(True).alias("_t"))
    known_users = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    j = new.join(known_topics, "topic_id", "left").join(known_users, "user_id", "left")
    blank = F.col("content").isNull() | F.col("content").rlike(f"^{WS_CLASS}*$")
    errors = F.array_compact(F.array(
        F.when(blank, F.lit("content")),
        F.when(F.col("_t").isNull(), F.lit("topic")),
        F.when(F.col("_u").isNull(), F.lit("user"))))
    return (j.withColumn("errors", errors)
            .withColumn("accepted", F.size("errors") == 0)
            .drop("_t", "_u"))


def accepted_as_posts(checked: DataFrame, facts: DataFrame, order: str = "submission_id") -> DataFrame:
    """Accepted submissions as new post rows with ids after the largest existing id."""
    top = facts.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ok = checked.where("accepted").select(order, "content", "topic_id", "user_id")
    numbered = dense_ids(ok.select(order), order, "_n").join(ok, order)
    return numbered.select((top + F.col("_n")).alias("id"), "content", "topic_id", "user_id")


def removed_ids(removals: DataFrame, entity: str) -> DataFrame:
    return removals.where(F.col("entity") == entity).select(F.col("entity_id").alias("id")).distinct()


def cascade_delete(facts: DataFrame, gone_users: DataFrame, gone_topics: DataFrame) -> DataFrame:
    """Posts not owned by a removed user or topic (two anti-joins)."""
    return (facts.join(gone_users.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
            .join(gone_topics.withColumnRenamed("id", "topic_id"), "topic_id", "left_anti"))


def user_post_counts(facts: DataFrame, users: DataFrame) -> DataFrame:
    """``(id, user_name, post_count)`` for users with at least one post."""
    per = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("post_count"))
    return (users.select("id", F.col("name").alias("user_name"))
            .join(per.withColumnRenamed("user_id", "id"), "id")
            .select("id", "user_name", F.col("post_count").cast("long")))


def chart_series(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` users by post count (then name, then id) as two
    aligned arrays ``labels`` and ``data``."""
    top = rank_top(counts, [F.desc("post_count"), F.asc("user_name"), F.asc("id")], n)
    return chart_arrays(top, "user_name", "post_count", "rank")
