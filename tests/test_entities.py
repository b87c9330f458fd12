"""Laws of the relational model jobs, and their writes."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from forumlens.plans import entities


def test_load_entity_model_joins_back(spark, odd, tmp_path):
    out = str(tmp_path / "model")
    entities.run_load_entity_model(spark, odd, out)
    users, topics = spark.read.parquet(f"{out}/users"), spark.read.parquet(f"{out}/topics")
    posts = spark.read.parquet(f"{out}/posts")
    back = (posts.join(users.withColumnRenamed("id", "user_id").withColumnRenamed("name", "author"), "user_id")
            .join(topics.withColumnRenamed("id", "topic_id").withColumnRenamed("name", "topic"), "topic_id")
            .select("doc_id", "topic", "author", "content"))
    con = duckdb.connect()
    want = con.execute(f"""SELECT doc_id, topic, author, content FROM read_parquet('{odd}/post_store.parquet')
        WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
          AND length(author) <= 200 AND length(topic) <= 200""").fetchall()
    assert Counter(map(tuple, back.collect())) == Counter(want)
    ids = [r.id for r in posts.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where("reject_reason is null").count() == 0


def test_accept_submissions_appends_with_fresh_ids(spark, odd, tmp_path):
    out = str(tmp_path / "accept")
    spark.read.parquet(f"{odd}/topic_posts.parquet").write.parquet(f"{out}/posts")
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "accept" / "posts").glob("*.parquet")}
    entities.run_accept_submissions(spark, odd, f"{out}/posts", f"{out}/rejected")
    assert before and all(p.stat().st_mtime_ns == written for p, written in before.items())
    posts = spark.read.parquet(f"{out}/posts")
    assert posts.select("id").distinct().count() == posts.count()
    accepted = entities.accept_submissions(spark, odd).where("accepted").count()
    old = spark.read.parquet(f"{odd}/topic_posts.parquet").count()
    assert posts.count() == old + accepted
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.where("size(errors) = 0").count() == 0


def test_apply_removals_snapshots(spark, odd, tmp_path):
    out = str(tmp_path / "removed")
    entities.run_apply_removals(spark, odd, out)
    gone = spark.read.parquet(f"{odd}/removals.parquet")
    users = spark.read.parquet(f"{out}/users")
    removed_users = gone.where("entity = 'user'").select("entity_id")
    assert users.join(removed_users, users.id == removed_users.entity_id).count() == 0
    posts = spark.read.parquet(f"{out}/posts")
    assert posts.count() == entities.apply_removals(spark, odd).count()


def test_post_counts_sum_to_known_posts(spark, odd):
    total = sum(r.post_count for r in entities.user_post_counts(spark, odd).collect())
    con = duckdb.connect()
    want = con.execute(f"""SELECT count(*) FROM read_parquet('{odd}/topic_posts.parquet') p
        JOIN read_parquet('{odd}/member_accounts.parquet') u ON u.id = p.user_id""").fetchone()[0]
    assert total == want
    chart = entities.chart_series(spark, odd).first()
    assert len(chart.labels) == len(chart.data) <= 10
    assert chart.data == sorted(chart.data, reverse=True)


def test_submission_with_unknown_user_and_blank_content(spark):
    # Made-up accounts, topics and submissions.
    users = spark.createDataFrame([(1, "ann")], "id long, name string")
    topics = spark.createDataFrame([(10, "t")], "id long, name string")
    new = spark.createDataFrame([(1, 99, 10, " \t"), (2, 1, 10, "ok"), (3, None, None, None)],
                                "submission_id long, user_id long, topic_id long, content string")
    from forumlens.operators import entities as ent
    got = {r.submission_id: (r.accepted, r.errors)
           for r in ent.check_submissions(new, users, topics).collect()}
    assert got == {1: (False, ["content", "user"]), 2: (True, []),
                   3: (False, ["content", "topic", "user"])}


@pytest.mark.parametrize("one_in", [1, 4, 1000])
def test_names_resolve_alike_however_frequent(spark, one_in):
    from forumlens.operators.entities import resolve_names

    rows = [(i, name) for i, name in enumerate("aaaaaaaabbbccd")]
    names = spark.createDataFrame([(k, name) for k, name in enumerate("abcde")], "id long, name string")
    got = resolve_names(spark.createDataFrame(rows, "post long, author string"), len(rows), names, "author",
                        "user_id", one_in)
    assert sorted((r.post, r.author, r.user_id) for r in got.collect()) == \
        [(i, name, "abcde".index(name)) for i, name in rows]
