"""Communities updated portion by portion equal those of all posts at once."""

from __future__ import annotations

import random

from forumlens.operators import growth
from forumlens.operators.growth import add_posts, community_totals, no_communities
from forumlens.plans.growth import community_growth, run_community_update
from forumlens.sources.tables import table_path


def communities(posts: list[tuple]) -> set[frozenset]:
    """Sets of authors, merged topic by topic."""
    found: list[set] = []
    for topic in {t for t, _ in posts}:
        group = {a for t, a in posts if t == topic}
        found = [s for s in found if not s & group] + [group.union(*[s for s in found if s & group])]
    return {frozenset(s) for s in found}


def grouped(labels) -> set[frozenset]:
    out: dict[str, set] = {}
    for row in labels.where("kind = 'author'").collect():
        out.setdefault(row.community, set()).add(row.name)
    return {frozenset(s) for s in out.values()}


def test_portions_equal_one_run(spark, tmp_path):
    rng = random.Random(5)
    posts = [(f"t{rng.randrange(30)}", f"a{rng.randrange(45)}") for _ in range(60)] + [("", ""), ("t1", "")]
    rng.shuffle(posts)
    folder = None
    for i, start in enumerate(range(0, len(posts), 21)):
        part = posts[start:start + 21] + posts[:2]             # posts of the first portion come again
        df = spark.createDataFrame(part + [(None, "x"), ("t0", None)], "topic string, author string")
        now = run_community_update(df, str(tmp_path / str(i)), folder)
        folder = str(tmp_path / str(i))
        expected = communities(posts[:start + 21])
        assert grouped(now) == grouped(spark.read.parquet(folder)) == expected
        assert now.where("kind = 'topic'").count() == len({t for t, _ in posts[:start + 21]})
        assert tuple(community_totals(now).first()) == (
            sum(map(len, expected)), len(expected), max(map(len, expected)))


def test_many_links_give_the_same_communities(spark):
    posts = [(f"t{i % 9}", f"a{i * 7 % 24}") for i in range(30)]
    df = spark.createDataFrame(posts, "topic string, author string")
    assert grouped(add_posts(no_communities(spark), df, one_task_links=0)) == communities(posts)


def test_no_posts(spark):
    empty = add_posts(no_communities(spark), spark.createDataFrame([], "topic string, author string"))
    assert tuple(community_totals(empty).first()) == (0, 0, 0)


def test_growth_by_hour(spark, tmp_path):
    stored = lambda hour, n: f"{hour * 3600 + n:08x}{n:016x}"
    rows = [(stored(10, 1), "t1", "a"), (stored(10, 2), "t2", "b"), (stored(10, 3), "t3", "c"), (stored(12, 4), "t1", "b"),
            (stored(12, 5), "t4", "d"), (stored(13, 6), "t1", "a"), ("no hour", "t1", "c"), (stored(14, 7), "t1", None)]
    spark.createDataFrame([(*r, "2011", "text") for r in rows], "doc_id string, topic string, author string, "
                          "joinDate string, content string").write.parquet(table_path(str(tmp_path), "post_store"))
    got = [(int(r.hour.timestamp()) // 3600, *r[1:]) for r in community_growth(spark, str(tmp_path)).orderBy("hour").collect()]
    assert got == [(10, 3, 3, 3, 1, 0), (12, 1, 4, 3, 2, 1), (13, 0, 4, 3, 2, 0)]


def test_labels_do_not_pass_through_the_driver(spark, monkeypatch):
    plans = []

    def written(df, write=growth.cut_lineage):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(growth, "cut_lineage", written)
    first = add_posts(no_communities(spark), spark.createDataFrame([("t", "a"), ("t", "b")], "topic string, author string"))
    plans.clear()
    add_posts(first, spark.createDataFrame([("t", "c"), ("u", "a")], "topic string, author string"))
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
