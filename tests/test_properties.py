"""Laws that must hold whatever the input or its partitioning."""

from __future__ import annotations

import datetime as dt
import html
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlens.operators import graph
from forumlens.plans import messages


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    from forumlens.plans import community
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, community.author_ids(spark, sf001).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert [i for _, i in results[0]] == list(range(1, len(results[0]) + 1))


def test_window_counts_sum_to_twice_the_records(spark, sf001):
    total = messages.sliding_author_counts(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == 2 * spark.read.parquet(f"{sf001}/post_messages.parquet").count()


def test_community_sizes_sum_to_authors(spark, sf001):
    from forumlens.plans import community
    sizes = community.community_sizes(spark, sf001).agg(F.sum("count")).first()[0]
    assert sizes == community.author_ids(spark, sf001).count()


def _render(posts):
    """A thread page in the forum's markup holding the given posts."""
    title = html.escape(posts[0][0])
    arts = []
    for i, (_, author, joined, body) in enumerate(posts):
        arts.append(
            f'<article class="message message--post js-post js-inlineModContainer" data-content="post-{i}">'
            '<div class="message-inner"><div class="message-cell"><section class="message-user">'
            f'<div class="message-userDetails"><h4 class="message-name"><a class="username">{html.escape(author)}</a>'
            f'</h4></div><dl class="pairs"><dt>Joined</dt><dd>{html.escape(joined)}</dd></dl></section></div>'
            '<div class="message-cell"><div class="message-main"><div class="message-content">'
            '<div class="message-userContent"><article class="message-body">'
            f'<div class="bbWrapper">{html.escape(body)}</div></article></div></div></div></div></div></article>')
    return (f'<html><head><script>var x = "<article class=\\"message\\">";</script></head><body>'
            f'<div class="p-title"><h1 class="p-title-value">{title}</h1></div>'
            f'<div class="block-body js-replyNewMessageContainer">{"".join(arts)}</div></body></html>')


# Made-up post text: letters, spaces, punctuation and markup-like characters.
text = st.text(alphabet=st.sampled_from(list("abcXYZ é<>&\"' {}:;-_.!?12")), min_size=1, max_size=30)


def test_triangle_counts_sum_to_three_times_triangles(spark):
    rng = random.Random(5)
    posts = [(f"t{rng.randrange(15)}", f"a{rng.randrange(40)}") for _ in range(200)]
    df = spark.createDataFrame(posts, "topic string, author string")
    vertices, edges = graph.coposting_graph(df)
    per = graph.triangle_counts(vertices, edges).agg(F.sum("count")).first()[0]
    assert per == 3 * graph.cohesion_summary(vertices, edges).first().triangles
    degrees = graph.degrees(vertices, edges).agg(F.sum("degree")).first()[0]
    assert degrees == 2 * edges.count()
