"""SQL over the named results of the community analysis."""

from __future__ import annotations

from collections import defaultdict

from forumlens.plans import community, views


def test_default_question_counts_each_author_once(spark, sf0001):
    years = defaultdict(set)
    for r in community.author_join_years(spark, sf0001).collect():
        if r.year is not None:
            years[r.author].add(r.year)
    named = {r.id: r.author for r in community.author_ids(spark, sf0001).collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in community.triangle_counts(spark, sf0001).collect():
        if years[named[r.id]]:
            cohort = expected["younger" if min(years[named[r.id]]) >= 2011 else "older"]
            cohort[0] += 1
            cohort[1] += r["count"]
    got = {r.cohort: [r.authors, r.triangles] for r in views.query_analysis_views(spark, sf0001).collect()}
    assert got == dict(expected) and got
