"""Stop words and lemmas from lists of any size."""

from __future__ import annotations

import pytest

from forumlens.operators.linguistic import lemmatize, remove_stop_tokens

TEXTS = [(1, "we saw left  Saw"), (2, None), (3, ""), (4, "saw"), (5, "the THE wé"), (6, "gone we")]


@pytest.mark.parametrize("others", [0, 100_000])
def test_small_and_large_lists_agree(spark, others):
    posts = spark.createDataFrame(TEXTS, "id long, content string")
    filler = spark.range(others).selectExpr("concat('w', id) AS form", "'x' AS lemma")
    forms = spark.createDataFrame([("saw", "see"), ("saw", "saw"), ("gone", "go"), ("gone", "go"), ("left", None)],
                                  "form string, lemma string").union(filler)
    assert {r.id: r.content for r in lemmatize(posts, forms).collect()} == {
        1: "we saw left Saw", 2: None, 3: "", 4: "saw", 5: "the THE wé", 6: "go we"}
    stop = forms.selectExpr("form AS word").union(spark.createDataFrame([("The",), ("WÉ",)], "word string"))
    assert {r.id: r.content for r in remove_stop_tokens(posts, stop).collect()} == {
        1: "we", 2: None, 3: "", 4: "", 5: "", 6: "we"}


def test_empty_list_and_empty_table(spark):
    posts = spark.createDataFrame(TEXTS, "id long, content string")
    none = spark.createDataFrame([], "form string, lemma string")
    assert lemmatize(posts, none).where("id = 1").first().content == "we saw left Saw"
    assert lemmatize(posts.limit(0), none).count() == 0
