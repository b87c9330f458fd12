"""Stages of the corpus pipeline on tables whose ids repeat."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, bad: bool = False) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(["the", "and", "with", "house", "garden", f"n{seed}", f"m{seed}"], k=40) + ["idiotic"] * 5 * bad)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)


def texts(found) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text) for r in found.collect())


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory) -> str:
    """A folder whose ``labels`` call every seventh document toxic."""
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame([(i, 1, int(i % 7 == 0)) for i in range(100, 300)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_an_uncertain_text_leaves_the_other_text_of_its_id(spark):
    good = [(i, prose(i)) for i in range(30)]
    found = corpus_pipeline.keep_known_languages(spark, table(spark, [*good, good[4], (3, " ")]), "")
    assert texts(found) == sorted([*good, good[4]])


def test_near_duplicates_keep_one_of_repeated_rows(spark):
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3))]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, rows), "")
    assert sorted(t for _, t in texts(found)) == sorted([prose(1), prose(2), prose(3)])


def test_secrets_go_from_every_text_of_an_id(spark):
    # Credentials made up for this test.
    rows = [(1, "password: abcdefghijkl1 end"), (1, "before it secret=mnopqrstuvwx2"), (1, "plain"), (2, "plain")]
    found = corpus_pipeline.blank_out_secrets(spark, table(spark, [*rows, rows[0]]), "")
    assert texts(found) == [(1, "[assign] end"), (1, "[assign] end"), (1, "before it [assign]"), (1, "plain"), (2, "plain")]


def test_a_toxic_text_leaves_the_other_text_of_its_id(spark, labelled):
    rows = [(i, prose(i, i % 7 == 0)) for i in range(100, 400)]
    found = corpus_pipeline.mix_to_targets(spark, table(spark, [*rows, (350, prose(1)), (351, prose(2, True)), rows[1]]), labelled)
    assert texts(found) == sorted([*(r for r in rows if r[0] % 7), (350, prose(1)), rows[1]])


def test_few_toxic_texts_go_too(spark, labelled):
    rows = [(i, prose(i, i % 7 == 0)) for i in range(100, 300)] + [(i, prose(i)) for i in range(1000, 9000)]
    found = corpus_pipeline.mix_to_targets(spark, table(spark, rows), labelled)
    assert texts(found) == [r for r in rows if r[0] >= 1000 or r[0] % 7]
