"""The learned lemmatiser: lexicon lookups, suffix rules and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumlens.operators.lemma_model import model_lemmatize
from forumlens.sources.tables import scan_lemma_lexicon


def test_known_forms_and_rules(spark):
    lex = spark.createDataFrame([("went", "go"), ("playing", "play"), ("running", "run"),
                                 ("jumping", "jump"), ("cables", "cable"), ("panels", "panel"),
                                 ("went", "go")], "form string, lemma string")
    df = spark.createDataFrame([(1, "Went walking past 3 Boxes ok"), (2, None), (3, "walk this class during less")], "doc_id long, content string")
    got = {r.doc_id: r.content for r in model_lemmatize(df, lex).collect()}
    # Neither "boxe" nor "thi" is a word of the texts or the lexicon.
    assert got == {1: "go walk past 3 Boxes ok", 2: None, 3: "walk this class during less"}


def test_a_large_lexicon_is_looked_up_too(spark):
    lex = spark.range(6000).selectExpr("concat('w', id, 'ing') AS form", "concat('w', id) AS lemma")
    df = spark.createDataFrame([("W5999ing  going go Up",), (None,), ("",)], "content string")
    assert {r.content for r in model_lemmatize(df, lex).collect()} == {"w5999 go go Up", None, ""}


def test_held_out_accuracy_beats_identity(spark, sf001):
    lex = scan_lemma_lexicon(spark, sf001).select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma"))
    fold = F.pmod(F.xxhash64("form"), F.lit(4))
    train, test = lex.where(fold != 0), lex.where(fold == 0).collect()
    df = spark.createDataFrame([(i, r.form) for i, r in enumerate(test)]
                               # Texts hold the plain forms of words too.
                               + [(-1, " ".join(r.lemma for r in test))], "doc_id long, content string")
    predicted = {r.doc_id: r.content for r in model_lemmatize(df, train).collect()}
    hits = sum(predicted[i] == r.lemma for i, r in enumerate(test))
    identity = sum(r.form == r.lemma for r in test)
    assert hits > identity
    # Irregular forms (was -> be) cannot be learned from endings; the regular
    # ones can, and they are a good share of any lexicon.
    assert hits >= 0.4 * len(test), (hits, len(test))
