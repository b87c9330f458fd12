"""A statistical lemmatiser learned from the lemma lexicon.

Training (a Spark aggregation over the lexicon): every ``(form, lemma)`` pair
yields an edit rule "replace the ending ``strip`` by ``add``", where the two
endings follow the longest common prefix of form and lemma (``studies`` ->
``study`` gives strip ``ies``, add ``y``). Each rule is counted under every
ending of the form from ``len(strip)`` up to ``max_suffix`` characters, and
each ending keeps its most frequent rule. This is the suffix-rule model of
classic data-driven lemmatisers.

Prediction: a token (lower-cased) found in the lexicon takes its lemma;
otherwise the longest ending of the token that has a rule supported by at
least ``min_support`` lexicon pairs and gives a word of the texts or of the
lexicon decides, so ``boxes`` becomes ``box`` where ``box`` is a word, and ``this``
stays. With no such ending the token is left as it is. Distinct words are joined to the lexicon and to the rules, so
both may have any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import ws_tokens
from forumlens.session import cut_lineage

MAX_SUFFIX = 5
MIN_SUPPORT = 2


def _common_prefix_length(a: Column, b: Column) -> Column:
    n = F.least(F.length(a), F.length(b))
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0),
        lambda acc, i: F.when((acc == i - 1) & (i <= n) & (F.substring(a, i, 1) == F.substring(b, i, 1)),
                              i).otherwise(acc))


def learn_rules(lexicon: DataFrame, max_suffix: int = MAX_SUFFIX,
                min_support: int = MIN_SUPPORT) -> DataFrame:
    """``(ending, strip, add, support)``: the best rule for each word ending."""
    pairs = lexicon.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma")).distinct()
    p = _common_prefix_length(F.col("form"), F.col("lemma"))
    edits = pairs.select("form", "lemma", p.alias("p")).select(
        "form",
        F.expr("substring(form, p + 1)").alias("strip"),
        F.expr("substring(lemma, p + 1)").alias("add"))
    lengths = F.sequence(F.greatest(F.length("strip"), F.lit(1)),
                         F.greatest(F.least(F.length("form"), F.lit(max_suffix)), F.lit(1)))
    endings = (edits.select("form", "strip", "add", F.explode(lengths).alias("k"))
               .where(F.col("k") <= F.length("form"))
               .select(F.expr("substring(form, -k, k)").alias("ending"), "strip", "add"))
    counted = endings.groupBy("ending", "strip", "add").agg(F.count(F.lit(1)).alias("support"))
    best = Window.partitionBy("ending").orderBy(F.desc("support"), F.length("strip"), "strip", "add")
    return (counted.where(F.col("support") >= min_support)
            .withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r"))


def _regroup_tokens(df: DataFrame, key: str, text_col: str, tokens: DataFrame) -> DataFrame:
    """Rebuild ``text_col`` from ``tokens (key, pos, token)`` kept rows, in order."""
    joined = (tokens.groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_toks")))
    rebuilt = joined.select(key, F.array_join(F.transform("_toks", lambda s: s["token"]), " ")
                            .alias("_text"))
    return (df.join(rebuilt, key, "left")
            .withColumn(text_col, F.when(F.col(text_col).isNotNull(),
                                         F.coalesce(F.col("_text"), F.lit(""))))
            .drop("_text"))


def model_lemmatize(df: DataFrame, lexicon: DataFrame, text_col: str = "content",
                    max_suffix: int = MAX_SUFFIX, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Replace each whitespace token of ``text_col`` by its predicted lemma."""
    rules = learn_rules(lexicon, max_suffix, min_support)
    known = (lexicon.select(F.lower("form").alias("word"), F.lower("lemma").alias("known"))
             .groupBy("word").agg(F.min("known").alias("known")))
    # Written once, so that both uses of the row numbers see the same ones.
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    tokens = rows.select("_row", F.posexplode(ws_tokens(F.col(text_col))).alias("pos", "token"))
    words = tokens.select(F.lower("token").alias("word")).distinct()
    real = words.union(lexicon.select(F.lower("lemma"))).distinct().withColumnRenamed("word", "applied")
    # The longest ending (shorter than the word) whose rule gives a real word wins.
    ruled = (words.where(F.length("word") > 1)
             .select("word", F.explode(F.sequence(F.lit(1), F.least(F.length("word") - 1, F.lit(max_suffix)))).alias("k"))
             .withColumn("ending", F.expr("substring(word, -k, k)")).join(rules, "ending")
             .select("word", "k", F.concat(F.expr("substring(word, 1, length(word) - length(strip))"), "add").alias("applied"))
             .join(real, "applied", "left_semi").groupBy("word").agg(F.max_by("applied", "k").alias("applied")))
    lemmas = (words.join(known, "word", "left").join(ruled, "word", "left")
              .select("word", F.coalesce("known", "applied").alias("lemma")).where("lemma IS NOT NULL"))
    found = (tokens.join(lemmas, F.lower("token") == F.col("word"), "left")
             .select("_row", "pos", F.coalesce("lemma", "token").alias("token")))
    return _regroup_tokens(rows, "_row", text_col, found).select(*df.columns)
