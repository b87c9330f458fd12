"""Credentials in documents: fixed patterns, and strings that look random rather than named.

Three patterns find assignments of passwords, tokens and keys, access key ids, and long
hexadecimal strings. A fourth kind, ``random``, comes from two character Markov models: one of
random strings, trained on what the patterns found, and one of ordinary identifiers, trained on
the words of a bounded sample of documents. A long mixed token is reported when the first model
explains it much better than the second.

All positions are code points, end exclusive. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

#: Kinds in the order used for equal starts, with the least length of a match (of its value
#: for ``assign``). Keywords count in either case.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
ASSIGNED_LENGTH = 12
#: Tokens that the models judge: at least this long, with letters and digits.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{4,}"
#: Documents whose words train the model of identifiers, and secrets that train the other.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_SECRETS = 20_000
#: Least log-likelihood ratio per character.
MIN_RATIO = 0.7
SMOOTHING = 0.5
ALPHABET = 64
#: Weight, in pairs, of how common a character is whatever comes before it.
PARENT_WEIGHT = 8.0


def located(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match as ``(start, found)``.

    A match starts after all matches and all stretches between matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    spans = F.aggregate(
        F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,found:string>>").alias("spans")),
        lambda done, one: F.struct(
            (done["at"] + one["gap"] + F.length(one["found"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct((done["at"] + one["gap"]).alias("start"),
                                                     one["found"].alias("found")))).alias("spans")),
        lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,found:string>>"))


def _assigned(found: Column) -> Column:
    return F.regexp_extract(found, PATTERNS["assign"], 2)


def _span(kind: str):
    """Turns a match into a span of this kind."""
    order = [*PATTERNS, "random"].index(kind)
    return lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
        (m["start"] + F.length(m["found"])).alias("end"), m["found"].alias("found"))


def _pair_counts(strings: DataFrame, column: str) -> dict[int, int]:
    """How often each character follows each other one, by ``first * 128 + second``."""
    at = F.explode(F.sequence(F.lit(1), F.length(column) - 1))
    pair = F.ascii(F.substring(column, F.col("i"), F.lit(1))) * 128 + F.ascii(F.substring(column, F.col("i") + 1, F.lit(1)))
    counts = (strings.where(F.length(column) > 1).select(column, at.alias("i"))
              .groupBy(pair.alias("pair")).count())
    return {r["pair"]: r["count"] for r in counts.collect()}          # at most 128 * 128 rows


def log_ratios(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """For each pair of characters, how much likelier the second one is in a random string."""
    def chances(counts: dict[int, int]) -> list[float]:
        firsts, seconds = [0] * 128, [0] * 128
        for pair, n in counts.items():
            firsts[pair >> 7] += n
            seconds[pair & 127] += n
        alone = [(n + SMOOTHING) / (sum(seconds) + SMOOTHING * ALPHABET) for n in seconds]
        return [math.log((counts.get(p, 0) + PARENT_WEIGHT * alone[p & 127]) / (firsts[p >> 7] + PARENT_WEIGHT))
                for p in range(128 * 128)]

    return [round(a - b, 3) for a, b in zip(chances(random), chances(ordinary))]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: each document's spans ``(start, kind_order, kind, end, found)`` in order.

    A null or empty text has no spans. Repeated rows are scanned each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    long_enough = lambda m: F.length(_assigned(m["found"])) >= ASSIGNED_LENGTH
    matched = []
    for kind, pattern in PATTERNS.items():
        spans = located(F.col("text"), pattern)
        matched.append(F.transform(F.filter(spans, long_enough) if kind == "assign" else spans, _span(kind)))
    tokens = F.filter(located(F.col("text"), TOKEN),
                      lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]"))
    scanned = cut_lineage(docs.select("doc_id", F.concat(*matched).alias("base"), tokens.alias("tokens")))

    secrets = (scanned.select(F.explode("base").alias("s"))
               .select(F.when(F.col("s.kind") == "assign", _assigned(F.col("s.found")))
                       .otherwise(F.col("s.found")).alias("value"))
               .where("length(value) >= 16").orderBy(F.xxhash64("value"), "value").limit(SAMPLE_SECRETS))
    sample = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    # What the patterns find is no ordinary identifier, nor is a token long enough to be judged.
    plain = F.regexp_replace(F.col("text"), TOKEN, " ")
    for pattern in PATTERNS.values():
        plain = F.regexp_replace(plain, pattern, " ")
    words = (docs.join(F.broadcast(sample), "doc_id")
             .select(F.explode(F.regexp_extract_all(plain, F.lit(IDENTIFIER), F.lit(0))).alias("value")))
    ratios = F.from_json(F.lit(json.dumps(log_ratios(_pair_counts(secrets, "value"), _pair_counts(words, "value")))),
                         "array<double>")

    def ratio(token: Column) -> Column:
        code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
        return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                           lambda total, i: total + F.get(ratios, code(i) * 128 + code(i + 1))) / F.length(token)

    apart = lambda t: ~F.exists("base", lambda b: (b["start"] < t["start"] + F.length(t["found"])) & (t["start"] < b["end"]))
    random = F.transform(
        F.filter("tokens", lambda t: apart(t) & (ratio(t["found"]) >= MIN_RATIO)),
        _span("random"))
    return scanned.select("doc_id", F.array_sort(F.concat("base", random)).alias("spans"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the pattern spans, and all spans as text, per document."""
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k) for k in (*PATTERNS, "random")],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in all stored documents."""
    return secret_digest(find_secrets(read_table(spark, base, "documents")))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` replaced by ``[kind]``; overlapping spans become one.

    ``found`` comes from the same ``id_col``, which must name one text each.
    """
    spans = (found.where(F.size("spans") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("_scanned"), F.col("spans").alias("_spans")))
    text = F.col(text_col)
    cut = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda s, one: F.struct(
            F.greatest(s["at"], one["end"]).alias("at"),
            F.when(one["start"] >= s["at"], F.concat(
                s["done"], F.substring(text, s["at"] + 1, one["start"] - s["at"]), F.lit("["), one["kind"], F.lit("]")))
            .otherwise(s["done"]).alias("done")),
        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(spans, docs[id_col] == spans["_scanned"], "left")
    return joined.select(*[(F.when(F.col("_spans").isNull(), text).otherwise(cut).alias(c) if c == text_col else docs[c])
                           for c in docs.columns])
