"""Language of each document, from its text, its declared language, its address and its host.

A character-trigram model gives the text's likelihood under each language. Three more pieces
of evidence join it by Bayes' rule: how often documents of a language declare what this one
declares, the languages seen under the address suffix, and those seen on the host. These
tables are grouped sums of the text posteriors over all rows. They are smoothed along the
hierarchy host, suffix, corpus, and a document's own share is taken out of its host's sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.workers import frees_memory
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

#: Labelled documents of each language that train the trigram model.
SAMPLE_DOCUMENTS = 4_000
BUCKETS = 1 << 15
SLICE_BYTES = 1 << 20
#: Trigrams overlap and repeat, so a long text counts as at most this many independent ones.
EFFECTIVE_TRIGRAMS = 60.0
#: Weight of the level above, in documents.
PARENT_WEIGHT = 20.0
MIN_CONFIDENCE = 0.5
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Two-letter language codes of ISO 639-1. Other tags are no languages, so invented ones add no classes.
LANGUAGES = (
    "aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo "
    "es et eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka "
    "kg ki kj kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng "
    "nl nn no nr nv ny oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su "
    "sv sw ta te tg th ti tk tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu").split()


def _trigrams(text: bytes) -> np.ndarray:
    """The bucket of each three-byte window, with A-Z in lower case; one space goes before."""
    raw = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)]
    code = raw[:-2] * np.uint32(961) + raw[1:-1] * np.uint32(31) + raw[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def train_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and ``log P(trigram | language)`` per bucket, from ``(language, text)`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = sums.setdefault(language, np.zeros(BUCKETS, np.int64))
                own += np.bincount(_trigrams((text.as_py() or "").encode()), minlength=BUCKETS)
        for language, own in sums.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(own[some])],
                ["language", "bucket", "n"])

    counts = (labelled.mapInArrow(frees_memory(run), "language string, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["language"])] += counts["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def text_posteriors(docs: DataFrame, text_col: str, weights: np.ndarray) -> DataFrame:
    """Replaces the text, the last column, by its tempered log-likelihoods ``likelihoods``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    keep = [f for f in docs.schema if f.name != text_col]
    schema = docs.select(*[f.name for f in keep], F.array().cast("array<double>").alias("likelihoods")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            out = []
            for text in batch.column(batch.num_columns - 1):
                found = _trigrams((text.as_py() or "").strip().encode())
                total = np.zeros(table.shape[1])
                for start in range(0, len(found), SLICE_BYTES):
                    total += table.take(found[start:start + SLICE_BYTES], axis=0).sum(axis=0, dtype=np.float64)
                out.append(total / (1 + len(found) / EFFECTIVE_TRIGRAMS) if len(found) > 2 else total * 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(out, pa.list_(pa.float64()))], [*[f.name for f in keep], "likelihoods"])

    return docs.select(*[f.name for f in keep], text_col).mapInArrow(frees_memory(run), schema)


def _main_tag(tag: Column) -> Column:
    """The language of a tag without its region or script: ``en`` for ``en-US``. Null if there is no such language."""
    found = F.regexp_extract(F.lower(tag), "^[a-z]+", 0)
    return F.when(found.isin(*LANGUAGES), found)


def _normal(logs: Column) -> Column:
    """Chances in proportion to the exponentials."""
    return F.transform(logs, lambda a: 1.0 / F.aggregate(logs, F.lit(0.0), lambda s, b: s + F.exp(b - a)))


def _sums(rows: DataFrame, key: str | None, count: int, name: str) -> DataFrame:
    """The sum of ``posteriors`` per key, as an array."""
    grouped = rows.where(F.col(key).isNotNull()).groupBy(key) if key else rows.groupBy()
    return grouped.agg(F.array(*[F.coalesce(F.sum(F.get("posteriors", F.lit(i))), F.lit(0.0))
                                 for i in range(count)]).alias(name))


def identify_languages(docs: DataFrame, languages: list[str], weights: np.ndarray, id_col: str = "doc_id",
                       text_col: str = "text", declared_col: str | None = "lang",
                       address_col: str | None = "source") -> DataFrame:
    """``(id, language, confidence, text_language, accepted)`` for every row.

    ``address`` may be a URL, a host or any name of the source; its suffix is what follows the
    last dot of the host. Missing evidence is neutral. A null or blank text rests on the other
    evidence and is never accepted; other texts are accepted from a confidence of 0.5 on.
    """
    none = F.lit(None).cast("string")
    address = F.lower(F.col(address_col)) if address_col else none
    host = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)", 1)
    suffix = F.regexp_extract(host, r"\.([^.]+)$", 1)
    filled = lambda c: F.when(c != "", c)
    count = len(languages)
    if not count:
        return docs.select(F.col(id_col), none.alias("language"), F.lit(0.0).alias("confidence"),
                           none.alias("text_language"), F.lit(False).alias("accepted"))
    declared = F.col(declared_col) if declared_col else none
    rows = text_posteriors(docs.select(
        F.col(id_col).alias("id"), _main_tag(declared).alias("declared"),
        filled(host).alias("host"), filled(suffix).alias("suffix"),
        F.coalesce(F.length(F.trim(F.col(text_col))) > 0, F.lit(False)).alias("has_text"),
        F.col(text_col).alias("text")), "text", weights)
    rows = cut_lineage(rows.withColumn("posteriors", _normal(F.col("likelihoods"))))

    corpus = _sums(rows, None, count, "corpus").first()["corpus"]
    total = sum(corpus) or 1.0
    base = F.array(*[F.lit((n + 1) / (total + count)) for n in corpus])
    smoothed = lambda own, above: F.transform(
        F.coalesce(own, F.array_repeat(F.lit(0.0), count)),
        lambda n, i: (n + PARENT_WEIGHT * F.get(above, i)) / (F.aggregate(
            F.coalesce(own, F.array_repeat(F.lit(0.0), count)), F.lit(PARENT_WEIGHT), lambda s, x: s + x)))
    said = (_sums(rows, "declared", count, "said")
            .select("declared", F.transform("said", lambda n, i: F.log((n + 0.5) / (F.get(
                F.array(*[F.lit(float(n)) for n in corpus]), i) + 1.0))).alias("said")))
    own = F.when(F.col("host").isNotNull(), F.transform(
        "on_host", lambda n, i: F.greatest(n - F.get("posteriors", i), F.lit(0.0))))
    fused = (rows.join(said, "declared", "left").join(_sums(rows, "suffix", count, "on_suffix"), "suffix", "left")
             .join(_sums(rows, "host", count, "on_host"), "host", "left")
             .withColumn("above", smoothed(F.col("on_suffix"), base))
             .withColumn("prior", smoothed(own, F.col("above")))
             .withColumn("chances", _normal(F.transform("likelihoods", lambda a, i: a + F.log(F.get("prior", i))
                                                        + F.coalesce(F.get("said", i), F.lit(0.0))))))
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda chances: F.get(names, F.array_position(chances, F.array_max(chances)).cast("int") - 1)
    return fused.select(F.col("id").alias(id_col), best(F.col("chances")).alias("language"),
                        F.array_max("chances").alias("confidence"),
                        F.when(F.col("has_text"), best(F.col("posteriors"))).alias("text_language"),
                        (F.col("has_text") & (F.array_max("chances") >= MIN_CONFIDENCE)).alias("accepted"))


def labelled_sample(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(language, text)`` of at most ``most`` documents of every language that some document states.

    Documents are chosen by a hash of their ids. A language's share of the corpus does not matter,
    so that a rare one is known to the model too.
    """
    draw = F.xxhash64("doc_id")
    stated = (docs.select("doc_id", _main_tag(F.col("lang")).alias("language"), "text")
              .where("language IS NOT NULL AND text IS NOT NULL").withColumn("draw", draw))
    sizes = cut_lineage(stated.groupBy("language").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")))
    # Thinned to little more than the sample first, so that no task sees all rows of a language.
    chance = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
    few = (stated.join(F.broadcast(sizes), "language")
           .where((chance * F.col("n") < 1.2 * most) | (F.col("draw") == F.col("least"))))
    order = Window.partitionBy("language").orderBy("draw", "doc_id")
    return few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select("language", "text")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every stored document; its source takes the place of the host."""
    docs = read_table(spark, base, "documents")
    return identify_languages(docs, *train_trigrams(labelled_sample(docs)))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every stored web page, with the language its markup declares and its address."""
    pages = read_table(spark, base, "pages").select(
        "page_id", "url", F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1).alias("lang"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ").alias("text"))
    model = train_trigrams(labelled_sample(read_table(spark, base, "documents")))
    return identify_languages(pages, *model, id_col="page_id", address_col="url")
