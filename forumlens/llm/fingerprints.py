"""Document fingerprints that show equality at once and locate edits.

A fingerprint is a Merkle tree written as text: sections (set apart by blank lines) hold
paragraphs (lines), and those hold phrases (up to four words or a punctuation mark). A node's tag digests its
children's tags in order. Equal roots mean equal texts; below differing roots, only branches
with differing tags need a look, down to the phrases that changed.

Format: ``root.section;section``, a section being ``paragraph,paragraph`` and a paragraph its
phrases' six-digit tags end to end. Tags of sections and paragraphs follow from them.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table

TAG = 6
RANGES_PER_TASK = 4
_PHRASES = re.compile(r"(?:[^\s.,;:!?]+\s*){1,4}[.,;:!?]*\s*|[\s.,;:!?]+")
_SECTIONS = re.compile(r"\n(?:[ \t\r]*\n)+")


def fingerprint(text: str | None) -> str:
    """The tree of one text; a null text counts as empty. The root digests the exact text's
    branches, separators included, so texts with equal roots are equal."""
    text = text or ""
    root, sections, at = hashlib.sha256(), [], 0
    digest = hashlib.blake2b
    for gap in [*_SECTIONS.finditer(text), None]:
        paragraphs, section = [], text[at:gap.start() if gap else len(text)]
        branch = digest(digest_size=16)
        for line in section.split("\n"):
            own = [digest(p.encode("utf-8", "surrogatepass"), digest_size=16).digest() for p in _PHRASES.findall(line)]
            branch.update(digest(b"".join(own), digest_size=16).digest())
            paragraphs.append("".join([d[:TAG // 2].hex() for d in own]))
        root.update(branch.digest() + (gap.group().encode() if gap else b""))
        sections.append(",".join(paragraphs))
        at = gap.end() if gap else at
    return f"{root.hexdigest()[:32]}.{';'.join(sections)}"


def _lines(sections: Counter) -> Counter:
    out: Counter = Counter()
    for section, times in sections.items():
        for line in section.split(","):
            out[line] += times
    return out


def _phrases(lines: Counter) -> Counter:
    out: Counter = Counter()
    for line, times in lines.items():
        for i in range(0, len(line), TAG):
            out[line[i:i + TAG]] += times
    return out


def _size(branches: Counter) -> int:
    return sum((len(b) - b.count(",")) // TAG * n for b, n in branches.items())


def differing(a: str, b: str) -> tuple[int, Counter, Counter]:
    """Phrases below equal branches, and the phrases that only one side has.

    Equal sections are set aside whole, then equal paragraphs of the others, then equal phrases.
    """
    left, right = Counter(a.split(".", 1)[1].split(";")), Counter(b.split(".", 1)[1].split(";"))
    shared = 0
    for finer in (_lines, _phrases):
        same = left & right
        shared += _size(same)
        left, right = finer(left - same), finer(right - same)
    same = left & right
    return shared + sum(same.values()), left - same, right - same


def likeness(a: str, b: str) -> float:
    """Share of phrases that two trees have in common, from 0 to 1; equal roots give 1."""
    if a[:32] == b[:32]:
        return 1.0
    shared, left, right = differing(a, b)
    return 2 * shared / max(1, 2 * shared + sum(left.values()) + sum(right.values()))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows in ranges of ascending ids, each range followed by the next range's first row.

    Columns ``(range, guest, doc_id, text)``; partitions hold whole ranges, in order. The last
    range is followed by the first row of all.
    """
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(ids.alias("key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    steps = [i / (count * RANGES_PER_TASK) for i in range(1, count * RANGES_PER_TASK)]
    bounds = sorted({int(b) for b in keyed.approxQuantile("key", steps, 0.2 / (count * RANGES_PER_TASK))})

    def range_of(low: int, high: int):
        """A binary search for the id's range, as nested conditions."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col("key") < bounds[middle], range_of(low, middle)).otherwise(range_of(middle + 1, high))

    keyed = keyed.withColumn("range", range_of(0, len(bounds)))
    firsts = [(r["range"], r["key"]) for r in keyed.groupBy("range").agg(F.min("key").alias("key")).orderBy("range").collect()]
    guests = docs.sparkSession.createDataFrame(
        [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)], "key long, host int")
    return (keyed.join(F.broadcast(guests), "key", "left")
            .withColumn("to", F.explode(F.when(F.col("host").isNull(), F.array(F.struct("range", F.lit(False).alias("guest"))))
                                        .otherwise(F.array(F.struct("range", F.lit(False).alias("guest")),
                                                           F.struct(F.col("host").alias("range"), F.lit(True).alias("guest"))))))
            .select("to.range", "to.guest", "key", "doc_id", "text")
            .repartition(count, "range").sortWithinPartitions("range", "guest", "key"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint, and how it compares with an edit and with the next document.

    The edited text keeps a document's first half; the rest gives way to as much of the next
    document's beginning (after the last document comes the first). Rows with a null id come
    first. An empty table gives no rows.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.strip().split(" ")[0] for c in schema.split(",")]
        held = None                     # range, id, text and fingerprint of the row before
        for batch in batches:
            rows = []
            for where, guest, _, doc, text in zip(*[c.to_pylist() if i < 4 else c for i, c in enumerate(batch.columns)]):
                if held and held[0] != where:
                    held = None
                if guest and not held:
                    continue            # a second guest with the same id
                text = text.as_py() or ""
                own = fingerprint(text)
                if held:
                    _, before, old, tree = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    changed = fingerprint(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), tree, changed,
                                 likeness(tree, changed), likeness(tree, own)))
                held = None if guest else (where, doc, text, own)
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    return with_next(docs, id_col, text_col).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all stored documents."""
    return fingerprint_documents(read_table(spark, base, "documents"))
