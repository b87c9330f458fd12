"""Passages that stand in an earlier document already, found and removed byte by byte.

A string of ``size`` bytes (50) repeats if it also starts in a document with a smaller id. Such
strings are the groups that a suffix array ordered through 50 bytes would hold, so suffixes are
sorted that far and no further, by most-significant-digit passes: eight bytes are one digit, and a
suffix leaves as soon as no other shares all its digits so far.

Sorting every suffix of a corpus in one place would move it fifty times over. Some things keep
the work small:

* Windows of 50 bytes go by the least hash of the 18-byte strings in them. Neighbours mostly have
  the same one, so a stretch of text travels as one piece, and equal windows always meet.
* Copies of an earlier text go whole, and a first pass over the hashes alone drops stretches that
  no other text can share.
* Only the smallest id of a group counts. Each task settles what it can among its own texts and
  passes on one piece of each, so a passage that most documents hold never fills one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.shingles import mix
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

MIN_BYTES = 50
GRAM_BYTES = 18
#: Windows hashed at once, and the longest stretch that travels as one piece.
SLICE_WINDOWS = 1 << 20
PIECE_WINDOWS = 1 << 10
#: Text whose stretches are sorted in one group, and text that a task settles at once.
BUCKET_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, so many at a time that their texts stay below ``BATCH_BYTES``, one at least."""
    for batch in batches:
        bounds, start = raw_bytes(batch.column(column))[1], 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low`` to ``high``, and which range each is from."""
    sizes = np.maximum(high - low, 0)
    own = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes), own


def _least_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """The least hash of the short strings in each window of ``size`` bytes."""
    gram = min(GRAM_BYTES, size)
    whole, covered, power, part = None, 0, 1, raw.astype(np.uint64) + np.uint64(1)
    while gram >> (power.bit_length() - 1):         # strings of 1, 2, 4, ... bytes make up the length
        factor = np.uint64(pow(_BASE, power, 1 << 64))
        if gram & power:
            whole = part if whole is None else whole[:len(part) - covered] * factor + part[covered:]
            covered += power
        part = part[:-power] * factor + part[power:]
        power *= 2
    least = mix(whole)
    count, width = size - gram + 1, 1
    while width * 2 <= count:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return np.minimum(least[:len(least) - count + width], least[count - width:]) if width < count else least


def stretches(raw: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, windows, name)``: runs of windows with one least hash. None crosses two texts."""
    inside = np.zeros(len(raw) + 1, np.int8)        # windows that end in their own text
    long = bounds[1:] - bounds[:-1] >= size
    inside[bounds[:-1][long]] = 1
    inside[bounds[1:][long] - size + 1] = -1
    inside = np.cumsum(inside, dtype=np.int8).astype(bool)
    starts, counts, names = [], [], []
    for low in range(0, len(raw) - size + 1, SLICE_WINDOWS):
        hashes = _least_hashes(raw[low:low + SLICE_WINDOWS + size - 1], size)
        own = inside[low:low + len(hashes)]
        first = own.copy()
        first[1:] &= (hashes[1:] != hashes[:-1]) | ~own[:-1]
        first[::PIECE_WINDOWS] |= own[::PIECE_WINDOWS]
        at = np.flatnonzero(first)
        ends = np.append(at[1:], len(hashes))
        left = np.cumsum(own)
        starts.append(at + low)
        counts.append(left[ends - 1] - left[at] + 1)
        names.append(hashes[at])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), mix(np.concatenate(names) ^ np.uint64(_BASE))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of an array, each as binary."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def _planes(ids: np.ndarray) -> np.ndarray:
    """Ids with their first bytes together, then their second: equal bytes side by side compress well."""
    return ids.view(np.uint8).reshape(-1, 8)


def _merged(start: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, length)`` of spans in texts that lie end to end; spans that touch become one."""
    order = np.argsort(start, kind="stable")
    start = start[order]
    end = np.maximum.accumulate(start + length[order])
    text = np.searchsorted(bounds, start, "right") - 1
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] > end[:-1]) | (text[1:] != text[:-1])
    head, last = np.flatnonzero(first), np.flatnonzero(np.append(first, True)[1:])
    return text[head], start[head] - bounds[text[head]], end[last] - start[head]


def _by_text(ids: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The distinct ids, and the lower half of the names of each as binary."""
    order = np.argsort(ids, kind="stable")
    ids, names = ids[order], names[order]
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    return ids[first], _packed(names.astype(np.uint32), np.append(first, len(ids)))


def later_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, start, length)``: the whole text of each document that equals an earlier one."""
    whole = docs.select("doc_id", F.hash("text").alias("digest"), F.octet_length("text").cast("long").alias("length"),
                        F.md5("text").alias("whole"))
    firsts = whole.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return cut_lineage(whole.join(firsts, "whole").where("doc_id > first")
                       .select("doc_id", "digest", F.lit(0).cast("long").alias("start"), "length"))


def shared_names(docs: DataFrame, buckets: int, size: int) -> DataFrame:
    """``(doc_id, name)``: names of a document's stretches that another text may share.

    What several texts of a task share is settled there. Of each remaining name one task asks once.
    """
    asking = "bucket int, doc_id long, names binary, asked binary, ids binary, known binary"
    fields = ["bucket", "doc_id", "names", "asked", "ids", "known"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            raw, bounds = raw_bytes(batch.column(1))
            start, _, name = stretches(raw, bounds, size)
            if not len(start):
                continue
            order = np.argsort(name, kind="stable")
            name = name[order]
            text = np.searchsorted(bounds, start[order], "right") - 1
            head = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
            last = np.append(head[1:], len(name)) - 1
            several = text[head] != text[last]
            among = np.repeat(several, last - head + 1)
            own, names = _by_text(ids[text[among]], name[among])
            none = pa.nulls(len(own), pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array((own % buckets).astype(np.int32)), pa.array(own), names, none, none, none], fields)
            edges = np.arange(buckets + 1, dtype=np.float64) * (2.0 ** 64 / buckets)
            alone, known = head[~several], name[head[several]]
            cut = lambda values: np.concatenate(([0], np.searchsorted(values, edges[1:-1].astype(np.uint64)), [len(values)]))
            at = cut(name[alone])
            none = pa.nulls(buckets, pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(buckets, dtype=np.int32)), pa.nulls(buckets, pa.int64()), none,
                _packed(name[alone].astype(np.uint32), at),
                pa.array([_planes(ids[text[alone[a:b]]]).T.tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                _packed(known.astype(np.uint32), cut(known))], fields)

    def answer(group: pa.Table) -> pa.Table:
        settled = group.filter(group["doc_id"].is_valid())
        packed, bounds = raw_bytes(settled["names"].combine_chunks())
        rows = group.filter(group["doc_id"].is_null())
        name, known = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint32) for c in ("asked", "known"))
        ids = np.frombuffer(b"".join([np.frombuffer(x, np.uint8).reshape(8, -1).T.tobytes()
                                      for x in rows["ids"].to_pylist()]), np.int64)
        order = np.argsort(name, kind="stable")
        name, ids = name[order], ids[order]
        again = np.zeros(len(name), bool)
        again[1:] = name[1:] == name[:-1]
        again[:-1] |= again[1:]
        again |= np.isin(name, known)
        return pa.table({
            "doc_id": np.concatenate((np.repeat(settled["doc_id"].to_numpy(), np.diff(bounds) // 4), ids[again])),
            "name": np.concatenate((np.frombuffer(packed.tobytes(), np.int32), name[again].view(np.int32)))})

    return (docs.select("doc_id", "text").mapInArrow(ask, asking).groupBy("bucket")
            .applyInArrow(answer, "doc_id long, name int"))


def equal_windows(raw: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that equal another: their places in ``starts``, sorted, and where each group begins.

    Digits of eight bytes are compared from the first to the last. In each pass only groups with
    different digits are sorted, and windows left alone go. ``size`` is eight at least.
    """
    digit = raw.astype(np.uint64)
    for width in (1, 2, 4):                         # eight bytes as one number, from each place on
        digit = digit[:-width] << np.uint64(8 * width) | digit[width:]
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    first = np.zeros(0, bool)
    for offset in [*range(0, size - 8, 8), size - 8]:
        key = digit[starts[left] + offset]
        differs = np.flatnonzero((key[1:] != key[:-1]) & (group[1:] == group[:-1]))
        mixed = np.zeros(int(group[-1]) + 1 if len(group) else 0, bool)
        mixed[group[differs]] = True
        some = np.flatnonzero(mixed[group])
        order = some[np.lexsort((key[some], group[some]))]
        left[some], key[some] = left[order], key[order]
        first = np.ones(len(left), bool)
        first[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        tied = ~first
        tied[:-1] |= ~first[1:]
        left, first = left[tied], first[tied]
        group = np.cumsum(first) - 1
    return left, np.flatnonzero(first)


def settle(pieces: pa.Array, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the pieces that also stand in a piece of a smaller id.

    Returns ``(piece, start, length)`` of the bytes they cover, and which pieces hold a window
    whose smallest id is their own.
    """
    coded = pieces.dictionary_encode()
    code = coded.indices.to_numpy()
    raw, begin = raw_bytes(coded.dictionary)
    owner = np.full(len(begin) - 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, code, ids)
    later = ids > owner[code]                       # the whole piece stands in an earlier document

    at, text = ranges(begin[:-1], begin[1:] - size + 1)
    window, heads = equal_windows(raw, at, size)
    covered = np.zeros(len(at) + 1, bool)
    if len(window):
        holder = owner[text[window]]
        least = np.minimum.reduceat(holder, heads)
        covered[window] = holder > np.repeat(least, np.diff(np.append(heads, len(window))))
    start = np.flatnonzero(covered[:-1] & ~(np.concatenate(([False], covered[:-2])) & np.concatenate(([False], text[1:] == text[:-1]))))
    stop = np.flatnonzero(covered[:-1] & ~(covered[1:] & np.concatenate((text[1:] == text[:-1], [False]))))
    own = np.flatnonzero(~later)
    span, which = ranges(np.searchsorted(text[start], code[own]), np.searchsorted(text[start], code[own], "right"))
    whole = np.flatnonzero(later)
    open_windows = np.bincount(text[~covered[:-1]], minlength=len(owner)) > 0
    return (np.concatenate((whole, own[which])),
            np.concatenate((np.zeros(len(whole), np.int64), at[start[span]] - begin[text[start[span]]])),
            np.concatenate((np.diff(begin)[code[whole]], at[stop[span]] - at[start[span]] + size)),
            ~later & open_windows[code])


def covered_spans(docs: DataFrame, names: DataFrame, buckets: int, size: int) -> DataFrame:
    """``(doc_id, digest, start, length)``: bytes that stand in an earlier document; spans overlap."""
    spans = "doc_id long, digest int, start long, length long"
    fields = ["bucket", "doc_id", "digest", "start", "length", "piece"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            batch = batch.filter(batch.column(3).is_valid())
            raw, bounds = raw_bytes(batch.column(2))
            start, count, name = stretches(raw, bounds, size)
            text = np.searchsorted(bounds, start, "right") - 1
            lists = batch.column(3)
            of_text = np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().to_numpy())
            wanted = of_text << np.uint64(32) | lists.flatten().to_numpy().view(np.uint32)
            some = np.flatnonzero(np.isin(text.astype(np.uint64) << np.uint64(32) | (name & np.uint64(0xFFFFFFFF)), wanted))
            if not len(some):
                continue
            start, text, data = start[some], text[some], raw.tobytes()
            pieces = pa.array([data[a:b] for a, b in zip(start.tolist(), (start + count[some] + size - 1).tolist())], pa.binary())
            ids, digest, place = batch.column(0).to_numpy()[text], batch.column(1).to_numpy()[text], start - bounds[text]
            piece, offset, length, asks = settle(pieces, ids, size)
            own, offset, length = _merged(start[piece] + offset, length, bounds)
            own_id = batch.column(0).to_numpy()[own]
            yield pa.RecordBatch.from_arrays([
                pa.array((own_id % buckets).astype(np.int32)), pa.array(own_id), pa.array(batch.column(1).to_numpy()[own]),
                pa.array(offset), pa.array(length), pa.nulls(len(own), pa.binary())], fields)
            asks = np.flatnonzero(asks)
            yield pa.RecordBatch.from_arrays([
                pa.array((name[some][asks] % np.uint64(buckets)).astype(np.int32)), pa.array(ids[asks]), pa.array(digest[asks]),
                pa.array(place[asks]), pa.nulls(len(asks), pa.int64()), pieces.take(pa.array(asks))], fields)

    def compare(group: pa.Table) -> pa.Table:
        done = group.filter(group["piece"].is_null()).select(fields[1:5])
        rows = group.filter(group["piece"].is_valid()).combine_chunks()
        if not len(rows):
            return done
        ids, digest, place = (rows[c].to_numpy() for c in ("doc_id", "digest", "start"))
        piece, offset, length, _ = settle(rows["piece"].combine_chunks(), ids, size)
        return pa.concat_tables([done, pa.table([ids[piece], digest[piece], place[piece] + offset, length], names=fields[1:5])])

    return (docs.join(names.groupBy("doc_id").agg(F.collect_list("name").alias("names")), "doc_id", "left")
            .select("doc_id", F.hash("text").alias("digest"), "text", "names")
            .mapInArrow(cut, "bucket int, " + spans + ", piece binary")
            .groupBy("bucket").applyInArrow(compare, spans))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row.

    ``removed`` holds the ``start`` and ``length`` of each stretch of UTF-8 bytes that is covered by
    strings of ``min_bytes`` bytes (eight at least) which also start in a document with a smaller
    id; ``kept`` is the rest as bytes, since a stretch may end inside a character. A null text is
    empty. Rows with a null id neither lose bytes nor take them from others. Rows that share an id
    keep what only they share. An empty table gives an empty one; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    copies = later_copies(docs)
    copied = copies.groupBy("doc_id").agg(F.collect_list("digest").alias("copied"))
    # All joins are left joins of the same rows, so the texts are shuffled once for all of them.
    others = docs.join(copied, "doc_id", "left").where(
        F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("copied", F.hash("text")), F.lit(False)))
    spans = (covered_spans(docs, shared_names(others, buckets, min_bytes), buckets, min_bytes)
             .union(copies.where(F.col("length") >= min_bytes)))
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "start", "length")).alias("spans"))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary()).fill_null(b"")
            removed, kept = [], []
            for text, digest, spans in zip(texts, batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                own = sorted((s["start"], s["start"] + s["length"]) for s in spans or () if s["digest"] == digest)
                merged: list[list[int]] = []
                for start, end in own:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                text = text.as_py()
                edges = [0, *(x for pair in merged for x in pair), len(text)]
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]) if merged else text)
                removed.append([{"start": a, "length": b - a} for a, b in merged])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(removed, kind),
                pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return (docs.join(lists, "doc_id", "left").select("doc_id", F.hash("text").alias("digest"), "text", "spans")
            .mapInArrow(run, schema))


def deduplicated_spans(spark: SparkSession, base: str) -> DataFrame:
    """What each stored document repeats of earlier ones, and a digest of the rest."""
    found = remove_repeated_spans(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.length)").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
