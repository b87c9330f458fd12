"""Shards of near-equal size that keep equal texts together.

Groups of equal texts are indivisible. They are packed best-fit decreasing: sorted by size,
each enters the bin with the tightest remaining room that holds it, found in a balanced tree
of the bins' rooms. With a fixed capacity this needs few shards; with a fixed number of shards
the smallest capacity that suffices is searched for.

Only groups of at least ``1 / GROUP_SHARE`` of a shard are packed singly, so there are at most
``shards * GROUP_SHARE`` of them. Smaller ones travel in bundles that their text's digest
chooses. A row's shard then follows from its digest alone, without a shuffle of the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
GROUP_SHARE = 256
BUNDLES_PER_SHARD = 256


class RoomTree:
    """Bins ordered by remaining room, in a tree that hashed priorities keep balanced."""

    def __init__(self):
        self.root = None

    def _join(self, a, b):
        if not a or not b:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def _split(self, node, key):
        """The nodes below ``key`` and the others."""
        if not node:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def add(self, room: int, bin_id: int) -> None:
        left, right = self._split(self.root, (room, bin_id))
        node = [(room, bin_id), zlib.crc32(f"{room}:{bin_id}".encode()), None, None]
        self.root = self._join(self._join(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that holds ``size``."""
        left, right = self._split(self.root, (size, -1))
        if not right:
            self.root = left
            return None
        key = right
        while key[2]:
            key = key[2]
        _, rest = self._split(right, (key[0][0], key[0][1] + 1))
        self.root = self._join(left, rest)
        return key[0]


def best_fit_decreasing(sizes: Iterable[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The bin of each size. A size above the capacity gets a bin of its own.

    With ``most``, returns None as soon as more bins would be needed.
    """
    sizes = list(sizes)
    tree, bins, out = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            if bins == most:
                return None
            found, bins = (max(capacity, sizes[i]), bins), bins + 1
        out[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return out


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Best-fit decreasing into ``bins`` bins with the smallest capacity found to suffice."""
    if not sizes:
        return []
    low = _fair_share(sizes, bins)
    high, best = low, None
    while best is None:
        best = best_fit_decreasing(sizes, high, bins)
        high, tried = high + max(1, high // 64), high
    high = tried
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        found = best_fit_decreasing(sizes, middle, bins)
        if found is None:
            low = middle
        else:
            best, high = found, middle
    return best


def _fair_share(sizes: list[int], bins: int) -> int:
    """The mean bin, once groups larger than it have a bin each."""
    total, left = sum(sizes), bins
    for size in sorted(sizes, reverse=True):
        if left == 1 or size * left <= total:
            break
        total, left = total - size, left - 1
    return -(-total // left)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row.

    ``size`` is the text's UTF-8 bytes (none for a null) and 16 more for the row. The law is
    always ``bytes``: shards are near equal in size, apart from one that a single group of
    equal texts fills beyond the mean. ``slot`` counts a shard's rows from 0 in id order.
    A null text is grouped with the empty ones. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundles = shards * BUNDLES_PER_SHARD
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles)).cast("int")

    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") * (shards * GROUP_SHARE) >= total).withColumn("bundle", F.lit(None).cast("int"))
    small = (groups.where(F.col("size") * (shards * GROUP_SHARE) < total).groupBy(bundle.alias("bundle"))
             .agg(F.sum("size").alias("size")).select(F.lit(None).cast("binary").alias("digest"), "size", "bundle"))
    items = large.unionByName(small).orderBy("digest", "bundle").collect()   # bounded by the two parameters
    chosen = even_bins([i["size"] for i in items], shards)
    single = spark.createDataFrame([(i["digest"], s) for i, s in zip(items, chosen) if i["digest"]],
                                   "digest binary, own int")
    bundled = spark.createDataFrame([(i["bundle"], s) for i, s in zip(items, chosen) if not i["digest"]],
                                    "bundle int, shared int")
    placed = (rows.withColumn("bundle", bundle).join(F.broadcast(single), "digest", "left")
              .join(F.broadcast(bundled), "bundle", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))

    # Slots: rows lie in ranges of (shard, id); a range's first slot follows from the counts.
    ranged = cut_lineage(placed.repartitionByRange("shard", "doc_id", "text_crc32")
                         .sortWithinPartitions("shard", "doc_id", "text_crc32")
                         .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = ranged.groupBy("shard", part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    firsts = counts.select("shard", "part", "first", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    return (ranged.withColumn("part", part).join(F.broadcast(firsts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("place") - F.col("first") + F.col("before")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """All stored documents in 40 shards of near-equal size."""
    return shard_documents(read_table(spark, base, "documents"))
