"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.75. The join is a prefix-filter join with adaptive multi-match
prefixes. All sets follow one order: shingles that many documents share come last, the
rest by hash. A set of ``n`` shingles that overlaps another in ``ceil(0.75 n)`` of them
shares at least ``m`` of the first ``n - ceil(0.75 n) + m``. Each document chooses its own
``m``: the longer prefix is worth its postings when the expected number of candidates of
the short prefix is high. A pair is verified only if it shares ``min(m, m')`` shingles
inside both prefixes of that length, so no link is lost.

Groups of copies are never expanded into pairs. Documents with equal sets are one node.
The head of a posting list is the node that shares most of its prefix. The first round
compares each node only with the heads of its lists and joins what it confirms into
components. Nodes whose lists have mostly the same heads form a family; families that still
lie in several components are compared block by block, which returns links rather than pairs.
Only nodes of different families and components that meet in a posting list are compared as
pairs, and only if both have enough lists: sets of similar size that link share a good part of
their prefixes, so a node with a few common shingles never meets the many others that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.shingles import shingle_sets
from forumlens.llm.workers import frees_memory
from forumlens.operators.graph import connected_components
from forumlens.session import cut_lineage
from forumlens.sources.tables import read_table

THRESHOLD_PERCENT = 75
#: Shingles counted together before frequent ones are reported, and the least count reported.
COUNT_WINDOW = 4_000_000
MIN_WINDOW_COUNT = 3
#: Texts whose postings a task holds at once.
POSTED_TEXTS = 1000
#: Frequent shingles sent to all tasks (8 bytes each). The rest of the order needs no table,
#: and any order gives the same links.
FREQUENT_SHINGLES = 1 << 18
#: Prefixes grow by one shingle for each factor of this many expected candidates.
CANDIDATES_PER_MATCH = 16
MAX_MATCHES = 4
#: Ids sent to all tasks to pick out the candidates' texts; beyond it the tables are joined.
BROADCAST_IDS = 4_000_000
#: A node belongs to a head's family if they meet in lists for this part of its set.
FAMILY_PERCENT = 5
#: Sizes that differ by less than this factor fall into one class when nodes meet.
SIZE_STEP = 1.05
#: Nodes compared at once inside a family, and the shingles of a step.
BLOCK_NODES = 512
BLOCK_COLUMNS = 4096


def _node(own: np.ndarray) -> int:
    """A 64-bit name of a shingle set; 0 for the empty set."""
    if not len(own):
        return 0
    odd = own * np.uint64(0xD6E8FEB86659FD93) ^ (own >> np.uint64(32))
    total = int(np.add.reduce(odd * (odd | np.uint64(1)))) ^ (len(own) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return int(np.uint64(total).view(np.int64)) or 1


def repeated_values(window: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least ``least`` times in the arrays of ``window``, and how often.

    Empties ``window`` and sorts in place, so that a task never holds more than two copies of it,
    and no copy of a single array.
    """
    values = window[0] if len(window) == 1 else np.concatenate(window)
    window.clear()
    values.sort()
    at = np.flatnonzero(values[least - 1:] == values[:max(len(values) - least + 1, 0)])
    first = np.flatnonzero(np.diff(values[at], prepend=~values[at[:1]]))
    return values[at[first]], np.diff(first, append=len(at)) + least - 1


def summarise_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, node, n_shingles)`` for each document, and rows with a null ``n_shingles``
    that hold a shingle (``node``) and in how many documents of one window it occurs (``doc_id``)."""
    schema = "doc_id long, node long, n_shingles long"

    def frequent(window: np.ndarray) -> Iterator[pa.RecordBatch]:
        values, counts = repeated_values([window], MIN_WINDOW_COUNT)
        if len(values):
            yield pa.RecordBatch.from_arrays([
                pa.array(counts, pa.int64()), pa.array(values.view(np.int64)),
                pa.nulls(len(values), pa.int64())], ["doc_id", "node", "n_shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, size, seen = np.empty(COUNT_WINDOW, np.uint64), 0, set()
        for batch in batches:
            nodes, counts = [], []
            for own in shingle_sets(batch.column(1)):
                nodes.append(_node(own))
                counts.append(len(own))
                if nodes[-1] in seen:
                    continue
                seen.add(nodes[-1])
                if size + len(own) > COUNT_WINDOW:
                    yield from frequent(window[:size])
                    size = 0
                if len(own) <= COUNT_WINDOW:        # a larger set repeats nothing by itself
                    window[size:size + len(own)] = own
                    size += len(own)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "node", "n_shingles"])
        if size:
            yield from frequent(window[:size])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(frees_memory(run), schema)


def frequent_shingles(summary: DataFrame, most: int = FREQUENT_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and their document counts: at most ``most``."""
    top = (summary.where("n_shingles IS NULL").groupBy("node").agg(F.sum("doc_id").alias("df"))
           .orderBy(F.desc("df"), "node").limit(most).toPandas())
    shingles = top["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["df"].to_numpy(np.int64)[order]


def postings(docs: DataFrame, text_col: str, shingles: np.ndarray, df: np.ndarray) -> DataFrame:
    """``(shingle, node, n, level, matches)``: the prefix of each set in the common order.

    ``level`` is the least number of matches whose prefix holds the shingle. A task emits
    equal sets once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((shingles, df))
    names = ["shingle", "node", "n", "level", "matches"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, df = shared.value
        seen: set[int] = set()
        for texts in (b.column(0).slice(k, POSTED_TEXTS) for b in batches for k in range(0, b.num_rows, POSTED_TEXTS)):
            parts: list[tuple] = []
            for own in shingle_sets(texts):
                node = _node(own)
                if not node or node in seen:
                    continue
                seen.add(node)
                n = len(own)
                free = n - -(-THRESHOLD_PERCENT * n // 100)
                cost = None
                if len(often):
                    at = np.searchsorted(often, own)
                    at[at == len(often)] = 0
                    common = often[at] == own
                    if common.any():
                        cost = np.where(common, df[at], 0)
                        order = np.argsort(cost, kind="stable")
                        own, cost = own[order], cost[order]
                expected = int(cost[:free + 1].sum()) if cost is not None else 0
                matches = 1
                while expected > CANDIDATES_PER_MATCH ** matches and matches < min(MAX_MATCHES, n - free):
                    matches += 1
                size = free + matches
                parts.append((own[:size], node, n, free, matches))
            if parts:
                sizes = np.array([len(p[0]) for p in parts])
                free = np.repeat([p[3] for p in parts], sizes)
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([p[0] for p in parts]).view(np.int64)),
                    pa.array(np.repeat(np.array([p[1] for p in parts], np.int64), sizes)),
                    pa.array(np.repeat([p[2] for p in parts], sizes).astype(np.int32)),
                    pa.array(np.maximum(place + 1 - free, 1).astype(np.int8)),
                    pa.array(np.repeat([p[4] for p in parts], sizes).astype(np.int8))], names)

    return docs.select(text_col).mapInArrow(frees_memory(run), "shingle long, node long, n int, level byte, matches byte")


def _sizes_allow(a: str, b: str):
    """Sets whose sizes differ by more than the threshold cannot link."""
    return ((F.least(a, b).cast("long") * 100) >= F.greatest(a, b).cast("long") * THRESHOLD_PERCENT)


def main_families(headed: DataFrame, families: DataFrame) -> DataFrame:
    """``(node, family)``: the family whose heads lead most of a node's lists.

    ``headed`` counts the ``lists`` of each ``(node, head)``. The lists of a large group may have many
    heads; counted one by one, none of them would lead enough lists of a node that belongs to the group.
    """
    own = families.select(F.col("node").alias("head"), "family")
    return (headed.join(own, "head", "left").groupBy("node", F.coalesce("family", "head").alias("family"))
            .agg(F.sum("lists").alias("lists"), F.first("n").alias("n"))
            .where(F.col("lists") * 100 >= F.col("n") * FAMILY_PERCENT)
            .groupBy("node").agg(F.max(F.struct("lists", "family"))["family"].alias("family")))


def parted_lists(met: DataFrame, placed: DataFrame) -> DataFrame:
    """Rows of the posting lists whose nodes lie in several components and in several families.

    Only in such a list can two nodes meet that are not compared elsewhere.
    """
    lists = Window.partitionBy("shingle")
    parted = F.lit(True)
    for kind in ("component", "family"):
        parted &= F.col(f"least_{kind}") != F.col(f"most_{kind}")
    return (met.join(placed, "node")
            .select("*", *[of(kind).over(lists).alias(f"{name}_{kind}") for kind in ("component", "family")
                           for name, of in (("least", F.min), ("most", F.max))])
            .where(parted).select(*met.columns, *[c for c in placed.columns if c != "node"]))


def _size_class(size):
    return F.floor(F.log(size.cast("double")) / math.log(SIZE_STEP)).cast("int")


def _lists_suffice(lists, large, small):
    """Whether sets of these sizes can link if their prefixes share ``lists`` shingles at most.

    They need ``T / (100 + T)`` of both sizes in common. What lies behind a prefix adds less than
    ``T / 100`` of the larger size, so the prefixes must share the rest. 1 is left for rounding.
    """
    t = THRESHOLD_PERCENT
    return lists + 1 > (large + small) * (t / (100 + t)) - large * (t / 100)


def meeting_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of rows of ``(shingle, node, n, lists, family, component, ...)`` that share a shingle and may link.

    They are of different families and components; the columns of the smaller set end in ``_b``.
    As the smaller set, a row waits in the class of its size. As the larger one, it is dealt to the
    classes in which its node has enough lists for a link, and meets only rows that wait there.
    """
    n, least = F.col("n"), F.col("n") * THRESHOLD_PERCENT / 100
    edge = lambda size_class: F.pow(F.lit(SIZE_STEP), size_class)
    larger = rows.withColumn("small", F.explode(F.filter(
        F.sequence(_size_class(least), _size_class(n)),
        lambda c: _lists_suffice(F.col("lists"), n, F.greatest(least, edge(c))))))
    smaller = rows.select("shingle", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "shingle"],
                          _size_class(n).alias("small"))
    return (larger.join(smaller, ["shingle", "small"])
            .where(((n > F.col("n_b")) | ((n == F.col("n_b")) & (F.col("node") > F.col("node_b"))))
                   & (F.col("component") != F.col("component_b")) & (F.col("family") != F.col("family_b"))
                   & _sizes_allow("n", "n_b") & _lists_suffice(F.least("lists", "lists_b"), n, F.col("n_b"))))


def node_sets(nodes: DataFrame, docs: DataFrame, summary: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(node, shingles)``: the whole shingle set of each node, from one of its documents."""
    wanted = cut_lineage(summary.where("n_shingles IS NOT NULL").join(nodes, "node")
                         .groupBy("node").agg(F.min("doc_id").alias(id_col)))
    few = wanted.count() <= BROADCAST_IDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [own.view(np.int64) for own in shingle_sets(part.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.join(F.broadcast(wanted) if few else wanted, id_col)
    return cut_lineage(texts.select("node", text_col).mapInArrow(frees_memory(run), "node long, shingles array<long>"))


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes ``(src, dst)`` whose whole sets reach the threshold."""
    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst"))
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    return cut_lineage(both.select("src", "dst", shared.alias("shared"),
                                   (F.size("a") + F.size("b")).cast("long").alias("total"))
                       .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * THRESHOLD_PERCENT)
                       .select("src", "dst"))


def spanning_forest(nodes: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """The fewest links that keep the components of a matrix of links."""
    left, out = set(range(len(nodes))), []
    while left:
        reached = [left.pop()]
        for a in reached:
            for b in left.intersection(np.flatnonzero(linked[a]).tolist()):
                left.discard(b)
                reached.append(b)
                out.append((int(nodes[a]), int(nodes[b])))
    return out


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links among a block of sets, reduced to the fewest with the same components."""
    sizes = np.array([len(own) for own in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts > 1)
    column = np.full(len(counts), -1)
    column[shared] = np.arange(len(shared))
    at, rows = column[ids], np.repeat(np.arange(len(sets)), sizes)
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared), BLOCK_COLUMNS):
        here = (at >= start) & (at < start + BLOCK_COLUMNS)
        held = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        held[rows[here], at[here] - start] = 1
        both += held @ held.T
    linked = both * 100 >= (sizes[:, None] + sizes[None, :] - both) * THRESHOLD_PERCENT
    return spanning_forest(nodes, linked)


def family_links(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` inside each family of ``(node, family)``, enough to connect what links.

    A family's nodes fall into blocks, and a task compares the nodes of two blocks.
    """
    half = BLOCK_NODES // 2
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spread = (families.join(blocks, "family").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("blocks <= 2 OR own <> other")
              .select("node", "family", F.when(F.col("blocks") <= 2, 0).otherwise(F.least("own", "other")).alias("low"),
                      F.when(F.col("blocks") <= 2, 0).otherwise(F.greatest("own", "other")).alias("high"))
              .distinct())

    def run(group: pa.Table) -> pa.Table:
        sets = [np.asarray(own, np.int64) for own in group["shingles"].to_numpy()]
        links = spanning_links(group["node"].to_numpy(), sets)
        return pa.table({"src": pa.array([max(x) for x in links], pa.int64()),
                         "dst": pa.array([min(x) for x in links], pa.int64())})

    return cut_lineage(spread.join(sets, "node").groupBy("family", "low", "high")
                       .applyInArrow(run, "src long, dst long"))


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()


def _labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link."""
    nodes = _ends(links).withColumnRenamed("node", "id")
    found = connected_components(nodes.withColumn("author", F.lit(None).cast("string")), links)
    return cut_lineage(found.select(F.col("id").alias("node"), "component"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per document.

    ``component_id`` is the smallest id reachable by links, the document's own included.
    Null, empty and blank texts have no shingles and link with nothing. Repeated rows of an
    id are kept. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, text_col)
    summary = cut_lineage(summarise_sets(docs, id_col, text_col))
    found = postings(docs, text_col, *frequent_shingles(summary))
    lists = Window.partitionBy("shingle")
    met = cut_lineage(found.withColumn("first", F.min("node").over(lists))
                      .withColumn("last", F.max("node").over(lists))
                      .where("first <> last").drop("first", "last")
                      .dropDuplicates(["shingle", "node"]))

    # An original shares more of its prefix than its edited copies do, so it heads its lists.
    shares = met.groupBy("node").agg((F.count(F.lit(1)) / F.first("n")).alias("share"),
                                     F.count(F.lit(1)).cast("int").alias("lists"))
    headed = cut_lineage(met.join(shares.drop("lists"), "node")
                         .withColumn("head", F.max(F.struct("share", "node", "n")).over(lists))
                         .groupBy("node", F.col("head.node").alias("head"))
                         .agg(F.first("n").alias("n"), F.first("head.n").alias("n_head"),
                              F.count(F.lit(1)).alias("lists")))
    heads = headed.where(F.col("lists") * 100 >= F.col("n") * FAMILY_PERCENT)
    stars = cut_lineage(heads.where((F.col("node") != F.col("head")) & _sizes_allow("n", "n_head"))
                        .select(F.greatest("node", "head").alias("src"), F.least("node", "head").alias("dst")).distinct())
    near = confirm(stars, node_sets(_ends(stars), docs, summary, id_col, text_col))
    labels = _labels(spark, near)

    families = main_families(headed, heads.groupBy("node").agg(F.max(F.struct("lists", "head"))["head"].alias("family")))
    placed = cut_lineage(shares.select("node", "lists").join(families, "node", "left").join(labels, "node", "left")
                         .select("node", "lists", F.coalesce("family", "node").alias("family"),
                                 F.coalesce("component", "node").alias("component")))
    parted = placed.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    dense = cut_lineage(placed.join(parted.where("low <> high"), "family").select("node", "family"))
    inner = family_links(dense, node_sets(dense.select("node"), docs, summary, id_col, text_col))

    least = F.least("matches", "matches_b")
    # Shingles behind a prefix can only match from its end on, so what is shared before bounds the whole.
    behind = lambda n, matches: F.ceil(F.col(n) * THRESHOLD_PERCENT / 100) - F.col(matches)
    crossing = cut_lineage(
        meeting_pairs(cut_lineage(parted_lists(met, placed)))
        .groupBy(F.greatest("node", "node_b").alias("src"), F.least("node", "node_b").alias("dst"))
        .agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.greatest("level", "level_b") <= least).alias("met"),
             F.first(least).alias("least"), F.first(F.col("n").cast("long") + F.col("n_b")).alias("total"),
             F.first(F.greatest(behind("n", "matches"), behind("n_b", "matches_b"))).alias("behind"))
        .where((F.col("met") >= F.col("least")) & ((F.col("shared") + F.col("behind")) * (100 + THRESHOLD_PERCENT)
                                                   >= F.col("total") * THRESHOLD_PERCENT))
        .select("src", "dst"))
    sets = node_sets(_ends(crossing), docs, summary, id_col, text_col)
    more = cut_lineage(inner.union(confirm(crossing, sets)))
    if not more.isEmpty():
        labels = _labels(spark, near.union(more))

    own = (summary.where("n_shingles IS NOT NULL").join(labels, "node", "left")
           .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))))
    smallest = own.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (own.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all stored documents."""
    return near_duplicate_components(read_table(spark, base, "documents"))
