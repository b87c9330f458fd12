"""The co-posting author graph and its analyses.

Vertices are the distinct authors of complete posts, numbered 1..n in
code-point order of their names. Two distinct authors are adjacent when both
wrote a complete post in the same topic. Edges are stored once per unordered
pair as ``(src, dst)`` with ``src > dst``.

Scale notes
-----------
* Ids are assigned without a global single-partition window: authors are
  range-partitioned, numbered inside each partition, and shifted by the
  running total of the partition sizes (a table with one row per partition).
* Edges come from a blocked product. Authors fall into blocks, and the task of two blocks
  holds all their thread participations, so it returns each pair of theirs once and pairs are
  never compared with other pairs. A popular thread is spread over all tasks.
* Connected components use the alternating large-star / small-star rounds of
  Kiveris et al. (SoCC 2014), which converge in O(log^2 n) rounds, on
  per-topic star edges (linear in thread participation); each half-round is
  written under the checkpoint folder to cut lineage.
* Triangles are counted by colours (Suri and Vassilvitskii, WWW 2011; Park and others, CIKM 2014):
  a task has the edges among three colours of vertices, so an edge goes only to the tasks that
  need it, and no vertex has all its edges in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.graph_blocks import meeting_pairs, pack, triangle_corners, unpack
from forumlens.operators.posts import distinct_authors, topic_members
from forumlens.session import cut_lineage, cut_lineage_counted

# Thread participations in one block of authors, and edges in one task of the triangle count.
BLOCK_MEMBERS = 500_000
TASK_EDGES = 4_000_000
MAX_COMPONENT_ROUNDS = 200


# ---------------------------------------------------------------------------
# Vertices


def dense_ids(keys: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``key`` 1..n in ascending order.

    Range partitioning sorts the keys across partitions; each partition numbers
    its rows locally; a running sum over the per-partition counts (one row per
    partition, so tiny and safe to broadcast) gives each partition its offset.
    The locally numbered frame is checkpointed so that both uses see the same
    range bounds even if a task is recomputed.
    """
    local = (keys.select(key).distinct()
             .repartitionByRange(key)
             .sortWithinPartitions(key)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id()))
    local = cut_lineage(local)
    # monotonically_increasing_id = (partition index << 33) + row position.
    local = local.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(key, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col)))


def author_ids(complete: DataFrame) -> DataFrame:
    """``(author, id)``: each author's 1-based rank in code-point order."""
    return dense_ids(distinct_authors(complete), "author")


# ---------------------------------------------------------------------------
# Edges


def canonical_edges(members_with_ids: DataFrame, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Undirected edges ``(src, dst)``, larger id first, once each, no self-loops.

    ``members_with_ids`` holds distinct ``(topic, id)`` rows. Each goes to one task per block of
    authors, packed with the others of its block; there are as many blocks as keep a block near
    ``block_members`` rows and every core busy.
    """
    cores = members_with_ids.sparkSession.sparkContext.defaultParallelism
    topics = dense_ids(members_with_ids, "topic", "number")
    members, rows = cut_lineage_counted(members_with_ids.join(topics, "topic").select("number", "id"))
    blocks = max(-(-rows // block_members), round((2 * cores) ** 0.5))

    def packed(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        return pa.table({"own": [int(ids[0] % blocks)], "size": [len(ids)], "packed": [pack(table["number"].to_numpy(), ids)]})

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    spread = (members.withColumn("own", F.pmod("id", F.lit(blocks))).groupBy("own")
              .applyInArrow(packed, "own long, size long, packed binary").withColumn("other", other)
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def pairs(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in tables for row in batch.to_pylist()]
        itself = rows[0]["low"] == rows[0]["high"]
        if len(rows) == 1 and not itself:   # the other block is empty
            return
        (topics, ids), (other_topics, others) = (unpack(row["packed"], row["size"]) for row in (rows[0], rows[-1]))
        for a, b in meeting_pairs(ids, topics, others, other_topics):
            if itself:                      # each pair comes in both directions
                a, b = a[a > b], b[a > b]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["src", "dst"])

    return (spread.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high")
            .applyInArrow(pairs, "src long, dst long"))


def member_ids(complete: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct ``(topic, id)``: thread participation with encoded authors."""
    return topic_members(complete).join(vertices, "author").select("topic", "id")


def coposting_graph(complete: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)``: the author graph of complete posts.

    Authors without edges remain vertices. The edge table is checkpointed
    (computed eagerly) because every analysis of the graph reads it.
    """
    vertices = author_ids(complete)
    # The edge table feeds several analyses; it is materialised once so each
    # of them reads it instead of recomputing the product.
    edges = cut_lineage(canonical_edges(member_ids(complete, vertices)))
    return vertices, edges


def topic_star_edges(members_with_ids: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` linking every author of a topic to the topic's
    smallest id.

    They connect exactly the authors the co-posting edges connect, with one
    edge per thread participation instead of one per pair of participants, so
    components never need the quadratic pair table. The per-topic minimum is
    a partial aggregate, so a megathread is reduced before any shuffle.
    """
    m = members_with_ids.groupBy("topic").agg(F.min("id").alias("dst"))
    return (members_with_ids.join(m, "topic")
            .where(F.col("id") > F.col("dst"))
            .select(F.col("id").alias("src"), "dst").distinct())


def component_graph(complete: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, star_edges)``: a graph with the co-posting graph's components."""
    vertices = author_ids(complete)
    return vertices, topic_star_edges(member_ids(complete, vertices))


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed rows ``(u, v)``."""
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))))


def ordered_pairs(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Ordered id pairs sharing a topic: both directions plus self-pairs."""
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"))))


def name_pairs(pairs: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replace the ids of ``(src, dst)`` by author names."""
    src = vertices.select(F.col("id").alias("src"), F.col("author").alias("src_author"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("author").alias("dst_author"))
    return pairs.join(src, "src").join(dst, "dst")


def count_rows(**frames: DataFrame) -> DataFrame:
    """One row holding the row count of each named frame.

    The frames are tagged and unioned, then summed in a single global
    aggregate (partial counts per task, one small final merge).
    """
    names = list(frames)
    tagged = None
    for name, df in frames.items():
        part = df.select(*[F.lit(1 if n == name else 0).cast("long").alias(n) for n in names])
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: authors, ordered pairs (= 2 x edges + authors) and edges."""
    return (count_rows(authors=vertices, edges=edges)
            .select("authors", (2 * F.col("edges") + F.col("authors")).alias("pairs"), "edges"))


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, author, degree)``: distinct neighbours of every vertex, 0 included."""
    deg = both_directions(edges).groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    return (vertices.join(deg.withColumnRenamed("u", "id"), "id", "left")
            .select("id", "author", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


# ---------------------------------------------------------------------------
# Connected components


def _canonical(a, b) -> list:
    return [F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")]


def _large_star(edges: DataFrame) -> DataFrame:
    # Each vertex u links its larger neighbours to m(u), the smallest of u and
    # its neighbours. m(u) is a partial (map-side) min aggregate, so a vertex
    # with millions of neighbours never gathers them in one place.
    d = both_directions(edges)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (d.where(F.col("v") > F.col("u")).join(m, "u")
            .select(*_canonical(F.col("v"), F.col("m")))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Every edge is handled at its larger endpoint u; its smaller neighbours
    # are linked to the smallest of them, and so is u itself.
    m = edges.groupBy("src").agg(F.min("dst").alias("m"))
    linked = edges.join(m, "src")
    return (linked.select(*_canonical(F.col("dst"), F.col("m")))
            .unionByName(m.select(*_canonical(F.col("src"), F.col("m"))))
            .where(F.col("src") != F.col("dst"))
            .distinct())


def _star_round(edges: DataFrame) -> DataFrame:
    return cut_lineage(_small_star(cut_lineage(_large_star(edges))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest vertex:
    no vertex has two smaller neighbours or both a smaller and a larger one."""
    d = both_directions(edges)
    per_vertex = d.groupBy("u").agg(
        F.sum(F.when(F.col("v") < F.col("u"), 1).otherwise(0)).alias("smaller"),
        F.sum(F.when(F.col("v") > F.col("u"), 1).otherwise(0)).alias("larger"))
    bad = per_vertex.where((F.col("smaller") > 1)
                           | ((F.col("smaller") >= 1) & (F.col("larger") >= 1)))
    return bad.isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """``(author, id, component)``; component = smallest id in the component.

    ``edges`` may be any edge set with the same connectivity, such as
    ``topic_star_edges``. An isolated author is its own component. Raises if
    ``max_rounds`` is reached before the rounds converge.
    """
    labels = component_labels(edges, max_rounds)
    return (vertices.join(labels.withColumnRenamed("u", "id"), "id", "left")
            .select("author", "id", F.coalesce("component", "id").cast("long").alias("component")))


def component_labels(edges: DataFrame, max_rounds: int = MAX_COMPONENT_ROUNDS) -> DataFrame:
    """``(u, component)`` for every vertex that has an edge ``(src, dst)``.

    Vertices may be of any type that has an order; ``component`` is the smallest one connected to ``u``.
    """
    # One round always runs (a star forest is its own fixed point), so the
    # input needs no separate check. Each half-round reads its input twice
    # (for the minimum and for the links), so each is materialised once.
    current = _star_round(cut_lineage(edges.select("src", "dst")))
    for _ in range(max_rounds - 1):
        if _is_star_forest(current):
            break
        current = _star_round(current)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return both_directions(current).groupBy("u").agg(
        F.least(F.col("u"), F.min("v")).alias("component"))


def community_sizes(components: DataFrame) -> DataFrame:
    """Authors per component, largest first."""
    return (components.groupBy("component").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "component"))


def community_members(components: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` authors by component label descending, then id."""
    return components.orderBy(F.desc("component"), "id").limit(k)


# ---------------------------------------------------------------------------
# Triangles


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` directed from lower to higher (degree, id) rank.

    Carries the degree of ``v`` so wedges can be ordered without another join.
    """
    d = both_directions(edges)
    deg = d.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    du = deg.select(F.col("u"), F.col("deg").alias("du"))
    dv = deg.select(F.col("u").alias("v"), F.col("deg").alias("dv"))
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).join(du, "u").join(dv, "v")
    forward = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return e.select(
        F.when(forward, F.col("u")).otherwise(F.col("v")).alias("u"),
        F.when(forward, F.col("v")).otherwise(F.col("u")).alias("v"),
        F.when(forward, F.col("dv")).otherwise(F.col("du")).alias("dv"))


def triangle_corners_by_colour(edges: DataFrame) -> DataFrame:
    """``(id, count)``: triangles through each vertex that has any.

    Vertices have one of ``k`` colours. A task per choice of three colours (repeats allowed) gets
    the edges between them, so an edge goes to ``k`` tasks and a task holds about ``6 / k**2`` of all.
    Edges travel packed, all those between two colours in one row.
    """
    edges, m = cut_lineage_counted(edges.select("src", "dst"))
    cores = edges.sparkSession.sparkContext.defaultParallelism
    k = max(1, math.ceil((6 * m / TASK_EDGES) ** 0.5))
    while k * (k + 1) * (k + 2) // 6 < cores:
        k += 1

    def packed(table: pa.Table) -> pa.Table:
        src, dst = table["src"].to_numpy(), table["dst"].to_numpy()
        return pa.table({"a": [int(src[0] % k)], "b": [int(dst[0] % k)], "size": [len(src)],
                         "packed": [pack(src // k, dst // k)]})

    colours = F.array_sort(F.array("a", "b", "third"))
    blocks = (edges.withColumn("a", F.pmod("src", F.lit(k))).withColumn("b", F.pmod("dst", F.lit(k)))
              .groupBy("a", "b").applyInArrow(packed, "a long, b long, size long, packed binary"))
    spread = (blocks.withColumn("third", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))))
              .withColumn("colours", colours)
              .select("a", "b", "size", "packed", (F.col("colours")[0] != F.col("colours")[2]).alias("several"),
                      (F.col("colours")[0] * k * k + F.col("colours")[1] * k + F.col("colours")[2]).alias("task")))

    def count(table: pa.Table) -> pa.Table:
        src, dst = np.concatenate([unpack(row["packed"], row["size"]) * k + [[row["a"]], [row["b"]]]
                                   for row in table.to_pylist()], axis=1)
        return pa.table(triangle_corners(src, dst, k, table["several"][0].as_py()), names=["id", "count"])

    return (spread.repartition(k * (k + 1) * (k + 2) // 6, "task").groupBy("task")
            .applyInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, count)``: triangles through each vertex, 0 included."""
    return (vertices.select("id").join(triangle_corners_by_colour(edges), "id", "left")
            .select("id", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row ``(triangles)``: the number of distinct triangles, each of which has three corners."""
    return triangle_corners_by_colour(edges).agg(F.expr("coalesce(sum(count), 0) div 3").alias("triangles"))


def cohesion_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: total of per-author triangle counts, its average over all
    authors (null without authors) and the number of distinct triangles."""
    authors = vertices.agg(F.count(F.lit(1))).scalar()
    c = triangle_total(edges).withColumn("authors", authors)
    return c.select(
        (3 * F.col("triangles")).alias("total"),
        F.try_divide(3 * F.col("triangles"), F.col("authors").cast("double")).alias("average"),
        F.col("triangles"))


def approx_triangles(edges: DataFrame, closed: int = 4_000, first_sample: int = 20_000,
                     seed: int = 17) -> float:
    """Estimate the number of triangles by sampling wedges.

    A wedge is a vertex with two of its out-neighbours in the orientation of
    ``oriented_edges``; a triangle is a closed wedge at exactly one vertex. Each
    vertex draws its share of the sample, with replacement, and an edge join
    tells the closed wedges. Every draw is a yes or no, so a few heavy edges or
    hubs cannot distort the estimate: with ``closed`` closed wedges found its
    relative standard deviation is about ``closed ** -0.5`` (1.6%). Samples grow
    until that many are found; a graph with too few gets its exact count, so
    one without triangles gives 0.
    """
    o = cut_lineage(oriented_edges(edges))
    lists = cut_lineage(o.groupBy("u").agg(F.collect_list("v").alias("nu"))
                        .withColumn("d", F.size("nu").cast("double")).where("d > 1")
                        .withColumn("wedges", F.col("d") * (F.col("d") - 1) / 2))
    wedges = lists.agg(F.coalesce(F.sum("wedges"), F.lit(0.0))).first()[0]
    sides = o.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
    sample = first_sample
    while sample < wedges:
        def below(bound, *key):
            """A number from 0 to ``bound - 1`` that a retried task draws again."""
            return F.pmod(F.xxhash64(F.lit(seed), F.lit(sample), "u", *key), bound.cast("long"))

        chance = below(F.lit(1 << 30), F.lit("share")) / float(1 << 30)
        draws = F.floor(F.col("wedges") * (sample / wedges) + chance).cast("int")

        def side_between(draw):
            i, j = below(F.col("d"), draw, F.lit("one")), below(F.col("d") - 1, draw, F.lit("other"))
            x, y = F.get("nu", i), F.get("nu", j + (j >= i).cast("long"))
            return F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))

        drawn = (lists.withColumn("draws", draws).where("draws > 0")
                 .select(F.inline(F.transform(F.sequence(F.lit(1), "draws"), side_between))))
        found = drawn.join(sides, ["a", "b"]).count()
        if found >= closed:
            return found * wedges / sample
        sample *= 8
    return float(triangle_total(edges).first()[0])
