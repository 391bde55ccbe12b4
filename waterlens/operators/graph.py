"""Iterative graph operators on vertex and edge DataFrames.

Each round is a join plus an aggregate. Round results are persisted, and
lineage is cut every few rounds with a reliable checkpoint in the cluster's
shared checkpoint folder, so a lost executor recomputes at most a few rounds,
never the whole loop. Loops run until nothing changes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.session import shared_dir


CUT_EVERY = 3  # rounds between reliable checkpoints


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BROADCAST_MAX_BYTES = 64 << 20  # size of an adjacency up to which joins broadcast it


def _sized(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a materialised frame of text ids when its measured size is under the bound, else leave it shuffled."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(16))
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df


def _keep(df: DataFrame, round_no: int, *replaced: DataFrame) -> DataFrame:
    """Materialise a round's result and release the frames it replaces.

    Every CUT_EVERY rounds the result is checkpointed to the shared folder,
    otherwise it is persisted and counted, so it is complete before the
    replaced frames are unpersisted and cached data never grows with the
    number of rounds.
    """
    if round_no % CUT_EVERY == 0:
        kept = _cut(df)
    else:
        kept = df.persist()
        kept.count()
    for old in replaced:
        old.unpersist()
    return kept


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (src, dst), self-loops and duplicates removed."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, component) where component is the smallest id of the node's connected component.

    Min-label propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of that
    label (labels always name a node of the same component). Jumping halves
    label chains, so a long path of stations needs about log2(length) rounds
    instead of its length. With ``max_rounds``, taking more of them is an error.
    """
    adj = _sized(_cut(undirected(edges).join(nodes.select(F.col("id").alias("src")), "src", "left_semi")))
    labels = _cut(nodes.select("id", F.col("id").alias("component")).distinct())
    for round_no in count(1):
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        msgs = (adj.join(labels.withColumnRenamed("id", "src"), "src")
                .select(F.col("dst").alias("id"), "component"))
        prop = labels.unionByName(msgs).groupBy("id").agg(F.min("component").alias("component"))
        hop = prop.select(F.col("id").alias("component"), F.col("component").alias("__via"))
        new = _keep(prop.join(hop, "component", "left").select(
            "id", F.least("component", F.coalesce("__via", "component")).alias("component")), round_no)
        changed = new.join(labels.withColumnRenamed("component", "__old"), "id").filter(
            F.col("component") != F.col("__old")).limit(1).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            return labels


def transitive_closure(edges: DataFrame, max_depth: int) -> DataFrame:
    """(node, ancestor, depth): every ancestor reachable in at most ``max_depth`` steps, fewest steps.

    ``edges`` holds (child, parent). A node never becomes its own ancestor.
    """
    step = edges.select(F.col("child"), F.col("parent")).filter(F.col("child") != F.col("parent")).distinct()
    step = _sized(_cut(step))
    paths = step.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    frontier = paths
    paths = _cut(paths)
    for depth in range(2, max_depth + 1):
        nxt = (frontier.join(step, frontier["ancestor"] == step["child"])
               .select("node", F.col("parent").alias("ancestor"), F.lit(depth).alias("depth"))
               .filter(F.col("node") != F.col("ancestor")).distinct()
               .join(paths.select("node", "ancestor"), ["node", "ancestor"], "left_anti"))
        nxt = _keep(nxt, depth)
        if nxt.limit(1).count() == 0:
            break
        paths = _keep(paths.unionByName(nxt), depth, paths, frontier)
        frontier = nxt
    return paths


def shortest_path_lengths(vertices: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(source, target, dist) for every ordered pair of distinct connected vertices (unweighted BFS).

    All sources advance together: each round extends the frontier by one hop
    and drops pairs already reached.
    """
    adj = _sized(_cut(undirected(edges)))
    seen = _cut(vertices.select(F.col("id").alias("source"), F.col("id").alias("target"), F.lit(0).alias("dist")))
    frontier = seen
    for d in count(1):
        if max_rounds is not None and d > max_rounds:
            raise RuntimeError(f"shortest paths did not converge in {max_rounds} rounds")
        nxt = (frontier.join(adj, frontier["target"] == adj["src"])
               .select("source", F.col("dst").alias("target")).distinct()
               .join(seen.select("source", "target"), ["source", "target"], "left_anti")
               .withColumn("dist", F.lit(d)))
        nxt = _keep(nxt, d)
        if nxt.limit(1).count() == 0:
            return seen.filter(F.col("dist") > 0)
        seen = _keep(seen.unionByName(nxt), d, seen, frontier)
        frontier = nxt


def path_length_totals(vertices: DataFrame, edges: DataFrame, words: int = 256) -> tuple[int, int]:
    """How many ordered pairs of distinct vertices are connected, and the sum of their shortest-path lengths.

    Vertices with the same neighbours are two steps apart and equally far from all others, so one of them stands for
    all. Breadth-first search then starts from up to ``64 * words`` of these at once. A row holds one bit for each of
    64 sources that have reached a vertex; a round is one join and one aggregate. Larger graphs take their sources in
    several parts.
    """
    ids = vertices.select("id").distinct()
    links = undirected(edges)
    for end in ("src", "dst"):
        links = links.join(ids.withColumnRenamed("id", end), end, "left_semi")
    links = _cut(links.select("src", "dst"))
    alike = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"), F.bit_xor(F.xxhash64("dst")).alias("one"),
                                     F.bit_xor(F.xxhash64(F.lit(1), "dst")).alias("two"))
    groups = _cut(alike.groupBy("degree", "one", "two").agg(F.min("src").alias("id"), F.count(F.lit(1)).alias("members")))
    size, twins = groups.agg(F.count(F.lit(1)), F.sum(F.col("members") * (F.col("members") - 1))).first()
    if not size:
        return 0, 0
    adj = _sized(_cut(links.join(groups.select(F.col("id").alias("src")), "src", "left_semi").join(
        groups.select(F.col("id").alias("dst"), "members"), "dst")))

    parts = -(-size // (64 * words))
    word = ["weight", "word"]  # the sources of a word stand for equally many vertices
    place = F.row_number().over(Window.partitionBy("part", "members").orderBy("id")) - 1
    sources = _cut(groups.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn("place", place).select(
        "id", "members", "part", F.col("members").alias("weight"), F.floor(F.col("place") / 64).alias("word"),
        F.expr("shiftleft(1L, cast(place % 64 as int))").alias("seen")))
    none = F.lit(0).cast("long")
    pairs, total = twins, 2 * twins
    for part in range(parts):
        state = sources.where(F.col("part") == part).select("id", "members", *word, "seen", F.col("seen").alias("new"))
        for steps in count(1):
            sent = state.where("new <> 0").select(F.col("id").alias("src"), *word, "new").join(adj, "src").select(
                F.col("dst").alias("id"), "members", *word, none.alias("seen"), F.col("new").alias("met"))
            merged = state.select("id", "members", *word, "seen", none.alias("met")).unionByName(sent).groupBy(
                "id", "members", *word).agg(F.bit_or("seen").alias("seen"), F.bit_or("met").alias("met"))
            state = _cut(merged.select("id", "members", *word, F.col("seen").bitwiseOR(F.col("met")).alias("seen"),
                                       F.col("met").bitwiseAND(F.bitwise_not("seen")).alias("new")))
            reached = state.agg(F.sum(F.bit_count("new") * F.col("members") * F.col("weight"))).first()[0]
            if not reached:
                break
            pairs, total = pairs + reached, total + reached * steps
    return pairs, total


def triangle_count(edges: DataFrame) -> DataFrame:
    """One-row frame with the number of triangles of the simple undirected graph."""
    e = _sized(_cut(undirected(edges).filter(F.col("src") < F.col("dst"))))
    uv = e.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    vw = e.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    uw = e.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    return uv.join(vw, "v").join(uw, ["u", "w"], "left_semi").agg(F.count(F.lit(1)).alias("triangles"))
