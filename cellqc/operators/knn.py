"""k nearest neighbours within groups, and shared-neighbour graph weights.

A group of at most ``WHOLE_LEAVES`` times ``LEAF`` points is searched as a whole. Its
points are dealt into blocks, and a task compares one block with the entire group: the
distances are estimated by a matrix product, and those of the best candidates are
then computed in full. Its results are exact.

Comparing all points of a larger group would grow with its square, so these are
compared in leaves of at most ``LEAF`` points:

1. Several random trees cut each group into leaves. Every cut projects the points
   of a node on a random direction over all coordinates and splits them at the
   quartiles, so the depth grows with the logarithm of the group.
2. Each leaf gives its points their nearest neighbours in that leaf, and a point
   keeps the ``k`` best over all trees.
3. Neighbours of one point are often neighbours of each other. They are compared
   among themselves, and rounds of this go on until they hardly find anything new.

There a few neighbours may be missed; the work per point stays the same at every
size. Points of larger groups are numbered in the order of their ids, so that
these steps move short rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.session import WorkTables, iterative_planning, ship_package, small_side

LEAF = 20_000
WHOLE_LEAVES = 5  # a group of so many leaves is still searched as a whole
BLOCKS_PER_LEAF = 4  # tasks that share the search of so many points
ESTIMATES = 5_120_000  # distances that a task estimates at once, some 40 MB
TREES = 4
SPARE = 16  # candidates beyond k, against rounding in the estimates
QUARTILES = [0.25, 0.5, 0.75]
SETTLED = 0.01  # share of neighbour places that a round must improve for another to follow


def _projection(level: int) -> Column:
    """Position of ``vec`` along a direction drawn for the tree and the level."""

    def weighted(x: Column, i: Column) -> Column:
        return x * (F.pmod(F.xxhash64(i, F.col("tree"), F.lit(level)), F.lit(2001)) / 1000.0 - 1.0)

    return F.aggregate(F.transform("vec", weighted), F.lit(0.0), lambda total, v: total + v)


def _leaves(points: DataFrame, by: list[str], tables: WorkTables) -> DataFrame:
    """``points`` once per tree, with ``tree`` and ``node``, the leaf they fall into."""
    node_key = [*by, "tree", "node"]
    open_nodes = points.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    open_nodes = tables.write(open_nodes.withColumn("node", F.lit(0).cast("long")))
    leaves, level = [], 0
    while not open_nodes.isEmpty():
        placed = open_nodes.withColumn("at", _projection(level))
        cuts = placed.groupBy(*node_key).agg(F.percentile_approx("at", QUARTILES, 10000).alias("cuts"))
        placed = placed.join(small_side(tables.write(cuts)), node_key)
        # points that lie on several equal cuts are spread over the parts between them
        below = F.size(F.filter("cuts", lambda c: c < F.col("at")))
        equal = F.size(F.filter("cuts", lambda c: c == F.col("at")))
        part = below + F.pmod(F.xxhash64("pid", F.lit(level)), equal + 1)
        placed = tables.write(placed.withColumn("node", F.xxhash64("node", part)).drop("at", "cuts"))
        full = placed.groupBy(*node_key).agg((F.count("*") > LEAF).alias("full"))
        placed = placed.join(small_side(tables.write(full)), node_key)
        leaves.append(placed.where("not full").drop("full"))
        open_nodes, level = placed.where("full").drop("full"), level + 1
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def _nearest(x: np.ndarray, k: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` nearest other rows of each row in ``asked``, nearest first; ties go to the earlier row."""
    n, kept = len(x), min(k, len(x) - 1)
    places, distances = np.empty((n, kept), dtype=int), np.empty((n, kept))
    centred = x - x.mean(0)
    squares = (centred**2).sum(1)
    rounding = 1e-12 * (squares.max() + 1e-300)
    taken = min(kept + SPARE, n - 1)

    def ranked(rows: np.ndarray, among: np.ndarray) -> None:
        gaps = np.sqrt(((x[rows, None, :] - x[among]) ** 2).sum(-1))
        gaps[among == rows[:, None]] = np.inf
        best = np.argsort(gaps, axis=1, kind="stable")[:, :kept]
        places[rows], distances[rows] = np.take_along_axis(among, best, 1), np.take_along_axis(gaps, best, 1)

    together = max(1, min(256, ESTIMATES // n))
    for start in range(0, len(asked) if kept else 0, together):
        rows = asked[start : start + together]
        rough = squares[rows, None] + squares - 2 * centred[rows] @ centred.T
        rough[np.arange(len(rows)), rows] = np.inf
        among = np.argpartition(rough, taken - 1, axis=1)[:, :taken]
        ranked(rows, np.sort(among, axis=1))
        if taken < n - 1:
            # with many equal distances, points that were not taken may be as near as the last one kept
            reach = np.take_along_axis(rough, among, 1).max(1)
            unsure = rows[reach <= distances[rows, -1] ** 2 + rounding]
            for few in np.array_split(unsure, -(-len(unsure) // 16)) if len(unsure) else []:
                ranked(few, np.broadcast_to(np.arange(n), (len(few), n)))
    return places[asked], distances[asked]


def _search(columns: list[str], k: int):
    """One row for each point of a frame, or each that is ``asked`` for, and each of its nearest neighbours there."""

    def search(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("pid", ignore_index=True)  # ties go to the smaller id
        ids = found["pid"].to_numpy()
        asked = np.flatnonzero(found["asked"]) if "asked" in found else np.arange(len(ids))
        places, distances = _nearest(np.stack(found["vec"].to_numpy()), k, asked)
        kept = places.shape[1]
        links = pd.DataFrame({"src": np.repeat(ids[asked], kept), "dst": ids[places].ravel(), "distance": distances.ravel()})
        links["rank"] = np.tile(np.arange(1, kept + 1), len(asked))
        for column in columns:
            if column not in links:
                links[column] = found[column].iloc[0]
        return links[columns]

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """``near``: the ``k`` nearest of all neighbours found for each point, nearest first."""
    nearest = found.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
    near = F.slice(F.array_sort(F.collect_list(F.struct("distance", "dst"))), 1, k)
    return nearest.groupBy("src").agg(near.alias("near"))


def _links(lists: DataFrame) -> DataFrame:
    return lists.select("src", F.explode("near").alias("n")).select("src", "n.dst", "n.distance")


def _compared(k: int):
    """Pairs of guests that are nearer than the first one's worst neighbour and not yet known to it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for met in batches:
            parts = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
            for ids, vecs, worst, has in zip(met["ids"], met["vecs"], met["worst"], met["has"]):
                x, has = vecs.reshape(len(ids), -1), has.reshape(len(ids), k)
                gaps = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
                a, b = np.nonzero((gaps < worst[:, None]) & (ids[:, None] != ids))
                new = ~(has[a] == ids[b][:, None]).any(1)
                parts.append((ids[a[new]], ids[b[new]], gaps[a[new], b[new]]))
            yield pd.DataFrame({c: np.concatenate(p) for c, p in zip(("src", "dst", "distance"), zip(*parts))})

    return run


def _introduced(lists: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Links between points that one point has as neighbours, where they beat a point's worst neighbour."""
    has = F.concat("near.dst", F.array_repeat(F.lit(-1).cast("long"), F.lit(k) - F.size("near")))
    known = lists.select(F.col("src").alias("pid"), F.element_at("near", -1)["distance"].alias("worst"), has.alias("has"))
    guests = known.join(points.select("pid", "vec"), "pid").select(F.col("pid").alias("dst"), F.struct("pid", "vec", "worst", "has").alias("guest"))
    met = _links(lists).join(guests, "dst").groupBy("src").agg(F.collect_list("guest").alias("g"))
    met = met.select(F.col("g.pid").alias("ids"), F.flatten("g.vec").alias("vecs"), F.col("g.worst").alias("worst"), F.flatten("g.has").alias("has"))
    return met.mapInPandas(_compared(k), "src long, dst long, distance double").distinct()


def _across_leaves(points: DataFrame, by: list[str], k: int, tables: WorkTables) -> DataFrame:
    """``(by..., src, dst, distance, rank)`` in groups that are too large to be searched as a whole."""
    named = tables.write(points.sort(*by, "pid").withColumn("number", F.monotonically_increasing_id()))
    points = named.select(*by, F.col("number").alias("pid"), "vec")
    search = _search(["src", "dst", "distance"], k)
    found = _leaves(points, by, tables).groupBy(*by, "tree", "node").applyInPandas(search, "src long, dst long, distance double")
    lists = tables.write(_best(found, k))
    places = k * lists.count()
    new = places
    while new > SETTLED * places:
        better = tables.write(_introduced(lists, points, k))
        improved = tables.write(_best(_links(lists).unionByName(better), k))
        new = _links(improved).join(better, ["src", "dst"], "left_semi").count()
        tables.drop(lists, better)
        lists = improved
    links = lists.select("src", F.posexplode("near").alias("at", "n")).select("src", "n.*", (F.col("at") + 1).alias("rank"))
    source = named.select(*by, F.col("number").alias("src"), F.col("pid").alias("src_id"))
    target = named.select(F.col("number").alias("dst"), F.col("pid").alias("dst_id"))
    return links.join(source, "src").join(target, "dst").select(
        *by, F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "distance", "rank"
    )


def knn(points: DataFrame, k: int = 10, by: Sequence[str] = ("sample_id",), id_col: str = "barcode") -> DataFrame:
    """The ``k`` nearest neighbours of every point within its group.

    ``points`` has the ``by`` columns, ``id_col`` (unique in its group) and ``vec``
    (``array<double>``). Returns ``(by..., src, dst, rank, distance)``; equal
    distances rank by neighbour id. A point alone in its group has no neighbours.
    """
    spark, by = points.sparkSession, list(by)
    ship_package(spark)
    tables = WorkTables(spark, "neighbours")
    with iterative_planning(spark):
        points = tables.write(points.select(*by, F.col(id_col).alias("pid"), "vec"))
        types = {f.name: f.dataType.simpleString() for f in points.schema}
        schema = ", ".join(f"`{c}` {types[c]}" for c in by)
        schema += f", src {types['pid']}, dst {types['pid']}, distance double, rank int"
        blocks = F.ceil(F.count("*") * BLOCKS_PER_LEAF / LEAF).cast("int").alias("blocks")
        sizes = tables.write(points.groupBy(*by).agg((F.count("*") > WHOLE_LEAVES * LEAF).alias("split"), blocks))
        sized = points.join(small_side(sizes), by)
        whole = sized.where("not split").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        whole = whole.withColumn("asked", F.pmod(F.xxhash64("pid"), "blocks") == F.col("block")).drop("split", "blocks")
        search = _search([*by, "src", "dst", "distance", "rank"], k)
        found = tables.write(whole.groupBy(*by, "block").applyInPandas(search, schema))
        if not sizes.where("split").isEmpty():
            found = found.unionByName(_across_leaves(sized.where("split").drop("split", "blocks"), by, k, tables))
        return found.select(*by, "src", "dst", "rank", "distance")


def shared_neighbour_graph(neighbours: DataFrame, by: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """Symmetrised kNN graph with shared-neighbour (Jaccard) weights.

    An undirected edge joins ``i`` and ``j`` when either is among the other's
    neighbours; its weight is ``|N(i) & N(j)| / |N(i) | N(j)|`` with each set
    including the point itself. Neighbour sets have at most ``k + 1`` members,
    so the intersection is an array operation per edge, never a pair explosion.
    Returns both directions: ``(by..., src, dst, weight)``.
    """
    by = list(by)
    sets = neighbours.groupBy(*by, "src").agg(F.array_union(F.collect_set("dst"), F.array(F.col("src"))).alias("nset"))
    und = neighbours.select(
        *by, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    sa = sets.select(*by, F.col("src").alias("a"), F.col("nset").alias("na"))
    sb = sets.select(*by, F.col("src").alias("b"), F.col("nset").alias("nb"))
    w = und.join(sa, [*by, "a"]).join(sb, [*by, "b"])
    inter = F.size(F.array_intersect("na", "nb"))
    union = F.size(F.array_union("na", "nb"))
    edges = w.select(*by, "a", "b", (inter.cast("double") / union.cast("double")).alias("weight"))
    return edges.select(*by, F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(*by, F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )
