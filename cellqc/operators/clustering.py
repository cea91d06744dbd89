"""Modularity clustering of weighted graphs, many groups and resolutions at once.

Each node starts in its own community. In every round a hashed half of the
nodes may move: node ``i`` in community ``C`` joins the neighbouring community
``D`` that maximises the modularity gain

    gain(i -> D) = w(i, D) - resolution * k_i * tot(D) / (2m)

(``w(i, D)``: edge weight from ``i`` into ``D``; ``k_i``: weighted degree;
``tot(D)``: total degree of ``D`` without ``i``; ``2m``: total degree of the
group), if that beats staying. Moves made at once can undo each other's gain: a
round that does not raise a group's modularity is taken back and tried again with
half as many nodes, down to the single best move. Rounds end when no move raises
modularity. As in Louvain, communities then become the nodes of a contracted
graph and local moving repeats there, until no communities merge.
Communities are finally split into connected pieces by
propagating the smallest member id along intra-community edges, so the
cluster id is the smallest member of each connected piece.

A graph of at most ``TASK_EDGES`` edges is settled within one task by the same
rules, all graphs and resolutions in parallel. For larger ones, group,
resolution and node are key columns; every round is a handful of joins and
aggregates over their edges for all groups and resolutions together, and lineage
is cut each round with a table in the shared folder.
"""

from __future__ import annotations

from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cellqc.operators.louvain import cluster_group
from cellqc.session import cut_lineage, iterative_planning, ship_package

TASK_EDGES = 2_000_000  # with its sums, such a graph takes some hundred MB
LEAST_RISE = 1e-9  # in modularity; sums of the same terms in another order differ by less
QC_RESOLUTIONS = tuple(round(0.1 * i, 1) for i in range(1, 11))


def _with_resolutions(df: DataFrame, resolutions: tuple[float, ...]) -> DataFrame:
    return df.withColumn("resolution", F.explode(F.array(*[F.lit(float(r)) for r in resolutions])))


def modularity_clusters(
    edges: DataFrame,
    resolutions: tuple[float, ...] = (0.2,),
    by: tuple[str, ...] = ("sample_id",),
) -> DataFrame:
    """Cluster every group's graph at every resolution.

    ``edges`` holds both directions ``(by..., src, dst, weight)``. Returns
    ``(by..., resolution, node, cluster_id)`` with ``cluster_id`` the smallest
    node id of the node's cluster.
    """
    by = list(by)
    base = cut_lineage(edges.select(*by, "src", "dst", "weight"))
    sizes = base.groupBy(*by).count()
    large = cut_lineage(sizes.filter(F.col("count") > TASK_EDGES).select(*by))
    if large.isEmpty():
        return _clusters_in_tasks(base, resolutions, by)
    in_tasks = _clusters_in_tasks(base.join(large, by, "left_anti"), resolutions, by)
    with iterative_planning(edges.sparkSession):
        spread = _clusters_in_rounds(cut_lineage(base.join(large, by, "left_semi")), resolutions, by)
    return in_tasks.unionByName(spread)


def _clusters_in_tasks(edges: DataFrame, resolutions: tuple[float, ...], by: list[str]) -> DataFrame:
    ship_package(edges.sparkSession)
    keys = [*by, "resolution"]
    fields = [edges.schema[c] for c in by]
    schema = StructType(
        [*fields, StructField("resolution", DoubleType()), StructField("node", edges.schema["src"].dataType)]
        + [StructField("cluster_id", edges.schema["src"].dataType)]
    )

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = cluster_group(group, key[-1])
        return found.assign(**dict(zip(keys, key, strict=True)))[[*keys, "node", "cluster_id"]]

    return _with_resolutions(edges, resolutions).groupBy(*keys).applyInPandas(run, schema)


def _clusters_in_rounds(base: DataFrame, resolutions: tuple[float, ...], by: list[str]) -> DataFrame:
    """The same for graphs of any size.

    Levels as in Louvain: local moving until stable, then every community
    becomes one node of a contracted graph (weights between communities
    summed, internal weight kept as a self-loop) and local moving repeats on
    it, so communities that no single-node move could merge are merged there.
    """
    keys = [*by, "resolution"]
    level_edges = cut_lineage(_with_resolutions(base, resolutions))
    assign = None
    for level in count():
        labels = _local_moving(level_edges, keys, level)
        if assign is None:
            assign = labels.select(*keys, "node", "label")
        else:
            assign = assign.join(
                labels.select(*keys, F.col("node").alias("label"), F.col("label").alias("up")), [*keys, "label"]
            ).select(*keys, "node", F.col("up").alias("label"))
        assign = cut_lineage(assign)
        if labels.filter(F.col("node") != F.col("label")).isEmpty():
            break
        m = labels.select(*keys, "node", "label")
        level_edges = cut_lineage(
            level_edges.join(m.withColumnRenamed("node", "src").withColumnRenamed("label", "ls"), [*keys, "src"])
            .join(m.withColumnRenamed("node", "dst").withColumnRenamed("label", "ld"), [*keys, "dst"])
            .groupBy(*keys, F.col("ls").alias("src"), F.col("ld").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )
    return split_components(base, assign, by)


def _local_moving(edges: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Hashed moves to the best neighbouring community until none raises the group's modularity."""
    degree = edges.groupBy(*keys, "src").agg(F.sum("weight").alias("k")).withColumnRenamed("src", "node")
    total = degree.groupBy(*keys).agg(F.sum("k").alias("m2"))
    nodes = cut_lineage(degree.join(F.broadcast(total), keys))
    # a node's own self-loop is not an edge into any community
    links = edges.filter(F.col("src") != F.col("dst"))
    start = nodes.select(*keys, "node", F.col("node").alias("label"), F.lit(0).alias("moved"))
    scored = cut_lineage(_best_moves(start, nodes, links, keys))
    state = scored.drop("moved").join(_group_scores(scored, keys).drop("movers"), keys).withColumn("halvings", F.lit(1))
    state = cut_lineage(state)
    for rnd in count():
        # groups without a leader have settled
        unsettled = state.filter(F.col("leader").isNotNull())
        if unsettled.isEmpty():
            return state.select(*keys, "node", "label")
        drawn = F.pmod(F.xxhash64("node", F.lit(rnd), F.lit(level)), F.pow(F.lit(2), "halvings").cast("long")) == 0
        moves = F.col("rise").isNotNull() & (drawn | (F.col("node") == F.col("leader")))
        trial = unsettled.select(
            *keys, "node", F.when(moves, F.col("best_label")).otherwise(F.col("label")).alias("label"), moves.cast("int").alias("moved")
        )
        scored = cut_lineage(_best_moves(trial, nodes, links, keys))
        after = scored.join(_group_scores(scored, keys), keys)
        after = after.select(*keys, "node", F.struct("label", "best_label", "rise", "quality", "leader", "movers").alias("new"))
        rose = F.coalesce(F.col("new.quality") > F.col("quality") + F.lit(LEAST_RISE), F.lit(False))
        state = cut_lineage(
            state.join(after, [*keys, "node"], "left").select(
                *keys,
                "node",
                *[F.when(rose, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ("label", "best_label", "rise", "quality")],
                F.when(rose, F.col("new.leader")).when(F.col("new.movers") > 1, F.col("leader")).alias("leader"),
                F.when(rose, F.greatest(F.col("halvings") - 1, F.lit(1))).otherwise(F.least(F.col("halvings") + 1, F.lit(62))).alias("halvings"),
            )
        )


def _group_scores(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group its modularity but for a constant, the node that gains most by moving, and how many nodes moved."""
    gains = F.when(F.col("rise").isNotNull(), F.struct("rise", "node"))
    return scored.groupBy(*keys).agg(
        F.sum("stay").alias("quality"), F.max(gains)["node"].alias("leader"), F.sum("moved").alias("movers")
    )


def _best_moves(labels: DataFrame, nodes: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    """Adds to each node its best community, its part in the modularity now (``stay``) and what moving adds (``rise``).

    ``rise`` is null where staying is best.
    """
    with_k = labels.join(nodes, [*keys, "node"])
    tot = with_k.groupBy(*keys, "label").agg(F.sum("k").alias("tot"))
    nbr = (
        links.join(labels.select(*keys, F.col("node").alias("dst"), F.col("label").alias("nlabel")), [*keys, "dst"])
        .groupBy(*keys, "src", "nlabel")
        .agg(F.sum("weight").alias("w_in"))
        .withColumnRenamed("src", "node")
    )
    tot_wo = F.when(F.col("nlabel") == F.col("label"), F.col("tot") - F.col("k")).otherwise(F.col("tot"))
    cand = (
        nbr.join(with_k, [*keys, "node"])
        .join(tot.withColumnRenamed("label", "nlabel"), [*keys, "nlabel"])
        .withColumn("gain", (F.col("w_in") - F.col("resolution") * F.col("k") * tot_wo / F.col("m2")) / F.col("m2"))
    )
    best = cand.groupBy(*keys, "node").agg(
        F.max_by("nlabel", F.struct(F.col("gain"), -F.xxhash64("nlabel"), F.col("nlabel"))).alias("best_label"),
        F.max("gain").alias("best_gain"),
        F.max(F.when(F.col("nlabel") == F.col("label"), F.col("gain"))).alias("stay_gain"),
    )
    # gain of staying when no neighbour shares the community is the penalty term alone
    alone = -F.col("resolution") * F.col("k") * (F.col("tot") - F.col("k")) / F.col("m2") / F.col("m2")
    rise = F.col("best_gain") - F.col("stay")
    return (
        with_k.join(tot, [*keys, "label"])
        .join(best, [*keys, "node"], "left")
        .withColumn("stay", F.coalesce("stay_gain", alone))
        .select(*keys, "node", "label", "moved", "best_label", "stay", F.when(rise > F.lit(LEAST_RISE), rise).alias("rise"))
    )


def split_components(edges: DataFrame, labels: DataFrame, by: list[str]) -> DataFrame:
    """Split each community into connected pieces; id = smallest member of the piece.

    Intra-community edges are selected once. Each round then gives a node the
    smallest component id among its neighbours and after that the id of the node
    that this id names (pointer jumping), so that long chains settle in a
    logarithmic number of rounds. The loop ends when no id changes.
    """
    keys = [*by, "resolution"]
    lab = labels.select(*keys, "node", "label")
    intra = (
        edges.select(*by, "src", "dst")
        .join(lab.withColumnRenamed("node", "src").withColumnRenamed("label", "ls"), [*by, "src"])
        .join(lab.withColumnRenamed("node", "dst").withColumnRenamed("label", "ld"), [*keys, "dst"])
        .filter(F.col("ls") == F.col("ld"))
        .select(*keys, "src", "dst")
    )
    intra = cut_lineage(intra)
    comp = cut_lineage(lab.withColumn("comp", F.col("node")))
    while True:
        nb = (
            intra.join(comp.select(*keys, F.col("node").alias("dst"), F.col("comp").alias("cd")), [*keys, "dst"])
            .groupBy(*keys, "src")
            .agg(F.min("cd").alias("nmin"))
            .withColumnRenamed("src", "node")
        )
        upd = comp.join(nb, [*keys, "node"], "left").select(
            *keys, "node", "label", "comp", F.least("comp", F.coalesce("nmin", "comp")).alias("new_comp")
        )
        upd = cut_lineage(upd)
        jump = upd.select(*keys, F.col("node").alias("new_comp"), F.col("new_comp").alias("jumped"))
        upd = upd.join(jump, [*keys, "new_comp"]).select(
            *keys, "node", "label", "comp", F.col("jumped").alias("new_comp")
        )
        upd = cut_lineage(upd)
        changed = upd.filter(F.col("new_comp") != F.col("comp")).limit(1).count()
        comp = upd.select(*keys, "node", "label", F.col("new_comp").alias("comp"))
        if changed == 0:
            break
    return comp.select(*keys, "node", F.col("comp").alias("cluster_id"))
