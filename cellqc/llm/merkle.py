"""Merkle manifest of a dataset: one root digest vouches for every row.

Each row is a leaf. The leaves of a group, ordered by id, form a binary tree
whose root is the group's; the groups' roots, ordered by group, form one more
tree on top. Where a level has an odd node at its end, that node's parent is the
digest of it alone.

Trees are stored as records of ten levels each: a record is found by the digest
of its top node and holds the digests below it, so that a tree over billions of
rows is three or four records deep and no record outgrows a task. A proof is
found by descending from the root: in every record, ten binary digits of the
leaf's rank choose the way down, the nodes beside the way are collected, and the
record's piece is put in front of what was collected above. Requests that pass
through the same record travel as one row until they part.

Null values are told from every text. A null group comes first. Repeated rows
are leaves of their own. An empty table has no leaves and the root ``None``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellqc.session import WorkTables, small_side

BITS = 10  # levels in one record
TOP = "top"  # the tree over the groups; names of groups are empty or begin with a colon


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each ``-`` if null, else its length in bytes, a colon and its text."""

    def encoded(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


@dataclass
class Manifest:
    """``leaves``: id, tree, rank, leaf and the kept columns. ``trees``: tree, subroot, size and rank under the root.

    ``records``: digest, level, height and ``nodes``, the digests of each level below it, lowest first.
    """

    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    root: str | None
    tables: WorkTables


def _numbered(tables: WorkTables, rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with each row's rank within its tree and the tree's size ``n``."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = tables.write(dealt.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("run"))
    tree = Window.partitionBy("tree")
    before = F.sum("run").over(tree.orderBy("part")) - F.col("run")
    runs = tables.write(runs.select("tree", "part", "first", before.alias("before"), F.sum("run").over(tree).alias("n")))
    joined = placed.withColumn("part", part).join(small_side(runs), ["tree", "part"])
    return joined.withColumn("rank", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def _steps(height: Column) -> Column:
    return F.slice(F.array(*map(F.lit, range(BITS))), F.lit(1), height)


def _nodes(lowest: Column, height: Column) -> Column:
    """All levels of a record, from its lowest to its top node."""

    def above(level: Column) -> Column:
        def parent(first: Column) -> Column:
            return F.sha2(F.concat(F.get(level, first), F.coalesce(F.get(level, first + 1), F.lit(""))), 256)

        return F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), parent)

    return F.aggregate(_steps(height), F.array(lowest), lambda done, _: F.concat(done, F.array(above(F.element_at(done, -1)))))


def _grow(tables: WorkTables, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records and roots of the trees over ``nodes``: tree, rank, n, digest."""
    records, roots, level = [], [], 0
    while True:
        members = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        grouped = nodes.groupBy("tree", "n", F.shiftright("rank", BITS).alias("at")).agg(members.alias("lowest"))
        height = F.when(F.col("n") == 1, 0).otherwise(F.least(F.length(F.bin(F.col("n") - 1)), F.lit(BITS)))
        grown = grouped.withColumn("height", height).withColumn("nodes", _nodes(F.col("lowest"), F.col("height")))
        grown = tables.write(grown.drop("lowest").withColumn("digest", F.element_at("nodes", -1)[0]))
        records.append(grown.select("digest", F.lit(level).alias("level"), "height", "nodes"))
        whole = F.col("n") <= 2**BITS
        roots.append(grown.where(whole).select("tree", "digest"))
        nodes = grown.where(~whole).select("tree", F.col("at").alias("rank"), F.ceil(F.col("n") / 2**BITS).alias("n"), "digest")
        if nodes.isEmpty():
            return reduce(DataFrame.unionAll, records), reduce(DataFrame.unionAll, roots)
        level += 1


def build_manifest(df: DataFrame, id_col: str, group: Column, leaf: Column, keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``df``, one leaf for each row.

    ``keep`` names further columns for the leaves. Other columns of ``df`` are
    left out, so their names cannot clash.
    """
    tables = WorkTables(df.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit(":"), group.cast("string")), F.lit(""))
    kept = F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in (keep or {}).items()])
    rows = tables.write(df.select(F.col(id_col).alias("id"), name.alias("tree"), leaf.alias("digest"), kept.alias("kept")))
    leaves = tables.write(_numbered(tables, rows, "id", "digest"))
    records, roots = _grow(tables, leaves.select("tree", "rank", "n", "digest"))
    named = tables.write(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"))
    groups = tables.write(_numbered(tables, named, "name"))
    top_records, top = _grow(tables, groups.select("tree", "rank", "n", "digest"))
    sizes = leaves.where("rank = 0").select(F.col("tree").alias("name"), F.col("n").alias("size"))
    trees = groups.join(sizes, "name").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "size", "rank", "n")
    found = top.first()
    return Manifest(leaves, tables.write(trees), records.unionAll(top_records), found and found["digest"], tables)


def _beside(place: Column) -> Column:
    """The nodes beside the way from a record's lowest level to its top, as ``left`` and ``right`` of each level."""

    def step(level: Column) -> Column:
        at = F.call_function("shiftright", place, level)
        nodes = F.get(F.col("nodes"), level)
        left = F.when(at % 2 == 1, F.get(nodes, at - 1))
        right = F.when(at % 2 == 0, F.get(nodes, at + 1))
        return F.struct(F.coalesce(left, F.lit("")).alias("left"), F.coalesce(right, F.lit("")).alias("right"))

    return F.transform(_steps(F.col("height")), step)


def _descend(manifest: Manifest, entries: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank, asked) with the ``digest`` found at that rank and the ``proof`` up to the root.

    ``entries`` has tree, n, digest and ``above``, the proof of the tree's own root.
    """
    deepest = entries.agg(F.max("n")).first()[0] or 1
    level = max(0, (deepest - 1).bit_length() - 1) // BITS
    depth = F.floor((F.greatest(F.length(F.bin(F.col("n") - 1)), F.lit(1)) - 1) / BITS).cast("int")
    open_rows = entries.select("tree", depth.alias("level"), F.lit(0).cast("long").alias("at"), "digest", "above")
    while True:
        wanted = requests if level == 0 else requests.select(
            "tree", F.shiftright("rank", BITS * level).alias("rank"), F.lit(None).cast("int").alias("asked")
        ).distinct()
        together = wanted.groupBy("tree", F.shiftright("rank", BITS).alias("at")).agg(
            F.collect_list(F.struct("rank", "asked")).alias("ways")
        )
        ready = open_rows.where(F.col("level") == level).drop("level")
        records = manifest.records.where(F.col("level") == level).dropDuplicates(["digest", "height"])
        met = ready.join(together, ["tree", "at"]).join(records, "digest")

        def way(row: Column) -> Column:
            place = row["rank"].bitwiseAND(2**BITS - 1).cast("int")
            return F.struct(
                row["rank"].alias("rank"),
                row["asked"].alias("asked"),
                F.get(F.get(F.col("nodes"), F.lit(0)), place).alias("digest"),
                F.concat(_beside(place), F.col("above")).alias("proof"),
            )

        found = met.select("tree", F.inline(F.transform("ways", way)))
        if level == 0:
            return found
        level -= 1
        deeper = found.select("tree", F.lit(level).alias("level"), F.col("rank").alias("at"), "digest", F.col("proof").alias("above"))
        open_rows = manifest.tables.write(open_rows.where(F.col("level") <= level).unionAll(deeper))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``id, leaf, subroot, kept, proof`` for the manifest's leaves, or for those rows of them that ``leaves`` holds.

    ``proof`` lists, from the leaf up, the digests to put left and right of the
    node before hashing; ``fold`` computes the root from it.
    """
    leaves = manifest.leaves if leaves is None else leaves
    no_proof = F.array().cast("array<struct<left:string,right:string>>")
    trees = manifest.trees
    root = trees.where("rank = 0").select(F.lit(TOP).alias("tree"), "n", F.lit(manifest.root).alias("digest"), no_proof.alias("above"))
    asked = trees.join(leaves.select("tree").distinct(), "tree", "left_semi")
    asked = asked.select(F.lit(TOP).alias("tree"), "rank", F.struct(F.col("tree").alias("name"), "size").alias("asked"))
    groups = _descend(manifest, root, asked).select(
        F.col("asked.name").alias("tree"), F.col("asked.size").alias("n"), "digest", F.col("proof").alias("above")
    )
    groups = manifest.tables.write(groups)
    found = _descend(manifest, groups, leaves.select("tree", "rank", F.struct("id", "kept").alias("asked")))
    subroots = groups.select("tree", F.col("digest").alias("subroot"))
    return found.join(subroots, "tree").select("asked.id", F.col("digest").alias("leaf"), "subroot", "asked.kept", "proof")
