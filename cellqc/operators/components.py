"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellqc.session import WorkTables


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Each round gives a node the smallest label among itself and its neighbours,
    and then the label of its label (pointer jumping), so that long chains settle
    in a logarithmic number of rounds. The loop ends when no label changes.
    """
    tables = WorkTables(edges.sparkSession, "components")
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = tables.write(both.where("a != b"))
    labels = tables.write(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        lowest = both.join(near, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        hooked = tables.write(
            labels.join(lowest, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        )
        jump = hooked.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = tables.write(hooked.join(jump, "component").select("id", F.col("next").alias("component"), "old"))
        settled = moved.where("component != old").isEmpty()
        tables.drop(labels, hooked)
        if settled:
            return moved.select("id", "component")
        labels = moved
