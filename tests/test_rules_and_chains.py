"""Cases in which rows, samples or clusters could silently be lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellqc.operators.clustering import split_components
from cellqc.operators.components import connected_components
from cellqc.operators.consensus import call_cells
from cellqc.sources.sheet import SheetError, read_sample_sheet


def test_chain_of_a_hundred_nodes_is_one_component(spark):
    chain = spark.range(99).select(F.format_string("n%03d", "id").alias("a"), F.format_string("n%03d", F.col("id") + 1).alias("b"))
    found = connected_components(chain).collect()
    assert len(found) == 100 and {r.component for r in found} == {"n000"}
    ends = chain.select(F.lit("s").alias("sample_id"), F.col("a").alias("src"), F.col("b").alias("dst"))
    both = ends.unionAll(ends.select("sample_id", F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = both.select("sample_id", F.lit(0.2).alias("resolution"), F.col("src").alias("node"), F.lit("x").alias("label"))
    split = split_components(both, labels.distinct(), ["sample_id"]).collect()
    assert len(split) == 100 and {r.cluster_id for r in split} == {"n000"}


def test_cells_of_a_sample_without_ranges_stay(spark):
    cells = spark.createDataFrame([("a", "x", 5.0), ("a", "y", 50.0), ("b", "z", 50.0)], "sample_id string, barcode string, m double")
    ranges = spark.createDataFrame(
        [("a", 20, "m", None, 10.0)], "sample_id string, max_mito int, metric string, low double, high double"
    )
    got = {r.barcode: r.cell_pass for r in call_cells(cells, ranges).collect()}
    assert got == {"x": True, "y": False, "z": True}


def test_sheet_rows_that_differ_only_in_their_paths_are_rejected(spark):
    schema = (
        "sample_id string, path_to_starsolo string, path_to_cellranger string, path_to_cellbender string,"
        " cell_or_nuclei string, sequenced_at timestamp"
    )
    sheet = spark.createDataFrame([("s", "/a", None, None, "cell", None), ("s", "/b", None, None, "cell", None)], schema)
    with pytest.raises(SheetError):
        read_sample_sheet(sheet)
