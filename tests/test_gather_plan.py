"""Gathering must not send all entries of a sample to one task."""

from __future__ import annotations

import datetime as dt
import re

from cellqc.operators.gather import gather
from cellqc.operators.metrics import cell_metrics
from cellqc.session import widen_shuffles


def test_entries_are_not_shuffled_by_sample(spark):
    day = dt.datetime(2026, 1, 1)
    sheet = spark.createDataFrame(
        [("S1", "/s", None, None, "cell", day)],
        "sample_id string, path_to_starsolo string, path_to_cellranger string, path_to_cellbender string, "
        "cell_or_nuclei string, sequenced_at timestamp",
    )
    lists = spark.createDataFrame([("S1", "filtered", "AAA")], "sample_id string, list_name string, barcode string")
    entries = spark.createDataFrame(
        [("S1", "gene", "AAA", "g1", 3)], "sample_id string, layer string, barcode string, gene_id string, umi long"
    )
    features = spark.createDataFrame([("S1", "g1", "MT-1")], "sample_id string, gene_id string, symbol string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables above the planner's limit
    try:
        g = gather(sheet, lists, entries)
        metrics = cell_metrics(g.counts, g.cells, g.samples, features)
        plan = metrics._jdf.queryExecution().executedPlan().toString()
        assert [r["n_counts"] for r in metrics.collect()] == [3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = re.findall(r"SortMergeJoin \[(.*?)\], \[", plan)
    assert joined
    # one-column joins are those within the table of samples
    assert not [j for j in re.findall(r"SortMergeJoin \[sample_id#\d+\], \[sample_id#\d+\], (\w+)", plan) if j == "Inner"]


def test_shuffles_get_more_partitions_for_more_input(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "8")
        widen_shuffles(spark.range(10, numPartitions=2))
        assert spark.conf.get(key) == "8"
        widen_shuffles(spark.range(10, numPartitions=50))
        assert spark.conf.get(key) == "200"
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)
