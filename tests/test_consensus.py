"""Cell calls, cluster votes, consensus thresholds and tiers against brute-force Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellqc.operators.consensus import (
    best_threshold,
    call_cells,
    cluster_vote,
    consensus_call,
    propagate_tiers,
    strictest_tier,
)


def _brute_threshold(fracs, fails):
    best_j, best_t = 0.0, 0.0
    for t in sorted(set(fracs)):
        below = [f < t for f in fracs]
        inter = sum(1 for b, x in zip(below, fails) if b and x)
        union = sum(1 for b, x in zip(below, fails) if b or x)
        j = inter / union if union else 0.0
        if j > best_j:
            best_j, best_t = j, t
    return best_t


def test_best_threshold_matches_brute_force(spark):
    rng = random.Random(3)
    rows_f, rows_c, expected = [], [], {}
    for s in range(4):
        fr, fa = [], []
        for i in range(40):
            f = rng.choice([0.0, 0.1, 0.3, 0.5, 0.8, 1.0])
            fail = rng.random() < (0.8 if f < 0.4 else 0.1)
            rows_f.append((f"S{s}", f"c{i}", 20, f))
            rows_c.append((f"S{s}", f"c{i}", 20, not fail))
            fr.append(f)
            fa.append(fail)
        expected[f"S{s}"] = _brute_threshold(fr, fa)
    fr_df = spark.createDataFrame(rows_f, "sample_id string, barcode string, max_mito int, consensus_fraction double")
    ca_df = spark.createDataFrame(rows_c, "sample_id string, barcode string, max_mito int, cell_pass boolean")
    got = {r["sample_id"]: r["threshold"] for r in best_threshold(fr_df, ca_df).collect()}
    assert got == expected


def test_degenerate_fractions_give_no_pass(spark):
    fr = spark.createDataFrame(
        [("S", "a", 20, 0.0), ("S", "b", 20, 0.0)], "sample_id string, barcode string, max_mito int, consensus_fraction double"
    )
    ca = spark.createDataFrame([("S", "a", 20, True), ("S", "b", 20, False)], "sample_id string, barcode string, max_mito int, cell_pass boolean")
    out = consensus_call(fr, best_threshold(fr, ca)).collect()
    assert all(not r["consensus_pass"] for r in out)
    assert all(r["degenerate"] for r in out)


def test_cluster_vote_is_at_least_min_frac(spark):
    calls = spark.createDataFrame(
        [("S", "a", 20, True), ("S", "b", 20, False), ("S", "c", 20, False), ("S", "d", 20, True), ("S", "e", 20, True)],
        "sample_id string, barcode string, max_mito int, cell_pass boolean",
    )
    clusters = spark.createDataFrame(
        [("S", 0.2, "a", "a"), ("S", 0.2, "b", "a"), ("S", 0.2, "c", "c"), ("S", 0.2, "d", "c"), ("S", 0.2, "e", "e")],
        "sample_id string, resolution double, node string, cluster_id string",
    )
    got = {r["barcode"]: r["cluster_pass"] for r in cluster_vote(calls, clusters).collect()}
    # cluster a: 1 of 2 pass (exactly 0.5 passes); cluster c: 1 of 2; cluster e: 1 of 1
    assert got == {"a": True, "b": True, "c": True, "d": True, "e": True}
    got_strict = {r["barcode"]: r["cluster_pass"] for r in cluster_vote(calls, clusters, 0.6).collect()}
    assert got_strict == {"a": False, "b": False, "c": False, "d": False, "e": True}


def test_tiers_propagate_and_pick_strictest_cap(spark):
    rows = [
        ("S", "a", 20, True), ("S", "a", 50, False), ("S", "a", 80, False),
        ("S", "b", 20, False), ("S", "b", 50, False), ("S", "b", 80, True),
        ("S", "c", 20, False), ("S", "c", 50, False), ("S", "c", 80, False),
    ]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, max_mito int, ok boolean")
    prop = {(r["barcode"], r["max_mito"]): r["ok"] for r in propagate_tiers(df, "ok").collect()}
    assert prop[("a", 50)] and prop[("a", 80)] and not prop[("b", 50)]
    tiers = {r["barcode"]: r["tier"] for r in strictest_tier(df, "ok").collect()}
    assert tiers == {"a": 20, "b": 80, "c": 100}


def test_call_cells_bounds_are_inclusive_and_null_fails(spark):
    cells = spark.createDataFrame(
        [("S", "a", 100.0, 5.0), ("S", "b", 99.0, 5.0), ("S", "c", 150.0, None), ("T", "d", 1.0, 1.0)],
        "sample_id string, barcode string, n_counts double, percent_mito double",
    )
    ranges = spark.createDataFrame(
        [("S", 20, "n_counts", 100.0, None), ("S", 20, "percent_mito", None, 5.0)],
        "sample_id string, max_mito int, metric string, low double, high double",
    )
    got = {r["barcode"]: r["cell_pass"] for r in call_cells(cells, ranges).collect()}
    # sample T has no ranges, so nothing speaks against its cell
    assert got == {"a": True, "b": False, "c": False, "d": True}
