"""Automatic QC jobs end to end on the smallest tables: shapes, tiers and mode rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellqc.plans.autoqc import QCRun, auto_qc_combined, auto_qc_multires, auto_qc_original


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return QCRun.of(spark, sf0001)


def test_original_mode_tiers(run):
    df = auto_qc_original(run).toPandas()
    assert len(df) == run.data.cells.count()
    assert not df.duplicated(["sample_id", "barcode"]).any()
    assert set(df["good_qc_cluster"]) <= {20, 50, 80, 100}
    assert (df["pass_auto_filter"] == df["good_qc_cluster"]).all()
    # the tier is the strictest cap whose cluster vote passes
    for cap in (20, 50, 80):
        passing = df[f"good_qc_cluster_mito{cap}"].fillna(False).astype(bool)
        assert (df.loc[passing, "good_qc_cluster"] <= cap).all()


def test_multires_rescue_rule(run):
    df = auto_qc_multires(run).toPandas()
    cluster = df["cluster_pass"].fillna(False).astype(bool)
    rescue = df["consensus_pass"].astype(bool) & (df["consensus_fraction"] >= 0.9)
    assert (df["keep_multires"].astype(bool) == (cluster | rescue)).all()
    assert df["consensus_fraction"].between(0, 1).all()


def test_combined_mode_passes_are_monotone_in_the_cap(run):
    df = auto_qc_combined(run).toPandas()
    p20, p50, p80 = (df[f"consensus_passed_qc_mito{c}"].astype(bool) for c in (20, 50, 80))
    assert (~p20 | p50).all() and (~p50 | p80).all()
    # the floor of 0.9 holds wherever a pass was not propagated from a stricter cap
    assert (~p20 | (df["consensus_fraction_mito20"] >= 0.9)).all()
    assert set(df["consensus_pass_auto_filter"]) <= {20, 50, 80, 100}
