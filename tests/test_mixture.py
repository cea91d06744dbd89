"""Mixture fits and learned ranges on planted values."""

from __future__ import annotations

import numpy as np

from cellqc.operators.mixture import fit_weighted_mixture, learn_ranges


def test_em_recovers_two_planted_components():
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(2.0, 0.3, 3000), rng.normal(6.0, 0.5, 7000)])
    counts, edges = np.histogram(x, bins=200)
    centers = (edges[:-1] + edges[1:]) / 2
    pi, mu, sd, _ = fit_weighted_mixture(centers, counts.astype(float), 2)
    order = np.argsort(mu)
    assert np.allclose(mu[order], [2.0, 6.0], atol=0.1)
    assert np.allclose(pi[order], [0.3, 0.7], atol=0.03)


def test_learned_low_bound_removes_planted_low_count_cells(spark):
    rng = np.random.default_rng(1)
    good = np.exp(rng.normal(8.0, 0.3, 400))
    bad = np.exp(rng.normal(5.0, 0.3, 100))
    rows = [("S", f"c{i}", float(v)) for i, v in enumerate(np.concatenate([good, bad]))]
    cells = spark.createDataFrame(rows, "sample_id string, barcode string, n_counts double")
    rules = spark.createDataFrame(
        [("S", 20, "n_counts", 0, 10.0, None, "log", "min_only", 0.1)],
        "sample_id string, max_mito int, metric string, metric_order int, min_value double, max_value double, "
        "scale string, side string, min_pass_rate double",
    )
    r = learn_ranges(cells, rules).collect()[0]
    assert not r["used_prior"]
    assert r["high"] is None
    assert bad.max() < r["low"] < good.min() * 1.5
    assert 0.7 < r["learned_pass_rate"] <= 0.8 + 1e-9
