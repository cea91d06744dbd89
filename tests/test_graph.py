"""Nearest neighbours against brute force, and modularity clusters on planted groups."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

import pytest

from cellqc.operators import clustering
from cellqc.operators import knn as neighbours
from cellqc.operators.clustering import modularity_clusters
from cellqc.operators.knn import knn, shared_neighbour_graph


def test_knn_is_exact(spark):
    rng = np.random.default_rng(4)
    rows = []
    pts = {}
    for s, n in (("A", 300), ("B", 40), ("C", 5)):
        x = rng.normal(size=(n, 3)) * np.array([3.0, 1.0, 0.5])
        if s == "A":
            x[:20] += 25.0  # a far-away clump makes the grid search widen
        pts[s] = x
        rows += [(s, f"{s}{i:03d}", [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, vec array<double>")
    got = {}
    for r in knn(df, k=10).collect():
        got.setdefault((r["sample_id"], r["src"]), []).append((r["rank"], r["dst"]))
    for s, x in pts.items():
        d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
        for i in range(len(x)):
            order = sorted((d[i, j], f"{s}{j:03d}") for j in range(len(x)) if j != i)[: min(10, len(x) - 1)]
            mine = [b for _, b in sorted(got[(s, f"{s}{i:03d}")])]
            assert mine == [b for _, b in order]


def test_knn_is_exact_for_thousands_of_points_and_many_equal_ones(spark):
    rng = np.random.default_rng(8)
    n, k = 4000, 10
    x = rng.normal(size=(n, 15))
    x[:200] = x[0]  # more equal distances than there are places
    df = spark.createDataFrame(pd.DataFrame({"sample_id": "S", "barcode": np.arange(n), "vec": list(x)}))
    got = knn(df, k=k).toPandas().sort_values(["src", "rank"])["dst"].to_numpy().reshape(n, k)
    for i in [*range(0, 200, 20), *range(200, n, 100)]:
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        assert got[i].tolist() == np.argsort(d, kind="stable")[:k].tolist()


def test_knn_is_exact_for_groups_of_a_few_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 500)
    rng = np.random.default_rng(9)
    n, k = 2400, 15
    x = rng.normal(size=(n, 20))
    df = spark.createDataFrame(pd.DataFrame({"sample_id": "S", "barcode": np.arange(n), "vec": list(x)}))
    got = knn(df, k=k).toPandas().sort_values(["src", "rank"])["dst"].to_numpy().reshape(n, k)
    squares = (x**2).sum(1)
    distances = squares[:, None] + squares - 2 * x @ x.T
    np.fill_diagonal(distances, np.inf)
    assert (got == np.argsort(distances, axis=1)[:, :k]).all()


def test_knn_finds_nearly_all_neighbours_of_groups_with_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 1000)
    rng = np.random.default_rng(6)
    n, k = 6000, 10
    x = rng.normal(size=(n, 20)) * 0.85 ** np.arange(20)
    x[:1500] = x[0]  # one place with more points than a leaf holds
    df = spark.createDataFrame(pd.DataFrame({"sample_id": "S", "barcode": np.arange(n), "vec": list(x)}))
    got = knn(df, k=k).toPandas()
    assert (got.groupby("src").size() == k).all() and len(got) == n * k
    assert not got.duplicated(["src", "dst"]).any() and (got["src"] != got["dst"]).all()
    kth = got[got["rank"] == k].set_index("src")["distance"]
    hits = []
    for i in range(0, n, 40):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        true_kth = np.sort(d)[k - 1]
        assert kth[i] >= true_kth - 1e-9
        hits.append((got.loc[got["src"] == i, "distance"] <= true_kth + 1e-9).mean())
    assert np.mean(hits) > 0.95


@pytest.fixture(params=["in a task", "in rounds"])
def any_size(request, monkeypatch):
    """Cluster as small graphs are, then as large ones are."""
    if request.param == "in rounds":
        monkeypatch.setattr(clustering, "TASK_EDGES", 0)


def test_modularity_separates_planted_groups(spark, any_size):
    rng = np.random.default_rng(5)
    centres = np.array([[0.0, 0.0], [20.0, 0.0], [0.0, 20.0]])
    x = np.concatenate([c + rng.normal(size=(40, 2)) for c in centres])
    rows = [("S", f"c{i:03d}", [float(v) for v in x[i]]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, vec array<double>")
    edges = shared_neighbour_graph(knn(df, k=10))
    cl = {r["node"]: r["cluster_id"] for r in modularity_clusters(edges, resolutions=(0.5,)).collect()}
    labels = [cl[f"c{i:03d}"] for i in range(len(x))]
    for g in range(3):
        block = labels[g * 40 : (g + 1) * 40]
        # each planted group is mostly one cluster, and no cluster spans two groups
        top = max(set(block), key=block.count)
        assert block.count(top) >= 36
        others = labels[: g * 40] + labels[(g + 1) * 40 :]
        assert top not in others


def test_no_two_clusters_are_left_that_modularity_would_merge(spark, any_size):
    n, resolution = 40, 0.02  # a ring, whose clusters grow by a small factor in each level
    ring = [("S", f"c{i:03d}", f"c{(i + step) % n:03d}", 1.0) for i in range(n) for step in (1, n - 1)]
    edges = spark.createDataFrame(ring, "sample_id string, src string, dst string, weight double")
    got = {r["node"]: r["cluster_id"] for r in modularity_clusters(edges, resolutions=(resolution,)).collect()}
    total, between = Counter(), Counter()
    for _, a, b, w in ring:
        total[got[a]] += w
        between[got[a], got[b]] += w
    for (a, b), w in between.items():
        assert a == b or w <= resolution * total[a] * total[b] / (2 * n) + 1e-6
