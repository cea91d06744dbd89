"""Per-group principal components of a handful of columns (the QC metric space).

Cells stay in DataFrames. Per group (sample) the job computes means and
standard deviations, then the covariance of the z-scores: each task sums the
products of its cells by group, so a huge sample costs one row per partition in
the shuffle. Only these ``d x d`` matrices meet in a group's task. The
eigenvectors come back as a small per-group table that is joined to the cells
and applied with array expressions in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellqc.session import ship_package


def zscore_vectors(cells: DataFrame, columns: list[str], by: str = "sample_id") -> DataFrame:
    """Add ``z``: the z-scored columns as an array (per ``by`` group).

    Missing values and constant columns become 0; a column that is null for a
    whole group (a metric the group does not have) is 0 and marked unused in
    the ``used`` array of the group's statistics.
    """
    stats = cells.groupBy(by).agg(
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(columns)],
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
    )
    joined = cells.join(F.broadcast(stats), by)
    z = []
    for i, c in enumerate(columns):
        sd = F.col(f"sd_{i}")
        zi = F.when(sd > F.lit(1e-12), (F.col(c) - F.col(f"mean_{i}")) / sd)
        z.append(F.coalesce(zi, F.lit(0.0)))
    used = F.array(*[(F.col(f"n_{i}") > F.lit(0)) for i in range(len(columns))])
    keep = [c for c in cells.columns]
    return joined.select(*keep, F.array(*z).alias("z"), used.alias("used"))


def _products(by: str):
    """Per group within a task: number of cells, number of columns it has, and the summed products of its z-scores."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for cells in batches:
            for group, rows in cells.groupby(by, dropna=False, sort=False):
                z = np.stack(rows["z"])
                n, used, s = sums.get(group, (0, 0, 0.0))
                sums[group] = (n + len(z), max(used, int(rows["n_used"].max())), s + z.T @ z)
        found = [(group, n, used, s.ravel()) for group, (n, used, s) in sums.items()]
        yield pd.DataFrame(found, columns=["group", "n", "n_used", "s"])

    return run


def _eigen(d: int, n_keep_min: int, drop: int):
    def fit(parts: pd.DataFrame) -> pd.DataFrame:
        cov = np.stack(parts["s"]).sum(0).reshape(d, d) / parts["n"].sum()
        n_keep = max(n_keep_min, int(parts["n_used"].max()) - drop)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        comps = []
        for idx in order[:n_keep]:
            v = np.where(np.abs(vecs[:, idx]) < 1e-15, 0.0, vecs[:, idx])  # rounding of columns without a part in it
            # deterministic sign: the largest loading is positive
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            comps.append([float(x) for x in v])
        row = (parts["group"].iloc[0], comps, [float(vals[i]) for i in order[:n_keep]])
        return pd.DataFrame([row], columns=["group", "loadings", "variances"])

    return fit


def pca_scores(
    cells: DataFrame,
    columns: list[str],
    by: str = "sample_id",
    min_components: int = 2,
    drop_components: int = 2,
    out: str = "vec",
) -> DataFrame:
    """Per-group PCA of z-scored ``columns``; keeps ``max(2, d - 2)`` components.

    ``d`` counts the columns a group actually has. Returns ``cells`` with the
    scores as ``out`` (``array<double>``).
    """
    d = len(columns)
    zc = zscore_vectors(cells, columns, by)
    n_used = F.size(F.filter("used", lambda u: u))
    group = cells.schema[by].dataType.simpleString()
    ship_package(cells.sparkSession)
    sums = zc.select(by, "z", n_used.alias("n_used")).mapInPandas(_products(by), f"group {group}, n long, n_used int, s array<double>")
    schema = T.StructType(
        [
            T.StructField("group", cells.schema[by].dataType),
            T.StructField("loadings", T.ArrayType(T.ArrayType(T.DoubleType()))),
            T.StructField("variances", T.ArrayType(T.DoubleType())),
        ]
    )
    eig = sums.groupBy("group").applyInPandas(_eigen(d, min_components, drop_components), schema)
    eig = eig.withColumnRenamed("group", by)
    scored = zc.join(F.broadcast(eig.select(by, "loadings")), by)
    proj = F.transform(
        "loadings",
        lambda v: F.aggregate(F.zip_with(v, F.col("z"), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x),
    )
    return scored.select(*cells.columns, proj.alias(out))
