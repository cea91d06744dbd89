"""Learned pass ranges: rule expansion, per-group Gaussian mixtures and bounds.

For every sample, mito cap and ruled metric the job fits a one-dimensional
Gaussian mixture to the cells' values (``log1p`` of them on the ``log``
scale) that lie within the prior bounds, and turns the fit into a pass range:

1. Spark reduces each group to a histogram of at most ``bins`` rows with a
   grouped aggregate (map-side partial counts, so a sample holding a third of
   all cells still shuffles one small row per bin and partition).
2. ``applyInPandas`` fits the mixture by weighted EM on those bins (one to
   ``max_components`` components, chosen by BIC, started from weighted
   quantiles) and finds where the density falls below ``density_cutoff``
   times its peak on either side of the mode (``inner``: the crossing
   nearest the mode; ``outer``: the furthest point still above it).
3. The crossings are mapped back with ``expm1`` on the log scale. ``side``
   says which ends are learned; the other end is open. The prior bounds are
   used instead when there is no crossing, or when the learned range passes
   fewer than ``min_pass_rate`` of the group's cells, which Spark counts
   exactly against the cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellqc.operators.cutoffs import long_metrics, within
from cellqc.session import ship_package

MITO_CAPS = (20, 50, 80)

# Built-in range priors per preparation type: metric, min, max, scale, side,
# min_pass_rate. A null max on percent_mito is replaced by the mito cap.
DEFAULT_PRIORS = {
    "cell": [
        ("n_counts", 1000.0, None, "log", "min_only", 0.1),
        ("n_genes", 100.0, None, "log", "min_only", 0.1),
        ("percent_mito", 0.1, None, "log", "max_only", 0.1),
        ("percent_spliced", 50.0, 97.5, "log", "both", 0.1),
    ],
    "nuclei": [
        ("n_counts", 300.0, None, "log", "min_only", 0.1),
        ("n_genes", 100.0, None, "log", "min_only", 0.1),
        ("percent_mito", 0.1, None, "log", "max_only", 0.1),
        ("percent_spliced", 0.01, 100.0, "log", "max_only", 0.1),
    ],
}

RULE_SCHEMA = T.StructType(
    [
        T.StructField("prep", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("min_pass_rate", T.DoubleType()),
        T.StructField("metric_order", T.IntegerType()),
    ]
)


def default_priors(spark) -> DataFrame:
    rows = [
        (prep, m, lo, hi, scale, side, rate, i)
        for prep, rules in DEFAULT_PRIORS.items()
        for i, (m, lo, hi, scale, side, rate) in enumerate(rules)
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def custom_priors(priors: DataFrame, rule_sets: dict[str, str]) -> DataFrame:
    """Typed priors (see ``read_qc_priors``) mapped to preparation types by rule-set name."""
    mapping = F.create_map(*[x for prep, rs in rule_sets.items() for x in (F.lit(rs), F.lit(prep))])
    metric_rank = F.dense_rank().over(Window.partitionBy("rule_set").orderBy("metric"))
    return (
        priors.withColumn("prep", mapping[F.col("rule_set")])
        .filter(F.col("prep").isNotNull())
        .select(
            "prep",
            "metric",
            F.col("min_value").cast("double"),
            F.col("max_value").cast("double"),
            "scale",
            "side",
            F.col("min_pass_rate").cast("double"),
            (metric_rank - 1).cast("int").alias("metric_order"),
        )
    )


def resolve_rules(
    samples: DataFrame,
    priors: DataFrame,
    caps: tuple[int, ...] = MITO_CAPS,
    cap_overrides_mito: bool = True,
) -> DataFrame:
    """Rules per sample and mito cap: ``(sample_id, max_mito, metric, min_value, max_value, ...)``.

    ``samples`` has ``sample_id``, ``prep`` and ``has_velocity``; ``priors`` is
    keyed by ``prep``. With ``cap_overrides_mito`` the cap replaces the
    ``percent_mito`` maximum; otherwise a missing maximum becomes the cap.
    ``percent_spliced`` is dropped for samples without velocity layers. The
    caps are a literal array exploded per sample, not a join.
    """
    s = samples.select("sample_id", "prep", "has_velocity").withColumn(
        "max_mito", F.explode(F.array(*[F.lit(int(c)) for c in caps]))
    )
    r = s.join(F.broadcast(priors), "prep").filter(
        (F.col("metric") != F.lit("percent_spliced")) | F.col("has_velocity")
    )
    is_mito = F.col("metric") == F.lit("percent_mito")
    cap = F.col("max_mito").cast("double")
    new_max = F.when(is_mito & F.lit(cap_overrides_mito), cap).otherwise(
        F.when(is_mito, F.coalesce("max_value", cap)).otherwise(F.col("max_value"))
    )
    return r.select(
        "sample_id",
        "max_mito",
        "metric",
        "metric_order",
        "min_value",
        new_max.alias("max_value"),
        "scale",
        "side",
        "min_pass_rate",
    )


def _transform(value: Column, scale: Column) -> Column:
    return F.when(scale == F.lit("log"), F.log1p(value)).otherwise(value)


def back(c: Column) -> Column:
    """Map a fitted value back to the metric's own scale."""
    return F.when(F.col("scale") == F.lit("log"), F.expm1(c)).otherwise(c)


FIT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("max_mito", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("n_components", T.IntegerType()),
        T.StructField("fit_low", T.DoubleType()),
        T.StructField("fit_high", T.DoubleType()),
    ]
)


def _normal_pdf(x, mu, sd):
    return np.exp(-0.5 * ((x - mu) / sd) ** 2) / (sd * np.sqrt(2 * np.pi))


def fit_weighted_mixture(x: np.ndarray, w: np.ndarray, k: int, iters: int = 200):
    """Weighted EM for a 1-D Gaussian mixture of ``k`` components on binned values."""
    total = w.sum()
    order = np.argsort(x)
    cw = np.cumsum(w[order]) / total
    qs = (np.arange(k) + 0.5) / k
    mu = np.array([x[order][min(np.searchsorted(cw, q), len(x) - 1)] for q in qs], dtype=float)
    spread = np.sqrt(max(np.average((x - np.average(x, weights=w)) ** 2, weights=w), 1e-12))
    floor = max(spread * 1e-3, 1e-6)
    sd = np.full(k, max(spread / k, floor))
    pi = np.full(k, 1.0 / k)
    loglik = -np.inf
    for _ in range(iters):
        dens = pi[None, :] * _normal_pdf(x[:, None], mu[None, :], sd[None, :]) + 1e-300
        tot = dens.sum(axis=1)
        resp = dens / tot[:, None]
        new_ll = float((w * np.log(tot)).sum())
        rw = resp * w[:, None]
        nk = rw.sum(axis=0) + 1e-12
        pi = nk / total
        mu = (rw * x[:, None]).sum(axis=0) / nk
        sd = np.sqrt(np.maximum((rw * (x[:, None] - mu[None, :]) ** 2).sum(axis=0) / nk, floor**2))
        if abs(new_ll - loglik) < 1e-8 * max(1.0, abs(new_ll)):
            loglik = new_ll
            break
        loglik = new_ll
    return pi, mu, sd, loglik


def _fit_groups(max_components: int, density_cutoff: float, cutoff: str, grid: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        x = pdf["center"].to_numpy(dtype=float)
        w = pdf["n"].to_numpy(dtype=float)
        lo, hi = float(first["lo"]), float(first["hi"])
        n = w.sum()
        out = {"sample_id": first["sample_id"], "max_mito": int(first["max_mito"]), "metric": first["metric"]}
        if n < 2 or hi <= lo:
            return pd.DataFrame([{**out, "n_components": 0, "fit_low": None, "fit_high": None}])
        best = None
        for k in range(1, min(max_components, len(x)) + 1):
            pi, mu, sd, ll = fit_weighted_mixture(x, w, k)
            bic = -2 * ll + (3 * k - 1) * np.log(n)
            if best is None or bic < best[0] - 1e-9:
                best = (bic, k, pi, mu, sd)
        _, k, pi, mu, sd = best
        g = np.linspace(lo, hi, grid)
        dens = (pi[None, :] * _normal_pdf(g[:, None], mu[None, :], sd[None, :])).sum(axis=1)
        mode = int(np.argmax(dens))
        above = dens >= density_cutoff * dens[mode]
        below_idx = np.where(~above[:mode])[0]
        above_idx = np.where(~above[mode:])[0] + mode
        if cutoff == "outer":
            ok = np.where(above)[0]
            low = float(g[ok[0]]) if ok[0] > 0 else None
            high = float(g[ok[-1]]) if ok[-1] < grid - 1 else None
        else:
            low = float(g[below_idx[-1] + 1]) if len(below_idx) else None
            high = float(g[above_idx[0] - 1]) if len(above_idx) else None
        return pd.DataFrame([{**out, "n_components": int(k), "fit_low": low, "fit_high": high}])

    return fit


def learn_ranges(
    cells: DataFrame,
    rules: DataFrame,
    bins: int = 500,
    max_components: int = 10,
    density_cutoff: float = 0.05,
    cutoff: str = "inner",
    grid: int = 1000,
) -> DataFrame:
    """Learned ``low``/``high`` per sample, mito cap and metric.

    ``cells`` has ``sample_id``, ``barcode`` and the metric columns; ``rules``
    comes from :func:`resolve_rules`. Columns: the rule columns plus
    ``n_components``, ``learned_low``, ``learned_high``, ``learned_pass_rate``,
    ``used_prior``, ``low`` and ``high`` (the bounds to apply).
    """
    metrics = [r for r in cells.columns if r not in ("sample_id", "barcode")]
    long = long_metrics(cells, metrics)
    keyed = long.join(F.broadcast(rules), ["sample_id", "metric"])
    t = _transform(F.col("value"), F.col("scale"))
    tmin = _transform(F.col("min_value"), F.col("scale"))
    tmax = _transform(F.col("max_value"), F.col("scale"))
    inside = keyed.select(
        "sample_id", "max_mito", "metric", t.alias("t"), tmin.alias("tmin"), tmax.alias("tmax")
    ).filter(
        F.col("t").isNotNull()
        & (F.col("tmin").isNull() | (F.col("t") >= F.col("tmin")))
        & (F.col("tmax").isNull() | (F.col("t") <= F.col("tmax")))
    )
    gkey = ["sample_id", "max_mito", "metric"]
    span = inside.groupBy(*gkey).agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(width > 0, F.least(F.floor((F.col("t") - F.col("lo")) / width), F.lit(bins - 1))).otherwise(F.lit(0))
    hist = (
        inside.join(span, gkey)
        .withColumn("bin", b.cast("int"))
        .groupBy(*gkey, "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn(
            "center",
            F.when(width > 0, F.col("lo") + (F.col("bin") + F.lit(0.5)) * width).otherwise(F.col("lo")),
        )
    )
    ship_package(hist.sparkSession)
    fits = hist.groupBy(*gkey).applyInPandas(_fit_groups(max_components, density_cutoff, cutoff, grid), FIT_SCHEMA)
    side = F.col("side")
    learned = rules.join(fits, gkey, "left").select(
        *rules.columns,
        F.coalesce("n_components", F.lit(0)).alias("n_components"),
        F.when(side.isin("min_only", "both"), back(F.col("fit_low"))).alias("learned_low"),
        F.when(side.isin("max_only", "both"), back(F.col("fit_high"))).alias("learned_high"),
        (
            (side.isin("min_only", "both") & F.col("fit_low").isNull())
            | (side.isin("max_only", "both") & F.col("fit_high").isNull())
        ).alias("no_crossing"),
    )
    # exact pass rate of the learned range over the group's cells
    rate = (
        long.join(F.broadcast(learned.select(*gkey, "learned_low", "learned_high")), ["sample_id", "metric"])
        .groupBy(*gkey)
        .agg(
            F.avg(within(F.col("value"), F.col("learned_low"), F.col("learned_high")).cast("double")).alias(
                "learned_pass_rate"
            )
        )
    )
    out = learned.join(rate, gkey, "left")
    use_prior = F.coalesce(
        F.col("no_crossing") | (F.col("learned_pass_rate") < F.col("min_pass_rate")), F.lit(True)
    )
    return out.select(
        *rules.columns,
        "n_components",
        "learned_low",
        "learned_high",
        "learned_pass_rate",
        use_prior.alias("used_prior"),
        F.when(use_prior & side.isin("min_only", "both"), F.col("min_value"))
        .when(~use_prior & side.isin("min_only", "both"), F.col("learned_low"))
        .alias("low"),
        F.when(use_prior & side.isin("max_only", "both"), F.col("max_value"))
        .when(~use_prior & side.isin("max_only", "both"), F.col("learned_high"))
        .alias("high"),
    )
