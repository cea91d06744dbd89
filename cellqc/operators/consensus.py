"""Cell calls, cluster votes and consensus over clustering resolutions.

Every table is keyed by the cell plus key columns (``max_mito``,
``resolution``), so all samples, caps and resolutions are decided in the
same few aggregates and joins; nothing loops on the driver.

- :func:`call_cells`: a cell passes a cap if every ruled metric lies within
  its sample's learned range at that cap (bounds inclusive).
- :func:`cluster_vote`: a cluster is good when at least ``min_frac`` of its
  cells pass; every member inherits the verdict.
- :func:`consensus_fraction`: per cell and cap, the share of resolutions at
  which its cluster is good.
- :func:`best_threshold`: per sample and cap, the fraction threshold whose
  failures best match the cell-level failures by Jaccard index (the smallest
  threshold on ties; 0 when no index is above 0).
- :func:`consensus_call`: ``fraction >= threshold``, all false when the
  group's largest fraction is at most ``1e-9``, optionally with a floor.
- :func:`propagate_tiers` and :func:`strictest_tier`: a pass at a strict cap
  implies a pass at every looser cap; the tier is the strictest passing cap,
  else 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellqc.operators.cutoffs import long_metrics, within

CELL = ["sample_id", "barcode"]
NO_TIER = 100
DEGENERATE_EPS = 1e-9


def call_cells(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(sample_id, barcode, max_mito, cell_pass)`` from learned ``low``/``high`` ranges.

    Ranges are per ``(sample_id, max_mito, metric)``; a cell of a sample
    without any range passes vacuously.
    """
    metrics = [c for c in cells.columns if c not in CELL]
    long = long_metrics(cells, metrics)
    r = ranges.select("sample_id", "max_mito", "metric", "low", "high")
    judged = long.join(F.broadcast(r), ["sample_id", "metric"]).groupBy(*CELL, "max_mito").agg(
        F.bool_and(within(F.col("value"), F.col("low"), F.col("high"))).alias("cell_pass")
    )
    caps = r.select("max_mito").distinct()  # a few mito caps, the same for all samples
    every = cells.select(*CELL).crossJoin(F.broadcast(caps))
    return every.join(judged, [*CELL, "max_mito"], "left").select(
        *CELL, "max_mito", F.coalesce("cell_pass", F.lit(True)).alias("cell_pass")
    )


def cluster_vote(calls: DataFrame, clusters: DataFrame, min_frac: float = 0.5) -> DataFrame:
    """``(sample_id, barcode, max_mito, resolution, cluster_id, cluster_pass)``.

    ``clusters`` is ``(sample_id, resolution, node, cluster_id)`` with ``node``
    the barcode. A cluster passes when the share of passing members is at
    least ``min_frac``; the share is one grouped average joined back.
    """
    cl = clusters.select("sample_id", "resolution", F.col("node").alias("barcode"), "cluster_id")
    both = calls.join(cl, CELL)
    keys = ["sample_id", "max_mito", "resolution", "cluster_id"]
    share = both.groupBy(*keys).agg(F.avg(F.col("cell_pass").cast("double")).alias("pass_share"))
    return both.join(share, keys).select(
        *CELL,
        "max_mito",
        "resolution",
        "cluster_id",
        (F.col("pass_share") >= F.lit(float(min_frac))).alias("cluster_pass"),
    )


def consensus_fraction(votes: DataFrame) -> DataFrame:
    """Per cell and cap: the share of resolutions at which its cluster passes."""
    return votes.groupBy(*CELL, "max_mito").agg(
        F.avg(F.col("cluster_pass").cast("double")).alias("consensus_fraction")
    )


def best_threshold(fractions: DataFrame, calls: DataFrame) -> DataFrame:
    """``(sample_id, max_mito, threshold, best_jaccard, degenerate)``.

    For every distinct fraction ``t`` of a group, the Jaccard index of
    {cell fails} and {fraction < t}. Both sets grow with ``t``, so the counts
    come from one aggregate per distinct fraction and running sums over the
    sorted fractions (a window per group over at most one row per distinct
    fraction, i.e. at most the number of resolutions plus one).
    """
    g = ["sample_id", "max_mito"]
    j = fractions.join(calls, [*CELL, "max_mito"])
    per_t = j.groupBy(*g, "consensus_fraction").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("cell_pass")).alias("n_fail"),
    )
    w_before = Window.partitionBy(*g).orderBy("consensus_fraction").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tot = Window.partitionBy(*g)
    scored = per_t.select(
        *g,
        F.col("consensus_fraction").alias("t"),
        # cells with fraction < t, and failing cells among them
        F.coalesce(F.sum("n").over(w_before), F.lit(0)).alias("below"),
        F.coalesce(F.sum("n_fail").over(w_before), F.lit(0)).alias("below_fail"),
        F.sum("n_fail").over(tot).alias("fail"),
        F.max("consensus_fraction").over(tot).alias("max_fraction"),
    )
    union = F.col("fail") + F.col("below") - F.col("below_fail")
    scored = scored.withColumn(
        "jaccard",
        F.coalesce(F.try_divide(F.col("below_fail").cast("double"), union.cast("double")), F.lit(0.0)),
    )
    best = scored.groupBy(*g).agg(
        F.max_by("t", F.struct(F.col("jaccard"), -F.col("t"))).alias("t_best"),
        F.max("jaccard").alias("best_jaccard"),
        F.max("max_fraction").alias("max_fraction"),
    )
    return best.select(
        *g,
        F.when(F.col("best_jaccard") > F.lit(0.0), F.col("t_best")).otherwise(F.lit(0.0)).alias("threshold"),
        "best_jaccard",
        (F.col("max_fraction") <= F.lit(DEGENERATE_EPS)).alias("degenerate"),
    )


def consensus_call(fractions: DataFrame, thresholds: DataFrame, floor: float | None = None) -> DataFrame:
    """Adds ``consensus_pass``: ``fraction >= threshold`` (and ``>= floor``), false if degenerate."""
    j = fractions.join(F.broadcast(thresholds), ["sample_id", "max_mito"])
    ok = (F.col("consensus_fraction") >= F.col("threshold")) & ~F.col("degenerate")
    if floor is not None:
        ok = ok & (F.col("consensus_fraction") >= F.lit(float(floor)))
    return j.withColumn("consensus_pass", ok)


def best_matching_resolution(votes: DataFrame, calls: DataFrame) -> DataFrame:
    """Per sample and cap, the resolution whose cluster failures best match the cell failures.

    Jaccard of {cell fails} and {cluster fails}; ties go to the smaller
    resolution. Returns ``(sample_id, max_mito, resolution)``.
    """
    g = ["sample_id", "max_mito"]
    j = votes.join(calls, [*CELL, "max_mito"])
    both = (~F.col("cell_pass") & ~F.col("cluster_pass")).cast("int")
    either = (~F.col("cell_pass") | ~F.col("cluster_pass")).cast("int")
    per = j.groupBy(*g, "resolution").agg(
        F.coalesce(F.try_divide(F.sum(both).cast("double"), F.sum(either).cast("double")), F.lit(0.0)).alias(
            "jaccard"
        )
    )
    return per.groupBy(*g).agg(
        F.max_by("resolution", F.struct(F.col("jaccard"), -F.col("resolution"))).alias("resolution")
    )


def propagate_tiers(calls: DataFrame, flag: str) -> DataFrame:
    """A pass at a stricter cap implies a pass at every looser cap (running ``bool_or``)."""
    w = Window.partitionBy(*CELL).orderBy("max_mito").rowsBetween(Window.unboundedPreceding, 0)
    return calls.withColumn(flag, F.max(F.col(flag).cast("int")).over(w) == F.lit(1))


def strictest_tier(calls: DataFrame, flag: str, out: str = "tier") -> DataFrame:
    """Per cell: the smallest cap at which ``flag`` holds, else 100."""
    return calls.groupBy(*CELL).agg(
        F.coalesce(F.min(F.when(F.col(flag), F.col("max_mito"))), F.lit(NO_TIER)).cast("int").alias(out)
    )


def failure_overlap(calls: DataFrame) -> DataFrame:
    """Sizes of the seven regions of cell-, cluster- and consensus-level failures per sample and cap.

    ``calls`` has ``cell_pass``, ``cluster_pass`` and ``consensus_pass``. One
    grouped count over the three failure flags; the all-pass region is left
    out, so every row is one region of the three-set diagram.
    """
    f = calls.select(
        "sample_id",
        "max_mito",
        (~F.col("cell_pass")).alias("cell_fail"),
        (~F.coalesce("cluster_pass", F.lit(True))).alias("cluster_fail"),
        (~F.coalesce("consensus_pass", F.lit(True))).alias("consensus_fail"),
    )
    return (
        f.filter(F.col("cell_fail") | F.col("cluster_fail") | F.col("consensus_fail"))
        .groupBy("sample_id", "max_mito", "cell_fail", "cluster_fail", "consensus_fail")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def cluster_profile(cells: DataFrame, clusters: DataFrame, metrics: list[str]) -> DataFrame:
    """Per sample, resolution, cluster and metric: size and quartiles (the violin plot table)."""
    cl = clusters.select("sample_id", "resolution", F.col("node").alias("barcode"), "cluster_id")
    long = long_metrics(cells.select(*CELL, *metrics), metrics)
    j = long.join(cl, CELL)
    q = F.percentile_approx("value", [0.0, 0.25, 0.5, 0.75, 1.0], 10000)
    return (
        j.groupBy("sample_id", "resolution", "cluster_id", "metric")
        .agg(F.count("value").alias("n_cells"), F.avg("value").alias("mean"), q.alias("q"))
        .select(
            "sample_id",
            "resolution",
            "cluster_id",
            "metric",
            "n_cells",
            "mean",
            F.col("q")[0].alias("min"),
            F.col("q")[1].alias("q25"),
            F.col("q")[2].alias("median"),
            F.col("q")[3].alias("q75"),
            F.col("q")[4].alias("max"),
        )
    )
