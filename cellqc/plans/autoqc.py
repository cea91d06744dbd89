"""Automatic QC jobs: metric space, graph clusters, learned ranges and the three modes.

The chain per run (all samples at once):

1. cell metrics plus ``percent_top_50`` (one aggregate over the counts);
2. per-sample PCA of the z-scored QC metrics (the metric space);
3. exact 10-nearest neighbours within each sample, symmetrised with
   shared-neighbour weights;
4. modularity clusters at one resolution (original mode) or at 0.1 to 1.0
   (consensus modes), resolution being a key column;
5. learned ranges per sample, mito cap and metric; cell calls; cluster votes;
   consensus fractions and thresholds; tiers.

Clusters are computed once per job and cut from their lineage in the shared
checkpoint folder, so the caps and modes reuse them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellqc.operators.clustering import QC_RESOLUTIONS, modularity_clusters
from cellqc.operators.consensus import (
    best_matching_resolution,
    best_threshold,
    call_cells,
    cluster_profile,
    cluster_vote,
    consensus_call,
    consensus_fraction,
    failure_overlap as overlap_table,
    propagate_tiers,
    strictest_tier as tier_table,
)
from cellqc.operators.cutoffs import threshold_report
from cellqc.operators.gather import Gathered
from cellqc.operators.knn import knn, shared_neighbour_graph
from cellqc.operators.linalg import pca_scores
from cellqc.operators.metrics import percent_top
from cellqc.operators.mixture import MITO_CAPS, custom_priors, default_priors, learn_ranges, resolve_rules
from cellqc.plans.queries import metrics_of, stored
from cellqc.session import cut_lineage
from cellqc.sources.rules import read_qc_priors
from cellqc.sources.tables import Inputs

# The QC metric space: the columns the per-sample PCA and clustering use.
QC_SPACE = (
    "log1p_n_counts",
    "log1p_n_genes",
    "percent_mito",
    "percent_ribo",
    "percent_hb",
    "percent_top_50",
    "percent_soup",
    "percent_spliced",
)

# Rule sets of the priors table used for each preparation type.
RULE_SETS = {"cell": "gut_cell", "nuclei": "gut_nuclei"}

SINGLE_RESOLUTION = (0.2,)
CONSENSUS_FLOOR = 0.9


@dataclass
class QCRun:
    """Shared intermediate tables of one automatic QC run."""

    inputs: Inputs
    data: Gathered
    metrics: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str, data: Gathered | None = None) -> QCRun:
        """A run over ``folder``, on stored gathered data if given."""
        inp = Inputs(spark, folder)
        g = data or stored(inp)
        m = metrics_of(inp, g).join(percent_top(g.counts, g.cells, 50), ["sample_id", "barcode"])
        return cls(inp, g, cut_lineage(m))

    def priors(self, custom: bool = True) -> DataFrame:
        if custom:
            return custom_priors(read_qc_priors(self.inputs.qc_priors), RULE_SETS)
        return default_priors(self.inputs.spark)

    def vectors(self) -> DataFrame:
        return pca_scores(self.metrics.select("sample_id", "barcode", *QC_SPACE), list(QC_SPACE))

    def neighbours(self, k: int = 10) -> DataFrame:
        return knn(self.vectors().select("sample_id", "barcode", "vec"), k=k)

    def graph(self, k: int = 10) -> DataFrame:
        return cut_lineage(shared_neighbour_graph(self.neighbours(k)))

    def clusters(self, resolutions: tuple[float, ...]) -> DataFrame:
        return cut_lineage(modularity_clusters(self.graph(), resolutions=resolutions))

    def ranges(self, caps: tuple[int, ...], cap_overrides_mito: bool = True, custom: bool = True) -> DataFrame:
        rules = resolve_rules(self.data.samples, self.priors(custom), caps, cap_overrides_mito)
        ruled = self.metrics.select("sample_id", "barcode", "n_counts", "n_genes", "percent_mito",
                                    "percent_ribo", "percent_hb", "percent_soup", "percent_spliced")
        return cut_lineage(learn_ranges(ruled, rules))

    def calls(self, ranges: DataFrame) -> DataFrame:
        cols = [c for c in self.metrics.columns if c not in ("log1p_n_counts", "log1p_n_genes")]
        return call_cells(self.metrics.select(*cols), ranges)


def _tier_columns(df: DataFrame, flag: str, prefix: str) -> DataFrame:
    """Wide per-cap flags ``<prefix>_mito20`` ... from a long ``(cell, max_mito, flag)`` table."""
    return (
        df.groupBy("sample_id", "barcode")
        .pivot("max_mito", list(MITO_CAPS))
        .agg(F.first(flag))
        .select("sample_id", "barcode", *[F.col(str(c)).alias(f"{prefix}_mito{c}") for c in MITO_CAPS])
    )


def original_calls(run: QCRun) -> DataFrame:
    """Original mode, long: ``(cell, max_mito, cell_pass, cluster_id, cluster_pass)``."""
    ranges = run.ranges(MITO_CAPS)
    calls = run.calls(ranges)
    votes = cluster_vote(calls, run.clusters(SINGLE_RESOLUTION))
    return calls.join(votes.drop("cell_pass"), ["sample_id", "barcode", "max_mito"], "left")


def auto_qc_original(run: QCRun) -> DataFrame:
    long = cut_lineage(original_calls(run))
    tiers = tier_table(long, "cluster_pass", "good_qc_cluster")
    wide = _tier_columns(long, "cluster_pass", "good_qc_cluster").join(
        _tier_columns(long, "cell_pass", "good_qc_cell"), ["sample_id", "barcode"]
    )
    return (
        run.metrics.join(wide, ["sample_id", "barcode"])
        .join(tiers, ["sample_id", "barcode"])
        .withColumn("pass_auto_filter", F.col("good_qc_cluster"))
    )


def consensus_calls(run: QCRun, caps: tuple[int, ...], floor: float | None, cap_overrides_mito: bool) -> DataFrame:
    """Per cell and cap: cell call, best-match cluster vote, consensus fraction, threshold and pass."""
    ranges = run.ranges(caps, cap_overrides_mito)
    calls = cut_lineage(run.calls(ranges))
    votes = cut_lineage(cluster_vote(calls, run.clusters(QC_RESOLUTIONS)))
    frac = consensus_fraction(votes)
    thr = best_threshold(frac, calls)
    cons = consensus_call(frac, thr, floor)
    best_res = best_matching_resolution(votes, calls)
    matched = votes.join(F.broadcast(best_res), ["sample_id", "max_mito", "resolution"]).select(
        "sample_id", "barcode", "max_mito", "cluster_id", "resolution", "cluster_pass"
    )
    return (
        calls.join(matched, ["sample_id", "barcode", "max_mito"], "left")
        .join(cons, ["sample_id", "barcode", "max_mito"], "left")
        .select(
            "sample_id",
            "barcode",
            "max_mito",
            "cell_pass",
            "resolution",
            "cluster_id",
            "cluster_pass",
            "consensus_fraction",
            "threshold",
            "best_jaccard",
            "degenerate",
            F.coalesce("consensus_pass", F.lit(False)).alias("consensus_pass"),
        )
    )


def auto_qc_multires(run: QCRun) -> DataFrame:
    c = consensus_calls(run, (20,), None, cap_overrides_mito=False)
    keep = F.col("cluster_pass") | (F.col("consensus_pass") & (F.col("consensus_fraction") >= F.lit(CONSENSUS_FLOOR)))
    return run.metrics.join(c.drop("max_mito"), ["sample_id", "barcode"]).withColumn(
        "keep_multires", F.coalesce(keep, F.lit(False))
    )


def auto_qc_combined(run: QCRun) -> DataFrame:
    c = cut_lineage(consensus_calls(run, MITO_CAPS, CONSENSUS_FLOOR, cap_overrides_mito=True))
    c = propagate_tiers(c, "consensus_pass")
    wide = (
        _tier_columns(c, "cell_pass", "good_qc_cell")
        .join(_tier_columns(c, "cluster_pass", "good_qc_cluster"), ["sample_id", "barcode"])
        .join(_tier_columns(c, "consensus_fraction", "consensus_fraction"), ["sample_id", "barcode"])
        .join(_tier_columns(c, "consensus_pass", "consensus_passed_qc"), ["sample_id", "barcode"])
    )
    tiers = tier_table(c, "consensus_pass", "consensus_pass_auto_filter").join(
        tier_table(c, "cluster_pass", "good_qc_cluster"), ["sample_id", "barcode"]
    )
    return (
        run.metrics.join(wide, ["sample_id", "barcode"])
        .join(tiers, ["sample_id", "barcode"])
        .withColumn("pass_auto_filter", F.col("good_qc_cluster"))
    )


# Jobs of (spark, folder)


def metric_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample principal component scores of the z-scored QC metrics."""
    return QCRun.of(spark, folder).vectors().select("sample_id", "barcode", "vec")


def metric_knn_graph(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Symmetrised 10-NN graph in metric space with shared-neighbour weights."""
    return QCRun.of(spark, folder).graph(k)


def qc_graph_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Modularity clusters of each sample's metric graph at 0.2 and at 0.1 to 1.0."""
    res = tuple(sorted(set(SINGLE_RESOLUTION) | set(QC_RESOLUTIONS)))
    return QCRun.of(spark, folder).clusters(res).select(
        "sample_id", "resolution", F.col("node").alias("barcode"), "cluster_id"
    )


def learned_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Learned pass ranges per sample, mito cap and metric."""
    return QCRun.of(spark, folder).ranges(MITO_CAPS)


def auto_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, cap and metric: learned bounds, passing cells, total and pass rate."""
    run = QCRun.of(spark, folder)
    ranges = run.ranges(MITO_CAPS)
    cells = run.metrics.select("sample_id", "barcode", "n_counts", "n_genes", "percent_mito",
                               "percent_ribo", "percent_hb", "percent_soup", "percent_spliced")
    totals = run.metrics.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_total"))
    totals = run.data.samples.select("sample_id").join(totals, "sample_id", "left").select(
        "sample_id", F.coalesce("n_total", F.lit(0).cast("bigint")).alias("n_total")
    )
    rep = threshold_report(cells, ranges.select("sample_id", "max_mito", "metric", "metric_order", "low", "high"),
                           totals, keys=("sample_id", "max_mito"))
    return rep.select("sample_id", "max_mito", "metric", "low", "high", "n_pass", "n_total", "pass_rate")


def cluster_consensus_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell and cap: cell call, cluster vote, consensus fraction, threshold and pass."""
    return consensus_calls(QCRun.of(spark, folder), MITO_CAPS, None, cap_overrides_mito=True)


def qc_auto_original(spark: SparkSession, folder: str) -> DataFrame:
    """Original mode: learned ranges, one clustering, cluster votes at caps 20, 50, 80."""
    return auto_qc_original(QCRun.of(spark, folder))


def qc_auto_multires(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-resolution mode: consensus fraction, best threshold and rescue at cap 20."""
    return auto_qc_multires(QCRun.of(spark, folder))


def qc_auto_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Combined mode: consensus per cap with a floor of 0.9 and tiers propagated."""
    return auto_qc_combined(QCRun.of(spark, folder))


def strictest_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell: the strictest cap among 20, 50, 80 whose cluster vote passes, else 100."""
    long = original_calls(QCRun.of(spark, folder))
    return tier_table(long, "cluster_pass", "tier")


def failure_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-region sizes of cell, cluster and consensus failures per sample and cap."""
    c = consensus_calls(QCRun.of(spark, folder), MITO_CAPS, None, cap_overrides_mito=True)
    return overlap_table(c)


def cluster_metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of each QC metric per QC cluster (resolution 0.2)."""
    run = QCRun.of(spark, folder)
    return cluster_profile(run.metrics, run.clusters(SINGLE_RESOLUTION), list(QC_SPACE))
