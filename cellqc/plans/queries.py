"""Gather-stage jobs and the tables derived directly from the gathered data.

Every job takes a session and the folder of input tables and returns a lazy
DataFrame; nothing is collected except small validation results. Checks that a
job "must fail" on raise before any large work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellqc.functions import cell_id
from cellqc.operators.audit import entry_quality, late_entries, sample_metadata
from cellqc.operators.audit import metadata_audit as metadata_audit_table
from cellqc.operators.cutoffs import apply_cutoffs, default_pass, threshold_report
from cellqc.operators.features import (
    gene_set_flags as gene_set_flag_table,
    pooled_feature_stats,
    shared_features,
    unique_symbols,
)
from cellqc.operators.gather import Gathered, gather, select_barcodes
from cellqc.operators.metrics import (
    CELL_METRIC_COLUMNS,
    cell_metrics,
    feature_totals as feature_total_table,
    normalize_log1p,
    percent_top,
)
from cellqc.operators.pooled import pooled_counts
from cellqc.operators.species import keep_genome_cells, species_report
from cellqc.operators.summary import approx_quantiles, metric_density as density_table
from cellqc.operators.summary import pass_histogram as histogram_table
from cellqc.operators.summary import sample_summary
from cellqc.session import cut_lineage
from cellqc.sources.rules import read_cutoffs, read_gene_sets as gene_set_table
from cellqc.sources.rules import read_qc_priors as prior_table
from cellqc.sources.sheet import read_sample_sheet as sheet_table
from cellqc.sources.sheet import validate_sample_sheet
from cellqc.sources.tables import Inputs


def gathered(inp: Inputs, validate: bool = True, store: bool = False) -> Gathered:
    """Gather the run in ``inp`` (fails on a listed sample without gene entries)."""
    return gather(inp.sample_sheet, inp.barcode_lists, inp.matrix_entries, validate=validate, store=store)


def stored(inp: Inputs) -> Gathered:
    """The gathered run as tables in the shared folder, for jobs that read the counts more than once."""
    g = gathered(inp, store=True)
    return Gathered(g.samples, g.cells, cut_lineage(g.counts))


def metrics_of(inp: Inputs, g: Gathered) -> DataFrame:
    return cell_metrics(g.counts, g.cells, g.samples, inp.feature_lists)


def passes_of(metrics: DataFrame) -> DataFrame:
    return metrics.select("sample_id", "barcode", default_pass(metrics).alias("passed"))


def gather_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed sample's layered counts over its called cells (one long table)."""
    g = gathered(Inputs(spark, folder))
    return g.counts.select("sample_id", "barcode", "gene_id", "x", "raw", "spliced", "unspliced", "ambiguous")


def cell_qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """QC metrics of every gathered cell, cells without entries included."""
    inp = Inputs(spark, folder)
    return metrics_of(inp, gathered(inp)).select(*CELL_METRIC_COLUMNS)


def default_qc_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Default filter flag per cell: >= 1000 counts, >= 200 genes, mito share < 20."""
    inp = Inputs(spark, folder)
    return passes_of(metrics_of(inp, gathered(inp)))


def sample_pass_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: cells passing the default filter and the failed / empty / oversized flags."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    return sample_summary(passes_of(metrics_of(inp, g)), g.samples)


def percent_top_genes(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Share of each cell's counts in its ``n`` highest-count genes."""
    g = gathered(Inputs(spark, folder))
    return percent_top(g.counts, g.cells, n)


def feature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, listed gene and layer: total counts and expressing cells."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    listed = inp.feature_lists.join(g.samples.select("sample_id"), "sample_id", "left_semi")
    return feature_total_table(g.counts, g.samples, listed)


def normalized_expression(spark: SparkSession, folder: str, target: float = 1e4) -> DataFrame:
    """Depth-normalised log expression of every non-zero count."""
    g = gathered(Inputs(spark, folder))
    return normalize_log1p(g.counts, target)


def cell_id_export(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled cell ids ``<barcode>-<sample_id>`` of every gathered cell."""
    g = gathered(Inputs(spark, folder), validate=False)
    return g.cells.select("sample_id", "barcode", cell_id("barcode", "sample_id").alias("cell_id"))


def barcode_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Cell barcodes of denoised samples under the aligner and the denoiser selection modes."""
    return select_barcodes(Inputs(spark, folder).barcode_lists)


def read_sample_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sample sheet (fails on differing listings or an unknown prep)."""
    return sheet_table(Inputs(spark, folder).sample_sheet)


def sample_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found on the sample sheet, one row per sample and problem."""
    inp = Inputs(spark, folder)
    return validate_sample_sheet(inp.sample_sheet, inp.matrix_entries)


def read_qc_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Typed range priors (fails on bound text that is neither open nor a number)."""
    return prior_table(Inputs(spark, folder).qc_priors)


def read_gene_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean symbols per gene set."""
    return gene_set_table(Inputs(spark, folder).gene_sets)


def gene_set_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-cycle, immunoglobulin and T-cell receptor flags of every listed symbol."""
    inp = Inputs(spark, folder)
    return gene_set_flag_table(inp.feature_lists, inp.gene_sets)


def unique_gene_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample pooling names: genome prefix stripped, repeats numbered in file order."""
    return unique_symbols(Inputs(spark, folder).feature_lists)


def coverage_gate(spark: SparkSession, folder: str, min_frac: float = 0.2) -> DataFrame:
    """Whether doublet scoring runs per sample: enough listed genes must have counts."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    return coverage_table(g, inp.feature_lists, min_frac)


def coverage_table(g: Gathered, features: DataFrame, min_frac: float = 0.2) -> DataFrame:
    listed = features.select("sample_id", "gene_id").distinct()
    n_listed = listed.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_genes_listed"))
    positive = (
        g.counts.groupBy("sample_id", "gene_id")
        .agg(F.sum("x").alias("total"))
        .filter(F.col("total") > 0)
        .join(listed, ["sample_id", "gene_id"], "left_semi")
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n_genes_positive"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        g.samples.select("sample_id")
        .join(n_listed, "sample_id", "left")
        .join(positive, "sample_id", "left")
        .select(
            "sample_id",
            F.coalesce("n_genes_listed", zero).alias("n_genes_listed"),
            F.coalesce("n_genes_positive", zero).alias("n_genes_positive"),
        )
        .withColumn(
            "scored",
            F.col("n_genes_positive").cast("double") >= F.lit(float(min_frac)) * F.col("n_genes_listed"),
        )
    )


def cutoff_pass_report(spark: SparkSession, folder: str, cutoff_set: str = "strict") -> DataFrame:
    """Per sample and cutoff metric: bounds, passing cells, total and pass rate, plus all metrics."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    metrics = metrics_of(inp, g).select(*CELL_METRIC_COLUMNS)
    totals = (
        g.samples.select("sample_id")
        .join(metrics.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_total")), "sample_id", "left")
        .select("sample_id", F.coalesce("n_total", F.lit(0).cast("bigint")).alias("n_total"))
    )
    rules = read_cutoffs(inp.fixed_cutoffs, cutoff_set)
    ranges = g.samples.select("sample_id", F.lit(cutoff_set).alias("cutoff_set")).join(
        F.broadcast(rules), "cutoff_set"
    )
    report = threshold_report(metrics, ranges, totals)
    return report.select("sample_id", "metric", "low", "high", "n_pass", "n_total", "pass_rate")


def metric_density(spark: SparkSession, folder: str) -> DataFrame:
    """2-D bins of log counts against mito share per sample with default-pass share."""
    inp = Inputs(spark, folder)
    m = metrics_of(inp, gathered(inp))
    return density_table(m, passes_of(m))


def pass_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Histogram over samples of log10(1 + passing cells)."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    return histogram_table(sample_summary(passes_of(metrics_of(inp, g)), g.samples), bins)


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of counts, genes and mito share per sample."""
    inp = Inputs(spark, folder)
    return approx_quantiles(metrics_of(inp, gathered(inp)))


def metadata_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose metadata key is repeated, missing or not on the sheet."""
    inp = Inputs(spark, folder)
    return metadata_audit_table(inp.sample_sheet, inp.sample_meta)


def entry_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: repeats, stored zeros, unknown genes and off-list droplets among the entries."""
    inp = Inputs(spark, folder)
    return entry_quality(inp.matrix_entries, inp.feature_lists, inp.barcode_lists, inp.sample_sheet)


def late_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample and layer: entries loaded more than a day after the first, and the longest delay."""
    return late_entries(Inputs(spark, folder).matrix_entries)


def species_filter(spark: SparkSession, folder: str, genome: str = "GRCh38") -> DataFrame:
    """Per mixed-species sample: cells and genes of the chosen genome that remain."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    return species_report(g.samples, g.cells, g.counts, inp.feature_lists, inp.species_calls, genome)


def manual_qc_subset(
    spark: SparkSession, folder: str, cutoff_set: str = "strict", genome: str = "GRCh38"
) -> DataFrame:
    """Subset mode: metrics, species filter, fixed cutoffs and per-sample metadata."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    metrics = metrics_of(inp, g).join(g.cells.select("sample_id", "barcode", "barcode_listed"), ["sample_id", "barcode"])
    kept = keep_genome_cells(metrics, inp.species_calls, genome)
    passed = apply_cutoffs(kept, read_cutoffs(inp.fixed_cutoffs, cutoff_set))
    meta = sample_metadata(inp.sample_meta)
    return passed.join(meta, "sample_id", "left").select(
        "sample_id", "barcode", "n_counts", "n_genes", "percent_mito", "percent_hb", "donor_id", "tissue"
    )


def pool_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled per-gene totals on the gene axis shared by every pooled sample."""
    inp = Inputs(spark, folder)
    g = gathered(inp)
    axis = shared_features(inp.feature_lists, g.samples)
    return pooled_feature_stats(pooled_counts(g.counts, inp.feature_lists, axis), axis)
