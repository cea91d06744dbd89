"""The pooled dataset: one cell-by-gene table of all samples, and summaries by cell type.

Samples name their genes differently: mixed-species samples carry a genome
prefix. Pooling renames the genes and keeps those that every sample lists, so
that a gene means the same in every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.functions import cell_id, second_token
from cellqc.operators.features import (
    gene_set_flags,
    prefixed_samples,
    shared_features,
    strip_genome_prefix,
    unique_symbols,
)
from cellqc.operators.gather import CELL_KEY, COUNT_COLUMNS

UNCERTAIN = "Uncertain"


def pooled_counts(counts: DataFrame, features: DataFrame, axis: DataFrame) -> DataFrame:
    """Layered counts under pooled gene ids, genes off the ``axis`` left out.

    Genes of a sample that get the same id add up. Velocity layers stay null for
    samples without them.
    """
    renamed = counts.join(F.broadcast(prefixed_samples(features)), "sample_id").withColumn(
        "gene_id", F.when(F.col("prefixed"), second_token("gene_id")).otherwise(F.col("gene_id"))
    )
    return (
        renamed.join(axis.select("gene_id"), "gene_id", "left_semi")
        .groupBy(*CELL_KEY, "gene_id")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    )


def with_cell_ids(pooled: DataFrame) -> DataFrame:
    """Pooled counts keyed by a cell id that is unique across samples."""
    return pooled.select(cell_id("barcode", "sample_id").alias("cell_id"), "sample_id", "gene_id", *COUNT_COLUMNS)


def pooled_genes(features: DataFrame, samples: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Every gene on the shared axis with its unique name and its gene-set flags.

    The name is the one in the first sample by id; where that sample lists a gene
    more than once, its first line counts.
    """
    first = samples.agg(F.min("sample_id").alias("sample_id"))
    listed = features.join(first, "sample_id", "left_semi")
    names = (
        strip_genome_prefix(listed)
        .select("ordinal", "gene_id")
        .join(unique_symbols(listed).select("ordinal", "gene_name"), "ordinal")
        .groupBy("gene_id")
        .agg(F.min_by("gene_name", "ordinal").alias("symbol"))
    )
    named = shared_features(features, samples).select("gene_id").join(names, "gene_id")
    return named.join(gene_set_flags(named, gene_sets), "symbol").select(
        "gene_id", F.col("symbol").alias("gene_name"), "cc", "ig", "tcr"
    )


def pseudobulk(pooled: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts summed per sample, cell label and gene; ``labels`` has one ``label`` per cell."""
    n_cells = labels.groupBy("sample_id", "label").agg(F.count(F.lit(1)).alias("n_cells"))
    return (
        pooled.filter(F.col("x") > 0)
        .join(labels.select(*CELL_KEY, "label"), list(CELL_KEY))
        .groupBy("sample_id", "label", "gene_id")
        .agg(F.sum("x").alias("umi"), F.count(F.lit(1)).alias("n_expressing"))
        .join(n_cells, ["sample_id", "label"])
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def marker_genes(
    pooled: DataFrame, totals: DataFrame, labels: DataFrame, axis: DataFrame, target: float = 1e4
) -> DataFrame:
    """Expression of each axis gene inside each cell label against all other labelled cells.

    ``totals`` has each cell's total ``n_counts`` over all its genes. Uncertain
    cells take no part. Only positive counts are read; the zeros of all other
    cells enter the means and variances by their number. One gene's statistics
    are one short array with an entry per label.
    """
    labels = labels.filter(F.col("label") != UNCERTAIN).select(*CELL_KEY, "label")
    # As many rows as the cell-type model has classes.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy("label").collect()
    value = F.log1p(F.col("x") * F.lit(float(target)) / F.col("n_counts"))
    positive = (
        pooled.filter(F.col("x") > 0)
        .join(labels.join(totals, list(CELL_KEY)), list(CELL_KEY))
        .groupBy("gene_id", "label")
        .agg(F.count(F.lit(1)).alias("k"), F.avg(value).alias("avg"), F.var_pop(value).alias("var"))
    )
    classes = [F.struct(F.lit(r["label"]).alias("label"), F.lit(r["n"]).alias("n")) for r in sizes]
    none = F.array().cast("array<struct<label:string,n:bigint>>")
    grid = axis.select("gene_id", F.explode(F.array(*classes) if classes else none).alias("c")).select("gene_id", "c.*")
    k, n, avg = F.coalesce("k", F.lit(0)), F.col("n"), F.coalesce("avg", F.lit(0.0))
    per_label = grid.join(positive, ["gene_id", "label"], "left").select(
        "gene_id",
        F.struct(
            "label",
            n.alias("n"),
            k.alias("k"),
            (avg * k / n).alias("mean"),
            # squared deviations of the positive values, and what the n - k zeros add
            (F.coalesce("var", F.lit(0.0)) * k + avg * avg * k * (n - k) / n).alias("dev"),
        ).alias("s"),
    )
    sides = (
        per_label.groupBy("gene_id")
        .agg(F.collect_list("s").alias("all"))
        .select("gene_id", "all", F.explode("all").alias("i"))
        .withColumn("o", F.filter("all", lambda s: s["label"] != F.col("i.label")))
        .withColumn("n_out", _total(F.transform("o", lambda s: s["n"].cast("double"))))
        .withColumn("mean_out", F.try_divide(_total(F.transform("o", lambda s: s["mean"] * s["n"])), F.col("n_out")))
        .withColumn("frac_out", F.try_divide(_total(F.transform("o", lambda s: s["k"].cast("double"))), F.col("n_out")))
        .withColumn(
            "dev_out",
            _total(F.transform("o", lambda s: s["dev"] + s["n"] * F.pow(s["mean"] - F.col("mean_out"), F.lit(2.0)))),
        )
    )
    n_in, mean_in, mean_out, n_out = F.col("i.n"), F.col("i.mean"), F.col("mean_out"), F.col("n_out")
    error = F.sqrt(
        F.try_divide(F.col("i.dev"), n_in * (n_in - 1)) + F.try_divide(F.col("dev_out"), n_out * (n_out - 1))
    )
    return sides.select(
        "i.label",
        "gene_id",
        n_in.alias("n_cells"),
        mean_in.alias("mean_in"),
        "mean_out",
        (F.col("i.k") / n_in).alias("frac_in"),
        "frac_out",
        F.log2((F.exp(mean_in) - 1 + F.lit(1e-9)) / (F.exp(mean_out) - 1 + F.lit(1e-9))).alias("log2_fold_change"),
        F.try_divide(mean_in - mean_out, error).alias("t_score"),
    )
