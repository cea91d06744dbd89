"""Gene-axis operators: gene-set flags, pooled gene names and the shared axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellqc.functions import second_token
from cellqc.sources.rules import read_gene_sets

# Immunoglobulin heavy-chain constant-region genes (IGHA, IGHD, IGHE, IGHM, IGHG
# and their numbered forms) are removed from the immunoglobulin set.
IG_CONSTANT_REGION = r"^IGH[ADEMG][0-9]*$"

GENE_SET_NAMES = ("cc", "ig", "tcr")


def gene_set_flags(features: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Per distinct listed symbol: ``cc``, ``ig`` and ``tcr`` membership flags.

    Set lines are cleaned as in :func:`read_gene_sets`; matching is exact and
    case-sensitive. The gene-set table is fixed-size and broadcast.
    """
    sets = read_gene_sets(gene_sets).filter(F.col("set_name").isin(*GENE_SET_NAMES))
    members = sets.groupBy("symbol").agg(
        *[F.bool_or(F.col("set_name") == F.lit(s)).alias(f"in_{s}") for s in GENE_SET_NAMES]
    )
    symbols = features.select("symbol").distinct()
    joined = symbols.join(F.broadcast(members), "symbol", "left")
    return joined.select(
        "symbol",
        F.coalesce("in_cc", F.lit(False)).alias("cc"),
        (F.coalesce("in_ig", F.lit(False)) & ~F.col("symbol").rlike(IG_CONSTANT_REGION)).alias("ig"),
        F.coalesce("in_tcr", F.lit(False)).alias("tcr"),
    )


def prefixed_samples(features: DataFrame) -> DataFrame:
    """Samples whose first listed feature name carries a genome prefix (contains ``_``)."""
    return features.groupBy("sample_id").agg(
        F.bool_or((F.col("ordinal") == F.lit(1)) & F.col("symbol").contains("_")).alias("prefixed")
    )


def strip_genome_prefix(features: DataFrame) -> DataFrame:
    """Drop the genome prefix of every name of samples whose first name has one.

    ``symbol`` and ``gene_id`` become their second ``_`` token; names without a
    ``_`` stay as they are.
    """
    p = prefixed_samples(features)
    f = features.join(p, "sample_id")
    return f.select(
        "sample_id",
        "ordinal",
        F.when(F.col("prefixed"), second_token("gene_id")).otherwise(F.col("gene_id")).alias("gene_id"),
        F.when(F.col("prefixed"), second_token("symbol")).otherwise(F.col("symbol")).alias("symbol"),
        F.col("gene_id").alias("listed_gene_id"),
        F.col("symbol").alias("listed_symbol"),
        "feature_type",
    )


def unique_symbols(features: DataFrame) -> DataFrame:
    """Pooling names: prefix stripped, then the k-th later repeat of a symbol gets ``-k``.

    Numbering follows file order (``ordinal``) within each sample. The window
    is keyed by sample and symbol, so a group is one symbol's repeats.
    """
    stripped = strip_genome_prefix(features).select(
        "sample_id", "ordinal", F.col("listed_gene_id").alias("gene_id"), "symbol"
    ).dropDuplicates(["sample_id", "ordinal"])
    w = Window.partitionBy("sample_id", "symbol").orderBy("ordinal")
    k = F.row_number().over(w) - F.lit(1)
    return stripped.select(
        "sample_id",
        "ordinal",
        "gene_id",
        F.when(k == F.lit(0), F.col("symbol"))
        .otherwise(F.concat(F.col("symbol"), F.lit("-"), k.cast("string")))
        .alias("gene_name"),
    )


def shared_features(features: DataFrame, samples: DataFrame) -> DataFrame:
    """The pooled gene axis: stripped gene ids listed by every pooled sample.

    Returns ``(gene_id, symbol)``, the symbol taken from the first pooled sample
    by ``sample_id``. Membership is read from the feature lists, not from
    non-zero counts, so genes without counts stay on the axis.
    """
    pooled = samples.select("sample_id")
    stripped = strip_genome_prefix(features).join(pooled, "sample_id", "left_semi")
    n_samples = pooled.agg(F.count(F.lit(1)).alias("n_samples"))
    per_gene = stripped.groupBy("gene_id").agg(
        F.countDistinct("sample_id").alias("n_listed"),
        F.min_by("symbol", F.struct("sample_id", "ordinal")).alias("symbol"),
    )
    return (
        per_gene.join(F.broadcast(n_samples), F.col("n_listed") == F.col("n_samples"))
        .select("gene_id", "symbol")
    )


def pooled_feature_stats(pooled: DataFrame, axis: DataFrame) -> DataFrame:
    """Per gene on the pooled axis: totals of every layer and expressing cells of ``x``.

    ``pooled`` has one row per cell and pooled gene. Map-side partial aggregation
    takes care of genes present in every cell. Samples without a layer add 0;
    genes without counts report 0.
    """
    totals = pooled.groupBy("gene_id").agg(
        F.sum("x").alias("n_counts_x"),
        F.count_if(F.col("x") > 0).alias("n_cells_x"),
        F.sum("raw").alias("n_counts_raw"),
        F.sum("spliced").alias("n_counts_spliced"),
        F.sum("unspliced").alias("n_counts_unspliced"),
    )
    zero = F.lit(0).cast("bigint")
    return axis.join(totals, "gene_id", "left").select(
        "gene_id",
        "symbol",
        *[
            F.coalesce(F.col(c), zero).cast("bigint").alias(c)
            for c in ("n_counts_x", "n_cells_x", "n_counts_raw", "n_counts_spliced", "n_counts_unspliced")
        ],
    )
