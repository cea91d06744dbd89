"""Mixed-species samples: keep the cells and genes of one genome.

A mixed-species sample comes with per-barcode genome calls (a genome name or
``Multiplet``) and a feature list whose ids and symbols carry a genome prefix
such as ``GRCh38_``. Calls are matched on the barcode as listed (with any
``-1`` suffix), since that is how the call file names droplets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def species_calls(calls: DataFrame) -> DataFrame:
    """One call per sample and listed barcode (repeated rows are copies)."""
    return calls.select("sample_id", F.col("barcode").alias("barcode_listed"), "call").dropDuplicates(
        ["sample_id", "barcode_listed"]
    )


def keep_genome_cells(cells: DataFrame, calls: DataFrame, genome: str = "GRCh38") -> DataFrame:
    """Drop cells of samples with calls unless called ``genome``; other samples are untouched.

    ``cells`` must carry ``barcode_listed``. Cells without a call in a sample
    that has calls are dropped.
    """
    c = species_calls(calls)
    with_calls = c.select("sample_id").distinct().withColumn("has_calls", F.lit(True))
    joined = cells.join(with_calls, "sample_id", "left").join(c, ["sample_id", "barcode_listed"], "left")
    keep = ~F.coalesce(F.col("has_calls"), F.lit(False)) | F.coalesce(
        F.col("call") == F.lit(genome), F.lit(False)
    )
    return joined.filter(keep).drop("has_calls", "call")


def genome_genes(features: DataFrame, genome: str = "GRCh38") -> DataFrame:
    """Listed genes of one genome: ids starting with ``<genome>_``."""
    return (
        features.filter(F.col("gene_id").startswith(f"{genome}_"))
        .select("sample_id", "gene_id")
        .distinct()
    )


def species_report(
    samples: DataFrame,
    cells: DataFrame,
    counts: DataFrame,
    features: DataFrame,
    calls: DataFrame,
    genome: str = "GRCh38",
) -> DataFrame:
    """Per gathered sample with calls: cells, kept cells, kept genes and counts over kept cells and genes."""
    c = species_calls(calls)
    with_calls = c.select("sample_id").distinct().join(samples.select("sample_id"), "sample_id", "left_semi")
    sc = cells.join(with_calls, "sample_id", "left_semi").join(c, ["sample_id", "barcode_listed"], "left")
    kept_flag = F.coalesce(F.col("call") == F.lit(genome), F.lit(False))
    per_cells = sc.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(kept_flag).alias("n_cells_kept")
    )
    genes = genome_genes(features.join(with_calls, "sample_id", "left_semi"), genome)
    n_genes = genes.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_genes_kept"))
    kept_cells = sc.filter(kept_flag).select("sample_id", "barcode")
    kept_counts = (
        counts.join(kept_cells, ["sample_id", "barcode"], "left_semi")
        .join(genes, ["sample_id", "gene_id"], "left_semi")
        .groupBy("sample_id")
        .agg(F.sum("x").alias("n_counts_kept"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        with_calls.join(per_cells, "sample_id", "left")
        .join(n_genes, "sample_id", "left")
        .join(kept_counts, "sample_id", "left")
        .select(
            "sample_id",
            F.coalesce("n_cells", zero).alias("n_cells"),
            F.coalesce("n_cells_kept", zero).alias("n_cells_kept"),
            F.coalesce("n_genes_kept", zero).alias("n_genes_kept"),
            F.coalesce(F.col("n_counts_kept").cast("bigint"), zero).alias("n_counts_kept"),
        )
    )
