"""Jobs that start from the aligner's own files instead of gathered entries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellqc.operators.cutoffs import apply_cutoffs
from cellqc.operators.metrics import cell_metrics
from cellqc.session import cut_lineage, work_folder
from cellqc.sources.matrices import (
    barcode_lines,
    classification_files,
    found_inputs,
    genome_calls,
    matrix_folders,
    raw_matrix_folders,
    read_folders,
    read_matrices,
    size_mismatches,
)
from cellqc.sources.rules import read_cutoffs
from cellqc.sources.sheet import checked_rows, input_paths, rows_from_ids
from cellqc.sources.tables import Inputs

log = logging.getLogger(__name__)


def discover_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's first filtered matrix folder and its genome-classification files."""
    return found_inputs(Inputs(spark, folder).output_files)


def load_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every sample's text matrix; matrices that are not as long as they say are logged."""
    inp = Inputs(spark, folder)
    for r in size_mismatches(inp.output_files, inp.output_lines).collect():
        log.warning("%s: %s entries, but its size line says %s", r["folder"], r["n_found"], r["n_stated"])
    return read_matrices(inp.output_files, inp.output_lines)


def resolve_input_paths(
    spark: SparkSession, folder: str, starsolo: str = "/data/starsolo", cellbender: str = "/data/cellbender", prep: str = "cell"
) -> DataFrame:
    """The files that each sample's gather step reads, from the whole sheet and from its sample ids alone."""
    rows = checked_rows(Inputs(spark, folder).sample_sheet)
    ways = {"sheet": rows, "ids": rows_from_ids(rows, starsolo, cellbender, prep)}
    by_sheet, by_ids = (input_paths(r).select(F.lit(mode).alias("mode"), "*") for mode, r in ways.items())
    return by_sheet.unionByName(by_ids)


def file_metrics(counts: DataFrame) -> DataFrame:
    """QC metrics of every cell of text matrices, which have neither denoised nor velocity counts."""
    cells = counts.select("sample_id", "barcode").distinct()
    samples = counts.select("sample_id").distinct().withColumn("has_velocity", F.lit(False))
    none = F.lit(None).cast("bigint")
    layered = counts.select(
        "sample_id", "barcode", "gene_id", F.col("umi").alias("x"), F.col("umi").alias("raw"), none.alias("spliced"), none.alias("unspliced")
    )
    return cell_metrics(layered, cells, samples, counts.select("sample_id", "gene_id", "symbol"))


def subset_from_files(
    spark: SparkSession, folder: str, cutoff_set: str = "strict", genome: str = "GRCh38", out: str | None = None
) -> DataFrame:
    """Counts, keyed by gene id, of the cells in the aligner's folders that are of one genome and within fixed cutoffs.

    Metrics are those of the unfiltered cell. Samples without genome calls keep all
    genes. The counts and their cells' metrics are written to ``out`` as the tables
    ``counts`` and ``cells``, partitioned by sample (by default in a new folder of
    the session's shared storage).
    """
    inp = Inputs(spark, folder)
    out = out or work_folder(spark, "subset")
    counts = cut_lineage(load_matrix_files(spark, folder))
    mixed = classification_files(inp.output_files).select("sample_id").distinct().withColumn("is_mixed", F.lit(True))
    wanted = genome_calls(inp.output_files, inp.output_lines).where(F.col("call") == genome).select("sample_id", "barcode").distinct()
    cells = file_metrics(counts).join(mixed, "sample_id", "left").join(
        wanted.withColumn("is_wanted", F.lit(True)), ["sample_id", "barcode"], "left"
    )
    cells = cells.where("is_mixed is null or is_wanted").drop("is_wanted")
    apply_cutoffs(cells, read_cutoffs(inp.fixed_cutoffs, cutoff_set)).write.partitionBy("sample_id").parquet(f"{out}/cells")
    cells = spark.read.schema(cells.schema).parquet(f"{out}/cells").select("sample_id", "barcode", "is_mixed")
    kept = counts.join(cells, ["sample_id", "barcode"]).where(F.col("is_mixed").isNull() | F.col("gene_id").startswith(f"{genome}_"))
    kept = kept.select("sample_id", "barcode", "gene_id", F.col("symbol").alias("gene_name"), "umi")
    kept.write.partitionBy("sample_id").parquet(f"{out}/counts")
    return spark.read.schema(kept.schema).parquet(f"{out}/counts").select(*kept.columns)


def ambient_profile_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each gene's counts and share in a sample's cells and in its empty droplets, which show what leaks into cells.

    Both come from the unfiltered matrix beside the filtered one; samples that lack it are logged and left out.
    """
    files, lines = Inputs(spark, folder).output_files, Inputs(spark, folder).output_lines
    filtered, raw = matrix_folders(files), raw_matrix_folders(files)
    for r in filtered.join(raw, "sample_id", "left_anti").collect():
        log.warning("%s has no unfiltered matrix; it gets no ambient profile", r["sample_id"])
    cells = barcode_lines(filtered, lines).select("sample_id", "barcode").distinct().withColumn("is_cell", F.lit(True))
    droplets = read_folders(raw, lines).join(cells, ["sample_id", "barcode"], "left")
    zero = F.lit(0).cast("bigint")
    genes = (
        droplets.groupBy("sample_id", "gene_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_cell"), F.col("umi"))), zero).alias("cell_umi"),
            F.coalesce(F.sum(F.when(F.col("is_cell").isNull(), F.col("umi"))), zero).alias("ambient_umi"),
        )
        .where("cell_umi + ambient_umi != 0")
    )
    sample = Window.partitionBy("sample_id")  # one row for each of its genes
    shares = [
        F.try_divide(F.col(f"{side}_umi").cast("double"), F.sum(f"{side}_umi").over(sample).cast("double")).alias(f"{side}_share")
        for side in ("cell", "ambient")
    ]
    return genes.select("sample_id", "gene_id", "cell_umi", "ambient_umi", *shares)
