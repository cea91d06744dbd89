"""Access to the input tables of a QC run.

A run receives its inputs as Parquet tables in one folder: the sample sheet,
the aligner's and the denoiser's barcode lists, per-sample gene lists, the
sparse matrix entries of every layer, and the small rule tables. Reads are lazy;
column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sample_sheet",
    "sample_meta",
    "barcode_lists",
    "feature_lists",
    "matrix_entries",
    "species_calls",
    "qc_priors",
    "fixed_cutoffs",
    "gene_sets",
    "celltype_weights",
    "output_files",
    "output_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """Lazy handles on the tables of one input folder, read at most once each."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def sample_sheet(self) -> DataFrame:
        return self.table("sample_sheet")

    @property
    def sample_meta(self) -> DataFrame:
        return self.table("sample_meta")

    @property
    def barcode_lists(self) -> DataFrame:
        return self.table("barcode_lists")

    @property
    def feature_lists(self) -> DataFrame:
        return self.table("feature_lists")

    @property
    def matrix_entries(self) -> DataFrame:
        return self.table("matrix_entries")

    @property
    def species_calls(self) -> DataFrame:
        return self.table("species_calls")

    @property
    def qc_priors(self) -> DataFrame:
        return self.table("qc_priors")

    @property
    def fixed_cutoffs(self) -> DataFrame:
        return self.table("fixed_cutoffs")

    @property
    def gene_sets(self) -> DataFrame:
        return self.table("gene_sets")

    @property
    def celltype_weights(self) -> DataFrame:
        return self.table("celltype_weights")

    @property
    def output_files(self) -> DataFrame:
        return self.table("output_files")

    @property
    def output_lines(self) -> DataFrame:
        return self.table("output_lines")
