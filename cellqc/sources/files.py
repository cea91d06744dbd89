"""Finding each sample's matrix and genome-classification files under a folder tree.

For a prefix folder holding one sub-folder per sample, the listing is one
recursive ``binaryFile`` scan that selects only the file path (file contents
are never read), so it is spread over the cluster like any scan. For each
sample the first filtered matrix is the shallowest entry whose name starts
with ``filtered_feature_bc_matrix``; an entry is either a file of that name
or a folder of that name holding the matrix files, and a file beats a folder
at the same depth. Every file whose name starts with ``gem_classification``
is a genome-classification file of its sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATRIX_PREFIX = "filtered_feature_bc_matrix"
CLASSIFICATION_PREFIX = "gem_classification"


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """``(sample_id, rel_parts)``: every file under ``prefix/<sample_id>/`` as path components."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix)
        .select("path")
    )
    root = prefix.rstrip("/") + "/"
    rel = F.regexp_extract(F.col("path"), "^.*?" + _escape(root) + "(.*)$", 1)
    parts = F.split(rel, "/")
    return files.select(F.col("path"), parts.alias("parts")).select(
        F.col("parts")[0].alias("sample_id"), F.slice("parts", 2, 1000).alias("rel_parts"), "path"
    )


def _escape(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


def discover_inputs(spark: SparkSession, prefix: str, samples: DataFrame) -> DataFrame:
    """Per listed sample: the first filtered matrix (file or folder) and any classification files."""
    files = list_files(spark, prefix).join(samples.select("sample_id").distinct(), "sample_id", "left_semi")
    # candidate entries: each path component that starts with the matrix prefix
    exploded = files.select("sample_id", "rel_parts", F.posexplode("rel_parts").alias("pos", "name"))
    cand = exploded.filter(F.col("name").startswith(MATRIX_PREFIX)).select(
        "sample_id",
        F.col("pos").alias("depth"),
        (F.col("pos") == F.size("rel_parts") - 1).alias("is_file"),
        F.array_join(F.slice("rel_parts", 1, F.col("pos") + 1), "/").alias("entry"),
    )
    first = cand.groupBy("sample_id").agg(
        F.min_by("entry", F.struct("depth", (~F.col("is_file")).alias("is_dir"), "entry")).alias("matrix_entry"),
        F.min_by("is_file", F.struct("depth", (~F.col("is_file")).alias("is_dir"), "entry")).alias("matrix_is_file"),
    )
    classes = (
        files.filter(F.element_at("rel_parts", -1).startswith(CLASSIFICATION_PREFIX))
        .groupBy("sample_id")
        .agg(F.sort_array(F.collect_set(F.array_join("rel_parts", "/"))).alias("classification_files"))
    )
    root = prefix.rstrip("/")
    return (
        samples.select("sample_id")
        .distinct()
        .join(first, "sample_id", "left")
        .join(classes, "sample_id", "left")
        .select(
            "sample_id",
            F.when(F.col("matrix_entry").isNotNull(), F.concat_ws("/", F.lit(root), "sample_id", "matrix_entry")).alias(
                "matrix_path"
            ),
            "matrix_is_file",
            F.transform(
                F.coalesce("classification_files", F.array().cast("array<string>")),
                lambda p: F.concat_ws("/", F.lit(root), F.col("sample_id"), p),
            ).alias("classification_paths"),
        )
    )
