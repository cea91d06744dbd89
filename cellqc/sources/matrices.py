"""Count matrices as the aligner writes them: text files in each sample's folder tree.

``files`` lists the files and folders of all samples (``sample_id``, ``path``,
``is_folder``) and ``lines`` holds their text, one row per line (``path``,
``line_no``, ``line``). A matrix folder has a file of barcodes, a file of genes
and the matrix itself, whose entries point to lines of the other two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.functions import normalize_barcode
from cellqc.sources.files import CLASSIFICATION_PREFIX, MATRIX_PREFIX

FOLDER = ("sample_id", "folder")
RAW_MATRIX = "raw_feature_bc_matrix"


def _name() -> Column:
    return F.substring_index("path", "/", -1)


def matrix_folders(files: DataFrame) -> DataFrame:
    """Each sample's filtered matrix folder, the one nearest the root: ``(sample_id, folder)``."""
    depth = F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))
    return (
        files.filter(F.col("is_folder") & _name().startswith(MATRIX_PREFIX))
        .groupBy("sample_id")
        .agg(F.min(F.struct(depth.alias("depth"), "path"))["path"].alias("folder"))
    )


def raw_matrix_folders(files: DataFrame) -> DataFrame:
    """The unfiltered matrix folder beside each sample's filtered one: ``(sample_id, folder)``."""
    parent = F.regexp_extract("folder", "^(.*/)?[^/]*$", 1)
    beside = matrix_folders(files).select("sample_id", F.concat(parent, F.lit(RAW_MATRIX)).alias("path"))
    found = files.filter("is_folder").join(beside, ["sample_id", "path"], "left_semi")
    return found.select("sample_id", F.col("path").alias("folder")).distinct()


def classification_files(files: DataFrame) -> DataFrame:
    """The genome-classification files of mixed-species samples: ``(sample_id, path)``."""
    found = files.filter(~F.col("is_folder") & _name().startswith(CLASSIFICATION_PREFIX))
    return found.select("sample_id", "path").distinct()


def genome_calls(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The genome that each droplet of a mixed-species sample was called as: ``(sample_id, barcode, call)``.

    The files are comma-separated; their first line names the columns.
    """
    text = lines.join(classification_files(files), "path")
    header = text.groupBy("path").agg(F.min(F.struct("line_no", "line")).alias("header"))
    names, fields = F.split("header.line", ","), F.split("line", ",")

    def field(name: str) -> Column:
        at = F.array_position(names, name)
        return F.when(at > 0, F.try_element_at(fields, F.nullif(at, F.lit(0)).cast("int")))

    return text.join(header, "path").where("line_no > header.line_no").select(
        "sample_id", normalize_barcode(field("barcode"), F.lit(True)).alias("barcode"), field("call").alias("call")
    )


def found_inputs(files: DataFrame) -> DataFrame:
    """Per sample with files: its matrix folder, if any, and its classification files."""
    calls = classification_files(files).groupBy("sample_id").agg(F.sort_array(F.collect_set("path")).alias("paths"))
    return (
        files.select("sample_id")
        .distinct()
        .join(matrix_folders(files), "sample_id", "left")
        .join(calls, "sample_id", "left")
        .select(
            "sample_id",
            F.col("folder").alias("matrix_path"),
            F.coalesce("paths", F.array().cast("array<string>")).alias("classification_paths"),
        )
    )


def _lines_of(folders: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    wanted = folders.withColumn("path", F.concat("folder", F.lit(f"/{name}")))
    return lines.filter(F.col("path").endswith(f"/{name}")).join(wanted, "path").select(*FOLDER, "line_no", "line")


def _numbers(folders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The size line of every matrix, and its entries: three numbers ``a``, ``b`` and ``c`` each."""
    text = _lines_of(folders, lines, "matrix.mtx.gz").filter(~F.col("line").startswith("%"))
    parts = F.split(F.trim("line"), r"\s+")
    numbers = text.select(
        *FOLDER, "line_no", *[F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint").alias(c) for i, c in enumerate("abc")]
    )
    sizes = numbers.groupBy(*FOLDER).agg(F.min(F.struct("line_no", "a", "b", "c")).alias("size"))
    entries = numbers.join(sizes, list(FOLDER)).filter(F.col("line_no") > F.col("size.line_no"))
    return sizes.select(*FOLDER, "size.*"), entries.select(*FOLDER, "a", "b", "c")


def size_mismatches(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Matrices with more or fewer entries than their size line says, as files cut off in transfer have."""
    sizes, entries = _numbers(matrix_folders(files), lines)
    found = entries.groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("n_found"))
    return (
        sizes.join(found, list(FOLDER), "left")
        .select(*FOLDER, F.col("c").alias("n_stated"), F.coalesce("n_found", F.lit(0).cast("bigint")).alias("n_found"))
        .filter(~F.col("n_stated").eqNullSafe(F.col("n_found")))
    )


def barcode_lines(folders: DataFrame, lines: DataFrame) -> DataFrame:
    """The barcodes that each matrix lists, with their line numbers ``b``."""
    return _lines_of(folders, lines, "barcodes.tsv.gz").select(
        *FOLDER, F.col("line_no").alias("b"), normalize_barcode("line", F.lit(True)).alias("barcode")
    )


def read_matrices(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The counts of every sample's filtered matrix (see :func:`read_folders`)."""
    return read_folders(matrix_folders(files), lines)


def read_folders(folders: DataFrame, lines: DataFrame) -> DataFrame:
    """The counts of one matrix folder a sample in one long table ``(sample_id, barcode, gene_id, symbol, umi)``.

    Entries that point to no line are left out, as are genes whose counts in a
    cell add up to 0. A gene listed twice has the symbol of its first line.
    """
    _, entries = _numbers(folders, lines)
    barcodes = barcode_lines(folders, lines)
    fields = F.split("line", "\t")
    genes = _lines_of(folders, lines, "features.tsv.gz").select(
        *FOLDER, F.col("line_no").alias("a"), fields[0].alias("gene_id"), F.try_element_at(fields, F.lit(2)).alias("symbol")
    )
    symbols = genes.groupBy("sample_id", "gene_id").agg(F.min(F.struct("a", "symbol"))["symbol"].alias("symbol"))
    return (
        entries.join(barcodes, [*FOLDER, "b"])
        .join(genes.drop("symbol"), [*FOLDER, "a"])
        .groupBy("sample_id", "barcode", "gene_id")
        .agg(F.sum("c").alias("umi"))
        .filter(F.col("umi") != 0)
        .join(symbols, ["sample_id", "gene_id"])
        .select("sample_id", "barcode", "gene_id", "symbol", "umi")
    )
