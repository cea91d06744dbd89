"""The sample sheet: which samples a run covers and how each was produced.

A sheet row names a sample, exactly one aligner output (STARsolo or Cell
Ranger), optionally a denoiser (CellBender) output, and whether cells or nuclei
were loaded. Sheets are hand-edited, so a sample may be listed twice and the
preparation type comes in any case and padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellqc.functions import clean_text

PREPS = ("cell", "nuclei")

SHEET_PROBLEMS = ("repeated", "no_matrix_path", "two_matrix_paths", "unknown_prep", "no_gene_entries")


class SheetError(ValueError):
    """The sample sheet cannot drive a run."""


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """One cleaned row per sheet row.

    ``matrix_source`` is ``cellranger`` when a Cell Ranger path is given, else
    ``starsolo``. ``prep`` is trimmed and lower-cased; null or empty means
    ``cell``. ``has_denoised`` says a denoiser output is given.
    """
    prep = F.lower(clean_text("cell_or_nuclei"))
    return sheet.select(
        "sample_id",
        F.when(F.col("path_to_cellranger").isNotNull(), F.lit("cellranger"))
        .otherwise(F.lit("starsolo"))
        .alias("matrix_source"),
        F.when(prep.isNull() | (prep == F.lit("")), F.lit("cell")).otherwise(prep).alias("prep"),
        F.col("path_to_cellbender").isNotNull().alias("has_denoised"),
        "sequenced_at",
        "path_to_starsolo",
        "path_to_cellranger",
        "path_to_cellbender",
    )


SAMPLE_COLUMNS = ("sample_id", "matrix_source", "prep", "has_denoised", "sequenced_at")


def sample_table(sheet: DataFrame) -> DataFrame:
    """One row per distinct ``sample_id``, never failing.

    When a sample is listed with differing rows, the most recently sequenced
    listing wins (ties broken by the remaining columns, so the choice does not
    depend on row order). Use :func:`read_sample_sheet` to reject such sheets.
    """
    c = clean_sheet(sheet)
    order = F.struct(
        F.col("sequenced_at"),
        F.col("matrix_source"),
        F.col("prep"),
        F.col("has_denoised"),
        F.coalesce("path_to_starsolo", "path_to_cellranger"),
        F.col("path_to_cellbender"),
    )
    payload = F.struct(*[F.col(n) for n in c.columns if n != "sample_id"])
    picked = c.groupBy("sample_id").agg(F.max_by(payload, order).alias("r"))
    return picked.select("sample_id", "r.*")


def checked_rows(sheet: DataFrame) -> DataFrame:
    """Distinct cleaned sheet rows, after a check that they can drive a run (one small aggregate job).

    A sample listed with differing rows, or a preparation type other than
    ``cell`` or ``nuclei`` after cleaning, raises :class:`SheetError`.
    """
    rows = clean_sheet(sheet).distinct()
    bad = (
        rows.groupBy("sample_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.bool_or(~F.col("prep").isin(*PREPS)).alias("bad_prep"),
        )
        .filter((F.col("n_rows") > 1) | F.col("bad_prep"))
        .limit(20)
        .collect()
    )
    if bad:
        differing = sorted(r["sample_id"] for r in bad if r["n_rows"] > 1)
        preps = sorted(r["sample_id"] for r in bad if r["bad_prep"])
        raise SheetError(f"sample sheet rejected: differing rows for {differing}; unknown prep for {preps}")
    return rows


def read_sample_sheet(sheet: DataFrame, validate: bool = True) -> DataFrame:
    """Clean sample sheet: one row per sample with input mode, prep and denoising flag.

    With ``validate`` the sheet is checked first (see :func:`checked_rows`).
    """
    rows = checked_rows(sheet) if validate else clean_sheet(sheet)
    return rows.select(*SAMPLE_COLUMNS).distinct()


# Where each tool puts its output below the folder that the sheet names.
CELLRANGER_MATRIX = "/filtered_feature_bc_matrix.h5"
STARSOLO_MATRIX = "/output/GeneFull/filtered/"
STARSOLO_VELOCITY = "/output/Velocyto/raw/"
CELLBENDER_MATRIX = "/cellbender.h5"


def input_paths(rows: DataFrame) -> DataFrame:
    """The files that gathering reads: ``(sample_id, gene_path, velocity_path, denoised_path, prep)``.

    ``rows`` are cleaned sheet rows. A Cell Ranger matrix wins over one of STARsolo;
    a path is null where the sheet does not name its tool's folder.
    """
    return rows.select(
        "sample_id",
        F.coalesce(
            F.concat("path_to_cellranger", F.lit(CELLRANGER_MATRIX)), F.concat("path_to_starsolo", F.lit(STARSOLO_MATRIX))
        ).alias("gene_path"),
        F.concat("path_to_starsolo", F.lit(STARSOLO_VELOCITY)).alias("velocity_path"),
        F.concat("path_to_cellbender", F.lit(CELLBENDER_MATRIX)).alias("denoised_path"),
        "prep",
    )


def rows_from_ids(ids: DataFrame, starsolo: str, cellbender: str, prep: str = "cell") -> DataFrame:
    """Sheet rows for a plain list of sample ids whose outputs lie in one folder for each tool."""
    return ids.select("sample_id").distinct().select(
        "sample_id",
        F.lit(None).cast("string").alias("path_to_cellranger"),
        F.concat(F.lit(f"{starsolo}/"), "sample_id").alias("path_to_starsolo"),
        F.concat(F.lit(f"{cellbender}/"), "sample_id").alias("path_to_cellbender"),
        F.lit(prep).alias("prep"),
    )


def validate_sample_sheet(sheet: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per sample and problem found on the sheet; clean samples give none.

    Problems: ``repeated`` (listed two or more times), ``no_matrix_path``,
    ``two_matrix_paths``, ``unknown_prep`` (a given type that is neither cell nor
    nuclei after cleaning; null is fine) and ``no_gene_entries``.
    """
    prep = F.lower(clean_text("cell_or_nuclei"))
    per_sample = sheet.groupBy("sample_id").agg(
        (F.count(F.lit(1)) >= 2).alias("repeated"),
        F.bool_or(F.col("path_to_starsolo").isNull() & F.col("path_to_cellranger").isNull()).alias(
            "no_matrix_path"
        ),
        F.bool_or(
            F.col("path_to_starsolo").isNotNull() & F.col("path_to_cellranger").isNotNull()
        ).alias("two_matrix_paths"),
        F.bool_or(F.col("cell_or_nuclei").isNotNull() & ~prep.isin(*PREPS)).alias("unknown_prep"),
    )
    with_gene = (
        entries.filter(F.col("layer") == F.lit("gene"))
        .select("sample_id")
        .distinct()
        .withColumn("has_gene", F.lit(True))
    )
    flags = per_sample.join(with_gene, "sample_id", "left").withColumn(
        "no_gene_entries", F.col("has_gene").isNull()
    )
    stacked = flags.select(
        "sample_id",
        F.explode(
            F.array(
                *[
                    F.when(F.coalesce(F.col(p), F.lit(False)), F.lit(p))
                    for p in SHEET_PROBLEMS
                ]
            )
        ).alias("problem"),
    )
    return stacked.filter(F.col("problem").isNotNull())


def check_sample_sheet(problems: DataFrame) -> None:
    """Stop a run when the sheet has any problem other than a repeated listing."""
    blocking = problems.filter(F.col("problem") != F.lit("repeated")).limit(20).collect()
    if blocking:
        found = sorted({(r["sample_id"], r["problem"]) for r in blocking})
        raise SheetError(f"sample sheet has blocking problems: {found}")


def quarantine_rows(sheet: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sheet rows into (usable, quarantined) by the blocking problems found."""
    blocked = problems.filter(F.col("problem") != F.lit("repeated")).select("sample_id").distinct()
    return (
        sheet.join(blocked, "sample_id", "left_anti"),
        sheet.join(blocked, "sample_id", "left_semi"),
    )
