"""Data-quality audits of the inputs: metadata keys, matrix entries, delivery delays.

Matrix entries are delivered dirty: some rows arrive twice (identical copies),
velocity layers hold stored zeros, and some rows load days after the rest of
their sample. Since copies are identical, "distinct rows" is computed by one
aggregate on the entry key ``(sample_id, layer, barcode, gene_id)``; the later
per-sample reductions use map-side partial aggregation, so a sample holding a
third of all rows does not concentrate on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_KEY = ("sample_id", "layer", "barcode", "gene_id")


class MetadataError(ValueError):
    """Attaching metadata would change the cell set."""


def metadata_audit(samples: DataFrame, meta: DataFrame) -> DataFrame:
    """Problems with per-sample metadata keys.

    ``duplicate``: a listed sample with two or more metadata rows; ``missing``:
    a listed sample with none; ``unlisted``: a metadata sample not on the sheet.
    ``n_meta_rows`` is the number of metadata rows of that sample.
    """
    listed = samples.select("sample_id").distinct().withColumn("listed", F.lit(True))
    per = meta.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_meta_rows"))
    j = listed.join(per, "sample_id", "full_outer").select(
        "sample_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("n_meta_rows", F.lit(0).cast("bigint")).alias("n_meta_rows"),
    )
    problem = (
        F.when(F.col("listed") & (F.col("n_meta_rows") >= 2), F.lit("duplicate"))
        .when(F.col("listed") & (F.col("n_meta_rows") == 0), F.lit("missing"))
        .when(~F.col("listed"), F.lit("unlisted"))
    )
    return j.select("sample_id", problem.alias("problem"), "n_meta_rows").filter(
        F.col("problem").isNotNull()
    )


def check_metadata(audit: DataFrame) -> None:
    """Fail when a sample's metadata key is repeated (the join would duplicate cells)."""
    dup = audit.filter(F.col("problem") == F.lit("duplicate")).limit(20).collect()
    if dup:
        raise MetadataError(f"repeated metadata keys: {sorted(r['sample_id'] for r in dup)}")


def sample_metadata(meta: DataFrame) -> DataFrame:
    """Metadata usable for a per-sample left join: one row per sample.

    Values come from the metadata row only when the sample has exactly one
    row; samples with repeated rows keep their key with null values, so the
    join can never duplicate cells. ``tissue`` is trimmed and lower-cased.
    """
    per = meta.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("donor_id").alias("donor_id"),
        F.first("tissue").alias("tissue"),
        F.first("age_group").alias("age_group"),
        F.first("sex").alias("sex"),
    )
    single = F.col("n") == F.lit(1)
    return per.select(
        "sample_id",
        F.when(single, F.col("donor_id")).alias("donor_id"),
        F.when(single, F.lower(F.trim(F.col("tissue")))).alias("tissue"),
        F.when(single, F.col("age_group")).alias("age_group"),
        F.when(single, F.col("sex")).alias("sex"),
    )


def annotate_cells(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Every cell with all columns of its sample's metadata row, as given.

    Samples without metadata, or with several rows, have nulls, so the cells are
    the same with and without metadata. Columns named ``Unnamed...``, which
    spreadsheets add for their row numbers, are left out.
    """
    columns = [c for c in meta.columns if c != "sample_id" and not c.startswith("Unnamed")]
    if "barcode" in columns:
        raise MetadataError("per-sample metadata cannot have a column named barcode")
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    single = (
        meta.groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n"), F.first(row).alias("row"))
        .filter(F.col("n") == 1)
        .select("sample_id", "row.*")
    )
    return cells.select("sample_id", "barcode").join(single, "sample_id", "left")


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Distinct entries with their delivery count (copies are identical rows)."""
    return entries.groupBy(*ENTRY_KEY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.max("umi").alias("umi"),
        F.max("loaded_at").alias("loaded_at"),
    )


def entry_quality(
    entries: DataFrame,
    features: DataFrame,
    barcode_lists: DataFrame,
    sheet: DataFrame,
) -> DataFrame:
    """Per sample of the entries: rows, repeats, stored zeros, unknown genes, off-list droplets."""
    d = distinct_entries(entries)
    basic = d.groupBy("sample_id").agg(
        F.sum("n_copies").alias("n_rows"),
        F.sum(F.col("n_copies") - F.lit(1)).alias("n_repeats"),
        F.count_if(F.col("umi") == F.lit(0)).alias("n_stored_zeros"),
    )
    listed_genes = features.select("sample_id", "gene_id").distinct()
    unknown = (
        d.groupBy("sample_id", "gene_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(listed_genes, ["sample_id", "gene_id"], "left_anti")
        .groupBy("sample_id")
        .agg(F.sum("n").alias("n_unknown_gene"))
    )
    listed_barcodes = barcode_lists.select("sample_id", "barcode").distinct()
    off_list = (
        d.filter(F.col("layer") == F.lit("gene"))
        .select("sample_id", "barcode")
        .distinct()
        .join(listed_barcodes, ["sample_id", "barcode"], "left_anti")
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("n_off_list_barcodes"))
    )
    on_sheet = sheet.select("sample_id").distinct().withColumn("listed", F.lit(True))
    zero = F.lit(0).cast("bigint")
    return (
        basic.join(unknown, "sample_id", "left")
        .join(off_list, "sample_id", "left")
        .join(on_sheet, "sample_id", "left")
        .select(
            "sample_id",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_repeats").cast("bigint").alias("n_repeats"),
            F.col("n_stored_zeros").cast("bigint").alias("n_stored_zeros"),
            F.coalesce(F.col("n_unknown_gene").cast("bigint"), zero).alias("n_unknown_gene"),
            F.coalesce(F.col("n_off_list_barcodes").cast("bigint"), zero).alias("n_off_list_barcodes"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )


def _micros(c: str):
    # Load times may be zone-less (TIMESTAMP_NTZ); only differences are used, so
    # reading them in the session zone is exact.
    return F.unix_micros(F.col(c).cast("timestamp"))


def late_entries(entries: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per sample and layer: first load time, distinct entries, late entries, longest delay.

    The first load time per group comes from a small aggregate that is joined
    back (broadcast: one row per sample and layer) instead of a window, so no
    group is ever gathered into one task.
    """
    d = distinct_entries(entries).select("sample_id", "layer", "loaded_at")
    bounds = d.groupBy("sample_id", "layer").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")
    )
    late_secs = F.lit(float(late_after_hours) * 3600.0)
    delay = _micros("loaded_at") - _micros("first_loaded_at")
    counted = (
        d.join(F.broadcast(bounds.select("sample_id", "layer", "first_loaded_at")), ["sample_id", "layer"])
        .groupBy("sample_id", "layer")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_if(delay > late_secs * F.lit(1e6)).alias("n_late"),
        )
    )
    return bounds.join(counted, ["sample_id", "layer"]).select(
        "sample_id",
        "layer",
        "first_loaded_at",
        "n_entries",
        "n_late",
        (
            (_micros("last_loaded_at") - _micros("first_loaded_at")).cast("double")
            / F.lit(3600.0 * 1e6)
        ).alias("max_delay_hours"),
    )
