"""Gather: build each sample's layered count matrix over its called cells.

Input entries are long rows ``(sample_id, layer, barcode, gene_id, umi)``, one
per non-zero matrix entry and layer: ``gene`` (aligner counts), ``denoised``
(ambient-corrected counts) and the velocity layers ``spliced``, ``unspliced``
and ``ambiguous``. The output ``counts`` table has one row per sample, cell and
gene with any non-zero layer, and the layers as columns:

- ``x``: the denoised count for denoised samples, else the aligner count;
- ``raw``: the aligner count;
- ``spliced``, ``unspliced``, ``ambiguous``: velocity counts, null for a sample
  that has no velocity entries at all.

Plan shape: the per-sample table is tiny and broadcast; entries are filtered at
the scan (stored zeros, layer list), semi-joined to the cell list and pivoted
by one hash aggregate keyed on ``(sample_id, barcode, gene_id)``. Repeated
deliveries of an entry are identical copies, so taking ``max`` per layer both
pivots and removes them in the same aggregate; no separate ``distinct`` pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellqc.functions import normalize_barcode
from cellqc.session import cut_lineage, widen_shuffles
from cellqc.sources.sheet import sample_table

LAYERS = ("gene", "denoised", "spliced", "unspliced", "ambiguous")
VELOCITY_LAYERS = ("spliced", "unspliced", "ambiguous")
COUNT_COLUMNS = ("x", "raw", "spliced", "unspliced", "ambiguous")
CELL_KEY = ("sample_id", "barcode")
COUNT_KEY = ("sample_id", "barcode", "gene_id")

SELECTION_MODES = ("cellbender", "starsolo")


class GatherError(ValueError):
    """A listed sample cannot be gathered."""


def sample_layers(entries: DataFrame) -> DataFrame:
    """Per sample: whether it has aligner (``gene``) and velocity entries.

    A grouped aggregate over two dictionary-encoded columns with map-side
    partial aggregation, so even a sample holding a third of all rows costs one
    small row per input partition in the shuffle.
    """
    return entries.groupBy("sample_id").agg(
        F.bool_or(F.col("layer") == F.lit("gene")).alias("has_gene"),
        F.bool_or(F.col("layer").isin(*VELOCITY_LAYERS)).alias("has_velocity"),
    )


def samples_with_layers(sheet: DataFrame, entries: DataFrame) -> DataFrame:
    """The sample table plus ``has_gene`` and ``has_velocity`` (false when absent)."""
    layers = sample_layers(entries)
    return (
        sample_table(sheet)
        .join(layers, "sample_id", "left")
        .withColumn("has_gene", F.coalesce("has_gene", F.lit(False)))
        .withColumn("has_velocity", F.coalesce("has_velocity", F.lit(False)))
    )


def check_gene_entries(samples: DataFrame) -> None:
    """Raise when a listed sample has no aligner entries at all."""
    missing = samples.filter(~F.col("has_gene")).select("sample_id").limit(20).collect()
    if missing:
        raise GatherError(f"listed samples without gene entries: {sorted(r[0] for r in missing)}")


def select_barcodes(barcode_lists: DataFrame) -> DataFrame:
    """Cell barcodes of denoised samples under both selection modes.

    ``starsolo`` keeps barcodes on both the aligner's and the denoiser's list;
    ``cellbender`` keeps the denoiser's list. Only samples with a denoised list
    appear. Barcodes compare exactly, as listed.
    """
    lists = barcode_lists.select("sample_id", "list_name", "barcode")
    per_barcode = (
        lists.filter(F.col("list_name").isin("filtered", "denoised"))
        .groupBy("sample_id", "barcode")
        .agg(
            F.bool_or(F.col("list_name") == F.lit("filtered")).alias("on_filtered"),
            F.bool_or(F.col("list_name") == F.lit("denoised")).alias("on_denoised"),
        )
        .filter(F.col("on_denoised"))
    )
    modes = F.array(
        F.when(F.col("on_filtered"), F.lit("starsolo")),
        F.lit("cellbender"),
    )
    return per_barcode.select(
        "sample_id", F.explode(modes).alias("mode"), "barcode"
    ).filter(F.col("mode").isNotNull())


def cell_table(samples: DataFrame, barcode_lists: DataFrame, mode: str = "cellbender") -> DataFrame:
    """The cells of every listed sample: ``(sample_id, barcode, barcode_listed)``.

    A denoised sample's cells are the denoiser's list (``cellbender`` mode) or the
    barcodes on both lists (``starsolo`` mode); other samples use the aligner's
    filtered list. Cell Ranger barcodes lose their ``-1`` suffix in ``barcode``;
    ``barcode_listed`` keeps the listed text for joins with per-barcode files.
    """
    if mode not in SELECTION_MODES:
        raise ValueError(f"unknown barcode selection mode {mode!r}; expected one of {SELECTION_MODES}")
    s = samples.select(
        "sample_id",
        "has_denoised",
        (F.col("matrix_source") == F.lit("cellranger")).alias("is_cellranger"),
    )
    lists = barcode_lists.select("sample_id", "list_name", "barcode").join(F.broadcast(s), "sample_id")
    if mode == "cellbender":
        picked = lists.filter(
            F.col("list_name")
            == F.when(F.col("has_denoised"), F.lit("denoised")).otherwise(F.lit("filtered"))
        ).select("sample_id", "barcode", "is_cellranger")
    else:
        wanted = F.when(F.col("has_denoised"), F.lit(2)).otherwise(F.lit(1))
        picked = (
            lists.filter(F.col("list_name").isin("filtered", "denoised"))
            .filter(F.col("has_denoised") | (F.col("list_name") == F.lit("filtered")))
            .groupBy("sample_id", "barcode", "is_cellranger", "has_denoised")
            .agg(F.countDistinct("list_name").alias("n_lists"))
            .filter(F.col("n_lists") == wanted)
            .select("sample_id", "barcode", "is_cellranger")
        )
    # A list names each barcode once; repeated list rows must not duplicate cells.
    return picked.select(
        "sample_id",
        normalize_barcode("barcode", "is_cellranger").alias("barcode"),
        F.col("barcode").alias("barcode_listed"),
    ).dropDuplicates(["sample_id", "barcode"])


def gather_layers(entries: DataFrame, samples: DataFrame, cells: DataFrame) -> DataFrame:
    """Layered long counts over the called cells (see the module docstring).

    ``samples`` must carry ``has_denoised``, ``has_velocity`` and
    ``matrix_source``; ``cells`` carries the normalised ``barcode``.
    """
    s = samples.select(
        "sample_id",
        F.when(F.col("has_denoised"), F.lit("denoised")).otherwise(F.lit("gene")).alias("x_layer"),
        "has_velocity",
        (F.col("matrix_source") == F.lit("cellranger")).alias("is_cellranger"),
    )
    e = (
        entries.select("sample_id", "layer", "barcode", "gene_id", "umi")
        .filter((F.col("umi") != F.lit(0)) & F.col("layer").isin(*LAYERS))
        # shuffled by sample, all entries of a large sample would go to one task
        .join(F.broadcast(s), "sample_id")
        .select(
            "sample_id",
            normalize_barcode("barcode", "is_cellranger").alias("barcode"),
            "gene_id",
            "layer",
            "umi",
            "x_layer",
            "has_velocity",
        )
        .join(cells.select(*CELL_KEY), list(CELL_KEY), "left_semi")
    )

    def velocity(name: str):
        # For samples with velocity every entry contributes a 0, so a missing
        # velocity entry reads 0; samples without velocity stay null.
        return F.max(
            F.when(F.col("layer") == F.lit(name), F.col("umi")).when(F.col("has_velocity"), F.lit(0))
        ).cast("bigint").alias(name)

    counts = e.groupBy(*COUNT_KEY).agg(
        F.max(F.when(F.col("layer") == F.col("x_layer"), F.col("umi")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("x"),
        F.max(F.when(F.col("layer") == F.lit("gene"), F.col("umi")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("raw"),
        *[velocity(v) for v in VELOCITY_LAYERS],
    )
    nonzero = F.lit(False)
    for c in COUNT_COLUMNS:
        nonzero = nonzero | (F.coalesce(F.col(c), F.lit(0)) != F.lit(0))
    return counts.filter(nonzero)


@dataclass(frozen=True)
class Gathered:
    """A gathered dataset: the per-sample table, the cell list and the long counts."""

    samples: DataFrame
    cells: DataFrame
    counts: DataFrame


def gather(
    sheet: DataFrame,
    barcode_lists: DataFrame,
    entries: DataFrame,
    mode: str = "cellbender",
    validate: bool = True,
    store: bool = False,
) -> Gathered:
    """Gather every listed sample; with ``validate``, fail on a sample without gene entries.

    The sample table takes a pass over all entries. With ``store`` it and the cells
    are computed once and kept in the shared folder.
    """
    widen_shuffles(entries)
    samples = samples_with_layers(sheet, entries)
    samples = cut_lineage(samples) if store else samples
    if validate:
        check_gene_entries(samples)
    cells = cell_table(samples, barcode_lists, mode)
    cells = cut_lineage(cells) if store else cells
    counts = gather_layers(entries, samples, cells)
    return Gathered(samples=samples, cells=cells, counts=counts)
