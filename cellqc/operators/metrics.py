"""Per-cell and per-gene metrics over the long counts table.

All metrics come from one grouped aggregate over ``counts`` keyed by cell, so
the counts are read once; gene classes arrive through a join with the small
table of flagged genes (only mitochondrial, ribosomal and haemoglobin genes,
a few hundred per sample), which the optimiser broadcasts. Cells without any
entry come back through a left join from the cell list, so they carry zero
counts and null shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellqc.functions import percent_soup, percent_spliced, share
from cellqc.operators.gather import CELL_KEY

# Symbol prefixes of the gene classes whose count shares are QC metrics
# (case-sensitive): mitochondrial, ribosomal and haemoglobin genes.
GENE_CLASS_PREFIXES = {
    "mito": ("MT-",),
    "ribo": ("RPL", "RPS"),
    "hb": ("HB",),
}

CELL_METRIC_COLUMNS = (
    "sample_id",
    "barcode",
    "n_counts",
    "n_genes",
    "log1p_n_counts",
    "log1p_n_genes",
    "percent_mito",
    "percent_ribo",
    "percent_hb",
    "n_counts_raw",
    "percent_soup",
    "percent_spliced",
)


def gene_classes(features: DataFrame, prefixes: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Flagged genes only: ``(sample_id, gene_id, is_mito, is_ribo, is_hb)``.

    Symbols are taken as listed, with no genome-prefix removal.
    """
    prefixes = prefixes or GENE_CLASS_PREFIXES
    flags = []
    for name, starts in prefixes.items():
        cond = F.lit(False)
        for p in starts:
            cond = cond | F.col("symbol").startswith(p)
        flags.append(cond.alias(f"is_{name}"))
    any_flag = F.lit(False)
    out = features.select("sample_id", "gene_id", *flags)
    for name in prefixes:
        any_flag = any_flag | F.col(f"is_{name}")
    return out.filter(any_flag).dropDuplicates(["sample_id", "gene_id"])


def cell_metrics(
    counts: DataFrame,
    cells: DataFrame,
    samples: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """QC metrics of every cell (see ``CELL_METRIC_COLUMNS``).

    ``n_counts`` sums ``x``; ``n_genes`` counts genes with ``x > 0`` (a row may
    exist with ``x = 0`` because another layer is non-zero). Class shares are
    null when ``n_counts`` is 0; ``percent_soup`` is null when the raw total is
    0; ``percent_spliced`` is 0 when both velocity sums are 0 and null for
    samples without velocity entries.
    """
    classes = gene_classes(features)
    per_cell = (
        counts.join(classes, ["sample_id", "gene_id"], "left")
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("x").alias("n_counts"),
            F.count_if(F.col("x") > 0).alias("n_genes"),
            F.sum(F.when(F.col("is_mito"), F.col("x"))).alias("mito_counts"),
            F.sum(F.when(F.col("is_ribo"), F.col("x"))).alias("ribo_counts"),
            F.sum(F.when(F.col("is_hb"), F.col("x"))).alias("hb_counts"),
            F.sum("raw").alias("n_counts_raw"),
            F.sum("spliced").alias("spliced_counts"),
            F.sum("unspliced").alias("unspliced_counts"),
        )
    )
    s = samples.select("sample_id", "has_velocity")
    zero = F.lit(0).cast("bigint")
    joined = (
        cells.select(*CELL_KEY)
        .join(per_cell, list(CELL_KEY), "left")
        .join(F.broadcast(s), "sample_id", "left")
    )
    n = F.coalesce("n_counts", zero)
    return joined.select(
        "sample_id",
        "barcode",
        n.alias("n_counts"),
        F.coalesce("n_genes", zero).alias("n_genes"),
        F.log1p(n.cast("double")).alias("log1p_n_counts"),
        F.log1p(F.coalesce("n_genes", zero).cast("double")).alias("log1p_n_genes"),
        share(F.coalesce("mito_counts", zero), n).alias("percent_mito"),
        share(F.coalesce("ribo_counts", zero), n).alias("percent_ribo"),
        share(F.coalesce("hb_counts", zero), n).alias("percent_hb"),
        F.coalesce("n_counts_raw", zero).alias("n_counts_raw"),
        percent_soup(n, F.coalesce("n_counts_raw", zero)).alias("percent_soup"),
        F.when(
            F.col("has_velocity"),
            percent_spliced(
                F.coalesce("spliced_counts", zero), F.coalesce("unspliced_counts", zero)
            ),
        ).alias("percent_spliced"),
    )


def layer_metrics(counts: DataFrame, cells: DataFrame, samples: DataFrame, features: DataFrame) -> DataFrame:
    """Counts, detected genes and gene-class shares of every cell in the raw and velocity layers.

    One row per cell and layer: ``raw`` for every sample, ``spliced`` and
    ``unspliced`` for samples with velocity entries. All layers come from one
    aggregate over the counts.
    """
    layers = ("raw", "spliced", "unspliced")
    zero = F.lit(0).cast("bigint")

    def sums(layer: str) -> list:
        value = F.col(layer)
        return [
            F.sum(value).alias("n_counts"),
            F.count_if(value > 0).alias("n_genes"),
            *[F.sum(F.when(F.col(f"is_{c}"), value)).alias(c) for c in GENE_CLASS_PREFIXES],
        ]

    names = ("n_counts", "n_genes", *GENE_CLASS_PREFIXES)
    per_cell = (
        counts.join(gene_classes(features), ["sample_id", "gene_id"], "left")
        .groupBy(*CELL_KEY)
        .agg(*[s.alias(f"{layer}_{n}") for layer in layers for s, n in zip(sums(layer), names)])
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(layer).alias("layer"), *[F.coalesce(f"{layer}_{n}", zero).alias(n) for n in names])
                for layer in layers
            ]
        )
    )
    return (
        cells.select(*CELL_KEY)
        .join(per_cell, list(CELL_KEY), "left")
        .join(samples.select("sample_id", "has_velocity"), "sample_id")
        .select(*CELL_KEY, "has_velocity", stacked.alias("m"))
        .filter((F.col("m.layer") == F.lit("raw")) | F.col("has_velocity"))
        .select(
            *CELL_KEY,
            "m.layer",
            "m.n_counts",
            "m.n_genes",
            *[share(f"m.{c}", "m.n_counts").alias(f"percent_{c}") for c in GENE_CLASS_PREFIXES],
        )
    )


def percent_top(counts: DataFrame, cells: DataFrame, n: int = 50) -> DataFrame:
    """Share of each cell's ``x`` held by its ``n`` highest-count genes.

    A ranked window per cell keeps the ``n`` largest values (Spark pushes the
    rank limit into the sort, so a cell never materialises more than ``n``
    rows). Ties do not change the sum; a cell with ``n`` or fewer expressed genes
    gives 100 and a cell with total 0 gives null.
    """
    name = f"percent_top_{n}"
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("x").desc())
    positive = counts.select(*CELL_KEY, "x").filter(F.col("x") > 0)
    totals = positive.groupBy(*CELL_KEY).agg(F.sum("x").alias("total"))
    top = (
        positive.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(n))
        .groupBy(*CELL_KEY)
        .agg(F.sum("x").alias("top"))
    )
    return (
        cells.select(*CELL_KEY)
        .join(totals, list(CELL_KEY), "left")
        .join(top, list(CELL_KEY), "left")
        .select(*CELL_KEY, share("top", "total").alias(name))
    )


def feature_totals(counts: DataFrame, samples: DataFrame, features: DataFrame) -> DataFrame:
    """Per sample, listed gene and layer: ``n_counts`` and expressing ``n_cells``.

    Layers are ``x`` and ``raw`` for every sample plus ``spliced`` and
    ``unspliced`` for samples with velocity. Genes without counts give 0 and 0.
    The aggregate is keyed by ``(sample_id, gene_id)`` with map-side partial
    aggregation, so a gene expressed in every cell of a huge sample does not
    land on one task.
    """
    layers = ("x", "raw", "spliced", "unspliced")
    per_gene = counts.groupBy("sample_id", "gene_id").agg(
        *[F.sum(c).alias(f"n_counts_{c}") for c in layers],
        *[F.count_if(F.col(c) > 0).alias(f"n_cells_{c}") for c in layers],
    )
    listed = features.select("sample_id", "gene_id").distinct()
    s = samples.select("sample_id", "has_velocity")
    wide = listed.join(per_gene, ["sample_id", "gene_id"], "left").join(s, "sample_id")
    stacked = wide.select(
        "sample_id",
        "gene_id",
        "has_velocity",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("layer"),
                        F.coalesce(F.col(f"n_counts_{c}"), F.lit(0).cast("bigint")).alias("n_counts"),
                        F.coalesce(F.col(f"n_cells_{c}"), F.lit(0).cast("bigint")).alias("n_cells"),
                    )
                    for c in layers
                ]
            )
        ).alias("t"),
    )
    return stacked.filter(
        F.col("t.layer").isin("x", "raw") | F.col("has_velocity")
    ).select("sample_id", "gene_id", "t.layer", "t.n_counts", "t.n_cells")


def normalize_log1p(counts: DataFrame, target: float = 1e4) -> DataFrame:
    """``ln(1 + x * target / n)`` for every entry with ``x > 0``; ``n`` is the cell total."""
    w = Window.partitionBy(*CELL_KEY)
    positive = counts.select(*CELL_KEY, "gene_id", "x").filter(F.col("x") > 0)
    return positive.select(
        *CELL_KEY,
        "gene_id",
        F.log1p(F.col("x") * F.lit(float(target)) / F.sum("x").over(w)).alias("value"),
    )
