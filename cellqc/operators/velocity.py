"""RNA velocity: unspliced counts against what the spliced counts of the same gene predict.

Both layers are scaled to the same total in every cell. A line through the origin,
fitted for each sample and gene over all its cells, predicts the unspliced value;
what lies above it says that the gene is being switched on in that cell. The
sums behind the slopes are partial aggregates, so a large sample does not meet in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellqc.operators.gather import CELL_KEY


def scaled_layers(counts: DataFrame, target: float = 1e4) -> DataFrame:
    """``spliced_norm`` and ``unspliced_norm`` of every cell and gene with either count, in samples that have both layers."""
    cell = Window.partitionBy(*CELL_KEY)

    def scaled(layer: str) -> Column:
        part = F.try_divide(F.col(layer) * F.lit(float(target)), F.sum(layer).over(cell).cast("double"))
        return F.coalesce(part, F.lit(0.0)).alias(f"{layer}_norm")

    found = counts.where("spliced > 0 or unspliced > 0")
    return found.select(*CELL_KEY, "gene_id", scaled("spliced"), scaled("unspliced"))


def velocity_slopes(scaled: DataFrame) -> DataFrame:
    """``(sample_id, gene_id, slope)``: least-squares lines through the origin; genes without spliced counts have none."""
    s, u = F.col("spliced_norm"), F.col("unspliced_norm")
    sums = scaled.groupBy("sample_id", "gene_id").agg(F.sum(s * u).alias("su"), F.sum(s * s).alias("ss"))
    return sums.where("ss > 0").select("sample_id", "gene_id", (F.col("su") / F.col("ss")).alias("slope"))


def velocities(scaled: DataFrame, slopes: DataFrame) -> DataFrame:
    """The scaled layers with the unspliced value that the slope predicts and the distance to it."""
    expected = F.col("slope") * F.col("spliced_norm")
    return scaled.join(slopes, ["sample_id", "gene_id"]).select(
        *CELL_KEY,
        "gene_id",
        "spliced_norm",
        "unspliced_norm",
        expected.alias("expected_unspliced"),
        (F.col("unspliced_norm") - expected).alias("velocity"),
    )
