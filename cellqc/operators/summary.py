"""Sample-level summaries and the tables behind the QC plots.

Everything here reduces cell-sized tables to per-sample or per-bin rows with
grouped aggregates; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellqc.operators.cutoffs import long_metrics


def sample_summary(passes: DataFrame, samples: DataFrame, flag: str = "passed") -> DataFrame:
    """Per sample: cells, passing cells and the failed / empty / oversized flags.

    ``failed`` is ``pass_frac < 0.1 AND pass_count < 100``; ``empty`` is no
    passing cell; ``oversized`` is more than 10,000 passing cells. A sample
    without cells is failed and empty.
    """
    per = passes.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_cell_count"),
        F.count_if(F.col(flag)).alias("pass_count"),
    )
    zero = F.lit(0).cast("bigint")
    s = samples.select("sample_id").join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce("total_cell_count", zero).alias("total_cell_count"),
        F.coalesce("pass_count", zero).alias("pass_count"),
    )
    frac = F.try_divide(F.col("pass_count").cast("double"), F.col("total_cell_count").cast("double"))
    return s.withColumn("pass_frac", frac).select(
        "sample_id",
        "total_cell_count",
        "pass_count",
        "pass_frac",
        (F.coalesce(F.col("pass_frac") < F.lit(0.1), F.lit(True)) & (F.col("pass_count") < F.lit(100))).alias(
            "failed"
        ),
        (F.col("pass_count") == F.lit(0)).alias("empty"),
        (F.col("pass_count") > F.lit(10000)).alias("oversized"),
    )


def pass_histogram(summary: DataFrame, bins: int = 100, count_col: str = "pass_count") -> DataFrame:
    """Histogram over samples of ``log10(1 + passing cells)`` in equal-width bins.

    Bin ``i`` holds ``lo + i*w <= v < lo + (i+1)*w``; the last bin also holds
    the largest value; with all values equal everything is in bin 0 and
    ``w = 0``. Empty bins are included. Bin rows are generated from the
    one-row range table with ``sequence``, not by a cross join.
    """
    v = summary.select(
        F.lit(0).alias("k"), F.log10(F.lit(1.0) + F.col(count_col).cast("double")).alias("v")
    )
    rng = (
        v.groupBy("k")
        .agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )
    binned = (
        # the range table has exactly one row (one group key), so this equi-join is a lookup
        v.join(F.broadcast(rng), "k")
        .select(
            F.when(F.col("w") > F.lit(0.0), F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)))
            .otherwise(F.lit(0))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )
    edges = rng.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        "lo",
        "w",
    ).select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower_edge"))
    return edges.join(binned, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        "lower_edge",
        F.coalesce("n_samples", F.lit(0).cast("bigint")).alias("n_samples"),
    )


def metric_density(
    metrics: DataFrame,
    passes: DataFrame,
    x: str = "log1p_n_counts",
    y: str = "percent_mito",
    x_width: float = 0.25,
    y_width: float = 2.0,
) -> DataFrame:
    """2-D bins of two metrics per sample: cell count and share of passing cells."""
    m = metrics.join(passes, ["sample_id", "barcode"]).filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return (
        m.select(
            "sample_id",
            F.floor(F.col(x) / F.lit(x_width)).cast("int").alias("count_bin"),
            F.floor(F.col(y) / F.lit(y_width)).cast("int").alias("mito_bin"),
            "passed",
        )
        .groupBy("sample_id", "count_bin", "mito_bin")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.avg(F.col("passed").cast("double")).alias("frac_passed"),
        )
    )


def approx_quantiles(
    metrics: DataFrame,
    names: tuple[str, ...] = ("n_counts", "n_genes", "percent_mito"),
    probs: tuple[float, ...] = (0.05, 0.5, 0.95),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate per-sample quantiles of metrics (rank error at most ``1/accuracy`` of n).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a sample holding a third of all cells is not sent to one task
    as raw values. Nulls are left out; ``n_cells`` is exact.
    """
    long = long_metrics(metrics, list(names)).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(probs), accuracy)
    out = long.groupBy("sample_id", "metric").agg(
        F.count(F.lit(1)).alias("n_cells"), q.alias("q")
    )
    cols = [F.col("q")[i].cast("double").alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probs)]
    return out.select("sample_id", "metric", "n_cells", *cols)
