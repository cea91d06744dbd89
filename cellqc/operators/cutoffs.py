"""Cell filters from bounds: fixed cutoffs, the default filter and pass reports.

Rules are rows ``(metric, low, high)``; a cell passes a rule when its metric
lies within the present bounds (inclusive). A null metric value fails any
present bound. Rules are applied by unpivoting the metric columns and joining
the (broadcast, fixed-size) rule table, so a rule set is data, not code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.operators.gather import CELL_KEY


def within(value: Column, low: Column, high: Column) -> Column:
    """``low <= value <= high`` for present bounds; null value fails a present bound; never null."""
    low_ok = low.isNull() | (value.isNotNull() & (value >= low))
    high_ok = high.isNull() | (value.isNotNull() & (value <= high))
    return F.coalesce(low_ok & high_ok, F.lit(False))


def default_pass(
    cells: DataFrame,
    min_counts: int = 1000,
    min_genes: int = 200,
    max_mito: float = 20.0,
) -> Column:
    """The default filter as a column: ``n_counts >= 1000 AND n_genes >= 200 AND percent_mito < 20``.

    The mito bound is strict; a null mito share (a cell without counts) fails.
    """
    return F.coalesce(
        (F.col("n_counts") >= F.lit(min_counts))
        & (F.col("n_genes") >= F.lit(min_genes))
        & (F.col("percent_mito") < F.lit(float(max_mito))),
        F.lit(False),
    )


def long_metrics(cells: DataFrame, metrics: list[str]) -> DataFrame:
    """Unpivot the named metric columns to ``(sample_id, barcode, metric, value)``."""
    return cells.select(
        *CELL_KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("m"),
    ).select(*CELL_KEY, "m.metric", "m.value")


def apply_cutoffs(cells: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep cells within every cutoff row ``(metric, low, high)``.

    Only metrics that are columns of ``cells`` can be applied; the cutoff table
    is tiny and fixed, so the metric list is read on the driver and each rule
    becomes one conjunct of a single filter, which Spark evaluates in codegen.
    """
    rules = cutoffs.select("metric", "low", "high").collect()
    cond = F.lit(True)
    for r in rules:
        if r["metric"] not in cells.columns:
            raise ValueError(f"cutoff on unknown metric {r['metric']!r}")
        low = F.lit(r["low"]).cast("double")
        high = F.lit(r["high"]).cast("double")
        cond = cond & within(F.col(r["metric"]).cast("double"), low, high)
    return cells.filter(cond)


def threshold_report(
    cells: DataFrame,
    ranges: DataFrame,
    cells_per_sample: DataFrame,
    keys: tuple[str, ...] = ("sample_id",),
) -> DataFrame:
    """Per sample (and other ``keys``) and metric: bounds, passing cells, total and pass rate.

    ``ranges`` has ``keys``, ``metric``, ``low``, ``high`` and ``metric_order``.
    A metric that is not a column of ``cells`` gets null ``n_pass`` and
    ``pass_rate`` and is left out of the extra ``all_metrics`` row, which counts
    the cells passing every known metric. ``cells_per_sample`` gives
    ``n_total`` per sample, so samples without cells still report.
    """
    known = [c for c in cells.columns if c not in CELL_KEY]
    long = long_metrics(cells, known)
    rows = ranges.join(cells_per_sample, "sample_id")
    is_known = F.col("metric").isin(*known)
    joined = long.join(F.broadcast(rows.filter(is_known)), ["sample_id", "metric"])
    passed = joined.withColumn("ok", within(F.col("value"), F.col("low"), F.col("high")))
    per_metric = passed.groupBy(*keys, "metric").agg(F.count_if("ok").alias("n_pass"))
    all_ok = (
        passed.groupBy(*keys, *[k for k in CELL_KEY if k not in keys])
        .agg(F.bool_and("ok").alias("ok"))
        .groupBy(*keys)
        .agg(F.count_if("ok").alias("n_pass"))
    )
    metric_rows = (
        rows.join(per_metric, [*keys, "metric"], "left")
        .withColumn(
            "n_pass",
            F.when(is_known, F.coalesce("n_pass", F.lit(0).cast("bigint"))).cast("bigint"),
        )
        .select(*keys, "metric", "metric_order", "low", "high", "n_pass", "n_total")
    )
    any_known = (
        rows.filter(is_known).select(*keys).distinct().withColumn("has_known", F.lit(True))
    )
    all_rows = (
        rows.select(*keys, "n_total")
        .distinct()
        .join(all_ok, list(keys), "left")
        .join(any_known, list(keys), "left")
        .select(
            *keys,
            F.lit("all_metrics").alias("metric"),
            F.lit(1 << 30).alias("metric_order"),
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            # With no known metric every cell passes vacuously.
            F.when(F.col("has_known"), F.coalesce("n_pass", F.lit(0).cast("bigint")))
            .otherwise(F.col("n_total"))
            .cast("bigint")
            .alias("n_pass"),
            "n_total",
        )
    )
    return metric_rows.unionByName(all_rows).withColumn(
        "pass_rate", F.try_divide(F.col("n_pass").cast("double"), F.col("n_total").cast("double"))
    )
