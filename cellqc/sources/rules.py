"""Rule tables supplied by users: range priors, fixed cutoffs and gene lists.

These tables are small and of fixed size (they do not grow with the data), so
joins against them broadcast them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellqc.functions import clean_text, is_open_text, open_bound


class RuleError(ValueError):
    """A rule table holds a value that cannot be used."""


def _nan_to_null(c: str) -> Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def read_qc_priors(priors: DataFrame, validate: bool = True) -> DataFrame:
    """Typed range priors: one row per rule set and metric.

    ``min`` and ``max`` arrive as text; null, empty, blank and ``None`` (any case)
    mean an open bound. With ``validate``, text that is neither open nor a
    number raises :class:`RuleError`.
    """
    if validate:
        bad = (
            priors.select(
                "rule_set",
                "metric",
                F.explode(F.array(F.col("min"), F.col("max"))).alias("text"),
            )
            .filter(~is_open_text("text") & clean_text("text").try_cast("double").isNull())
            .limit(10)
            .collect()
        )
        if bad:
            found = [(r["rule_set"], r["metric"], r["text"]) for r in bad]
            raise RuleError(f"bound text is neither open nor a number: {found}")
    return priors.select(
        "rule_set",
        "metric",
        open_bound("min").alias("min_value"),
        open_bound("max").alias("max_value"),
        "scale",
        "side",
        "min_pass_rate",
    ).dropDuplicates(["rule_set", "metric"])


def read_cutoffs(cutoffs: DataFrame, cutoff_set: str | None = None) -> DataFrame:
    """Fixed cutoffs ``(cutoff_set, metric, low, high, metric_order)``; null (or NaN) is an open bound.

    ``metric_order`` keeps the order rows have in the (small, fixed) cutoff
    table, which reports use to list metrics in set order.
    """
    out = (
        cutoffs.select(
            "cutoff_set",
            "metric",
            _nan_to_null("low"),
            _nan_to_null("high"),
            F.monotonically_increasing_id().alias("row_order"),
        )
        .groupBy("cutoff_set", "metric")
        .agg(
            F.first("low").alias("low"),
            F.first("high").alias("high"),
            F.min("row_order").alias("metric_order"),
        )
    )
    if cutoff_set is not None:
        out = out.filter(F.col("cutoff_set") == F.lit(cutoff_set))
    return out


def read_gene_sets(gene_sets: DataFrame) -> DataFrame:
    """Distinct clean symbols per set.

    Each line is trimmed of spaces, tabs, carriage returns and new lines; lines
    empty after trimming are dropped. Case is kept.
    """
    sym = clean_text("symbol")
    return (
        gene_sets.select("set_name", sym.alias("symbol"))
        .filter(F.col("symbol") != F.lit(""))
        .distinct()
    )
