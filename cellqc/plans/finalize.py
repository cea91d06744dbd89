"""Finalize: annotate pooled QC calls, summarise and flag samples, filter cells.

Steps (all samples in one plan): per-sample metadata (left join on the
sample id, repeated metadata rows resolved first), doublet scores and flags
(left join on the cell key), per-sample pass counts at each mito cap with the
failed / empty / oversized flags, then the final filter: failed samples are
dropped with an anti-join on the small sample table, and cells are kept by
the mode's rule. Doublets are flagged, not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellqc.operators.audit import sample_metadata
from cellqc.operators.doublets import flag_doublets
from cellqc.operators.mixture import MITO_CAPS
from cellqc.plans.autoqc import QCRun, auto_qc_combined, auto_qc_multires, auto_qc_original
from cellqc.plans.doublets import score_doublets
from cellqc.session import cut_lineage

MODES = ("original", "multires", "combined")
OVERSIZED_CELLS = 10000


def qc_calls(run: QCRun, mode: str) -> DataFrame:
    """Per-cell QC result of ``mode`` with ``tier`` (20/50/80/100) or ``keep_multires``."""
    if mode == "original":
        return auto_qc_original(run).withColumn("tier", F.col("good_qc_cluster"))
    if mode == "combined":
        return auto_qc_combined(run).withColumn("tier", F.col("consensus_pass_auto_filter"))
    if mode == "multires":
        return auto_qc_multires(run)
    raise ValueError(f"unknown QC mode {mode!r}; expected one of {MODES}")


def pass_summary(calls: DataFrame, samples: DataFrame, mode: str) -> DataFrame:
    """Per sample: total cells, pass counts and fractions, and the three sample flags.

    Original mode counts each cap's own cluster vote; combined mode counts cells
    whose tier is at most each cap;
    multires counts consensus passes once (reported at cap 20). ``failed`` is
    ``frac80 < 0.1 AND count80 < 100``, ``empty`` is ``count80 = 0`` and
    ``oversized`` is ``count20 > 10000``.
    """
    if mode == "multires":
        counts = {c: F.count_if(F.col("consensus_pass")) for c in MITO_CAPS}
    elif mode == "original":
        counts = {c: F.count_if(F.col(f"good_qc_cluster_mito{c}")) for c in MITO_CAPS}
    else:
        counts = {c: F.count_if(F.col("tier") <= F.lit(c)) for c in MITO_CAPS}
    per = calls.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_cell_count"), *[v.alias(f"pass_count{c}") for c, v in counts.items()]
    )
    zero = F.lit(0).cast("bigint")
    s = samples.select("sample_id").join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce("total_cell_count", zero).alias("total_cell_count"),
        *[F.coalesce(f"pass_count{c}", zero).alias(f"pass_count{c}") for c in MITO_CAPS],
    )
    for c in MITO_CAPS:
        s = s.withColumn(
            f"pass_frac{c}", F.try_divide(F.col(f"pass_count{c}").cast("double"), F.col("total_cell_count").cast("double"))
        )
    loose = MITO_CAPS[-1]
    strict = MITO_CAPS[0]
    return (
        s.withColumn(
            "failed",
            F.coalesce(F.col(f"pass_frac{loose}") < F.lit(0.1), F.lit(True)) & (F.col(f"pass_count{loose}") < F.lit(100)),
        )
        .withColumn("empty", F.col(f"pass_count{loose}") == F.lit(0))
        .withColumn("oversized", F.col(f"pass_count{strict}") > F.lit(OVERSIZED_CELLS))
    )


def keep_rule(mode: str):
    if mode == "multires":
        return F.coalesce(F.col("keep_multires"), F.lit(False))
    return F.col("tier") <= F.lit(MITO_CAPS[-1])


def finalize(run: QCRun, mode: str = "original") -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(annotated cells, sample summary, filtered cells)`` of a QC run."""
    calls = cut_lineage(qc_calls(run, mode))
    scores = score_doublets(run.data, run.inputs.feature_lists)
    return finalize_from(calls, scores, run.inputs.sample_meta, run.data.samples, mode)


def finalize_from(
    calls: DataFrame, scores: DataFrame, sample_meta: DataFrame, samples: DataFrame, mode: str = "original"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Finalize stored QC calls and doublet scores (see :func:`finalize`)."""
    meta = sample_metadata(sample_meta)
    scores = flag_doublets(scores)
    annotated = (
        calls.join(meta, "sample_id", "left")
        .join(scores, ["sample_id", "barcode"], "left")
        .withColumn("scrublet_done", F.coalesce("scrublet_done", F.lit(False)))
    )
    summary = cut_lineage(pass_summary(calls, samples, mode))
    failed = summary.filter("failed").select("sample_id")
    kept = annotated.join(F.broadcast(failed), "sample_id", "left_anti").filter(keep_rule(mode))
    return annotated, summary, kept


def finalize_auto_qc(spark: SparkSession, folder: str, mode: str = "original") -> DataFrame:
    """Kept cells with metadata, doublet flags, QC tier and their sample's flags."""
    return with_sample_flags(*finalize(QCRun.of(spark, folder), mode)[1:])


def with_sample_flags(summary: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept cells with their sample's totals and oversize flag."""
    return kept.join(
        summary.select("sample_id", "total_cell_count", "pass_count80", "pass_frac80", "oversized"), "sample_id"
    )


def final_qc_filter(spark: SparkSession, folder: str, mode: str = "original") -> DataFrame:
    """Cells kept by the final filter: failed samples dropped, then the mode's rule; doublets stay."""
    run = QCRun.of(spark, folder)
    calls = cut_lineage(qc_calls(run, mode))
    summary = pass_summary(calls, run.data.samples, mode)
    failed = summary.filter("failed").select("sample_id")
    cols = ["sample_id", "barcode", "keep_multires"] if mode == "multires" else ["sample_id", "barcode", "tier"]
    return calls.join(F.broadcast(failed), "sample_id", "left_anti").filter(keep_rule(mode)).select(*cols)
