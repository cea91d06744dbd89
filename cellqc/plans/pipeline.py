"""Stored stages: incremental sample upserts, the staged run and its resume.

Stages and their stored tables (Parquet under one run folder); later stages
read the stored tables of earlier ones:

1. ``gather``: layered counts, partitioned by sample; beside them the sample
   table and the cell list, which has the cells without counts too;
2. ``qc``: per-cell automatic QC calls;
3. ``doublets``: per-cell doublet scores;
4. ``pool``: pooled per-gene totals on the shared gene axis;
5. ``finalize``: kept cells with metadata, doublet flags and sample flags;
6. ``integrate``: latent vectors, layout and neighbours per kept cell.

A run covers a contiguous range of stages (``all`` 1-6, ``only_qc`` 1-3,
``after_qc`` 4-6, ``until_integrate`` 1-5, ``only_integrate`` 6). A stage
whose table is complete (a ``_SUCCESS`` marker) and newer than that of the stage
before it is read instead of recomputed. So a stopped run restarts from its last
stored stage, and samples added to the gathered store reach all later stages. The
gather stage skips samples already stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellqc.operators.features import pooled_feature_stats, shared_features
from cellqc.operators.gather import COUNT_COLUMNS, Gathered, cell_table, gather, samples_with_layers
from cellqc.operators.pooled import pooled_counts
from cellqc.plans import doublets as doublet_plans
from cellqc.plans import finalize as finalize_plans
from cellqc.plans import integration as integration_plans
from cellqc.plans.autoqc import QCRun
from cellqc.session import work_folder
from cellqc.sources.tables import Inputs

STAGES = ("gather", "qc", "doublets", "pool", "finalize", "integrate")
RUN_MODES = {
    "all": (1, 6),
    "only_qc": (1, 3),
    "after_qc": (4, 6),
    "until_integrate": (1, 5),
    "only_integrate": (6, 6),
}
FILES_PER_DAY = 16
GATHER_COLUMNS = ("sample_id", "barcode", "gene_id", *COUNT_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stage_done(spark: SparkSession, path: str) -> bool:
    """Whether a stored stage table is complete (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def written_at(spark: SparkSession, path: str) -> int:
    """When a stored table last changed: the latest time among its files and partition folders."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((f.getModificationTime() for f in fs.listStatus(hpath)), default=0)


def _store_rows(spark: SparkSession, store: str) -> DataFrame:
    # with a schema, sample ids that look like numbers stay text
    types = {"sample_id": "string", "barcode": "string", "gene_id": "string"}
    return spark.read.schema(", ".join(f"{c} {types.get(c, 'bigint')}" for c in GATHER_COLUMNS)).parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The counts of a gathered store."""
    return _store_rows(spark, store).where("barcode is not null").select(*GATHER_COLUMNS)


def upsert_samples(spark: SparkSession, store: str, sheet: DataFrame, barcode_lists: DataFrame, entries: DataFrame) -> None:
    """Gather the samples on ``sheet`` and replace exactly their partitions in ``store``.

    Gathering validates the delivery first (a listed sample without aligner
    entries raises), so a failed delivery leaves the store as it was. The
    write uses dynamic partition overwrite: partitions of samples not in this
    delivery are untouched. Every delivered sample also gets one row without a
    barcode, so that its partition is replaced even if the delivery has no counts
    for it; ``read_store`` leaves these rows out.
    """
    g = gather(sheet, barcode_lists, entries, validate=True)
    delivered = g.samples.select("sample_id").distinct()
    rows = g.counts.select(*GATHER_COLUMNS).unionByName(delivered, allowMissingColumns=True)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("sample_id").parquet(store)


def deliveries(sheet: DataFrame) -> list[str]:
    """Delivery days: the distinct dates of ``sequenced_at`` in order (one row per day)."""
    days = sheet.select(F.to_date("sequenced_at").cast("string").alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def entries_by_day(spark: SparkSession, sheet: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries of the samples on ``sheet``, stored in a folder for each delivery ``day`` of their sample."""
    days = sheet.select("sample_id", F.to_date("sequenced_at").cast("string").alias("day")).distinct()
    dealt = entries.select("sample_id", "layer", "barcode", "gene_id", "umi").join(F.broadcast(days), "sample_id")
    folder = work_folder(spark, "entries-by-day")
    # a few files for each day, however many tasks read the entries
    part = F.pmod(F.xxhash64("barcode"), F.lit(FILES_PER_DAY))
    dealt.repartition("day", part).write.partitionBy("day").parquet(folder)
    return spark.read.schema(dealt.schema).parquet(folder)


def upsert_sample_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Deliver the sheet's samples day by day (by ``sequenced_at``) into a gathered store.

    The entries are first dealt out to their days, so that a delivery reads only
    those of its own samples.
    """
    inp = Inputs(spark, folder)
    store = store or work_folder(spark, "gathered-store")
    entries = entries_by_day(spark, inp.sample_sheet, inp.matrix_entries)
    for day in deliveries(inp.sample_sheet):
        batch = inp.sample_sheet.filter(F.to_date("sequenced_at").cast("string") == F.lit(day))
        upsert_samples(spark, store, batch, inp.barcode_lists, entries.where(F.col("day") == day).drop("day"))
    return read_store(spark, store)


def _stage_jobs(spark: SparkSession, folder: str, run_dir: str) -> dict[str, Callable[[], DataFrame]]:
    inp = Inputs(spark, folder)

    def gather_stage() -> DataFrame:
        path = f"{run_dir}/gather"
        sheet = inp.sample_sheet
        # each delivery replaces whole sample partitions, so a stored partition is a finished sample
        if path_exists(spark, path):
            # samples already stored are not gathered again (partition values come from the file listing)
            stored = _store_rows(spark, path).select("sample_id").distinct()
            sheet = sheet.join(stored, "sample_id", "left_anti")
        if not sheet.isEmpty():
            upsert_samples(spark, path, sheet, inp.barcode_lists, inp.matrix_entries)
            samples = samples_with_layers(inp.sample_sheet, inp.matrix_entries)
            samples.write.mode("overwrite").parquet(f"{run_dir}/samples")
            samples = spark.read.parquet(f"{run_dir}/samples")
            cell_table(samples, inp.barcode_lists).write.mode("overwrite").parquet(f"{run_dir}/cells")
        return read_store(spark, path)

    def stored() -> Gathered:
        samples, cells = (spark.read.parquet(f"{run_dir}/{name}") for name in ("samples", "cells"))
        return Gathered(samples=samples, cells=cells, counts=read_store(spark, f"{run_dir}/gather"))

    def qc_stage() -> DataFrame:
        return finalize_plans.qc_calls(QCRun.of(spark, folder, stored()), "original")

    def doublet_stage() -> DataFrame:
        return doublet_plans.score_doublets(stored(), inp.feature_lists)

    def pool_stage() -> DataFrame:
        g = read_store(spark, f"{run_dir}/gather")
        samples = g.select("sample_id").distinct()
        axis = shared_features(inp.feature_lists, samples)
        return pooled_feature_stats(pooled_counts(g, inp.feature_lists, axis), axis)

    def finalize_stage() -> DataFrame:
        calls = spark.read.parquet(f"{run_dir}/qc")
        scores = spark.read.parquet(f"{run_dir}/doublets")
        samples = inp.sample_sheet.select("sample_id").distinct()
        _, summary, kept = finalize_plans.finalize_from(calls, scores, inp.sample_meta, samples)
        return finalize_plans.with_sample_flags(summary, kept)

    def integrate_stage() -> DataFrame:
        scores = spark.read.parquet(f"{run_dir}/doublets")
        kept = spark.read.parquet(f"{run_dir}/finalize")
        return integration_plans.integrate_batches(spark, folder, scores=scores, kept=kept, data=stored())

    return {
        "gather": gather_stage,
        "qc": qc_stage,
        "doublets": doublet_stage,
        "pool": pool_stage,
        "finalize": finalize_stage,
        "integrate": integrate_stage,
    }


def run_stages(spark: SparkSession, folder: str, run_dir: str, mode: str = "all") -> DataFrame:
    """Run the stages of ``mode``, reusing complete stored stages; returns a status table."""
    if mode not in RUN_MODES:
        raise ValueError(f"unknown run mode {mode!r}; expected one of {sorted(RUN_MODES)}")
    first, last = RUN_MODES[mode]
    jobs = _stage_jobs(spark, folder, run_dir)
    if first > 1 and not path_exists(spark, f"{run_dir}/{STAGES[first - 2]}"):
        raise ValueError(f"mode {mode!r} starts from the stored stage {STAGES[first - 2]!r}, which {run_dir} does not have")
    status = []
    for i in range(first, last + 1):
        name = STAGES[i - 1]
        path = f"{run_dir}/{name}"
        if name == "gather":
            # gathering is incremental: stored samples are kept, new ones added
            reused = path_exists(spark, path)
            df = jobs[name]()
            status.append((i, name, "extended" if reused else "computed", df.count()))
            continue
        before = f"{run_dir}/{STAGES[i - 2]}"
        if stage_done(spark, path) and written_at(spark, path) >= written_at(spark, before):
            status.append((i, name, "reused", spark.read.parquet(path).count()))
            continue
        jobs[name]().write.mode("overwrite").parquet(path)
        status.append((i, name, "computed", spark.read.parquet(path).count()))
    return spark.createDataFrame(status, "stage_no int, stage string, status string, n_rows bigint")


def run_all_stages(spark: SparkSession, folder: str, mode: str = "all", run_dir: str | None = None) -> DataFrame:
    """Run the whole chain, or the named part of it; one status row per stage.

    Without ``run_dir`` the run gets a new folder. Modes that start after the first
    stage need the folder of a run that has stored the stages before.
    """
    return run_stages(spark, folder, run_dir or work_folder(spark, "run"), mode)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run up to doublets, stop, then run everything: finished stages are reused, not redone."""
    run_dir = work_folder(spark, "run")
    first = run_stages(spark, folder, run_dir, "only_qc").withColumn("attempt", F.lit(1))
    second = run_stages(spark, folder, run_dir, "all").withColumn("attempt", F.lit(2))
    return first.unionByName(second)
