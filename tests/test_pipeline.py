"""Sample upserts: the store equals a full rebuild; a failed delivery leaves it unchanged."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cellqc.operators.gather import GatherError
from cellqc.plans import pipeline
from cellqc.plans.pipeline import GATHER_COLUMNS, read_store, run_stages, upsert_samples
from cellqc.plans.queries import gather_counts
from cellqc.sources.tables import Inputs


def test_upserts_in_any_grouping_equal_a_rebuild(spark, sf0001):
    inp = Inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="store-") + "/gathered"
    ids = sorted(r[0] for r in inp.sample_sheet.select("sample_id").distinct().collect())
    first, rest = ids[: len(ids) // 2], ids[len(ids) // 2 :]
    sheet = inp.sample_sheet
    upsert_samples(spark, store, sheet.filter(F.col("sample_id").isin(*first)), inp.barcode_lists, inp.matrix_entries)
    upsert_samples(spark, store, sheet.filter(F.col("sample_id").isin(*rest)), inp.barcode_lists, inp.matrix_entries)
    # a sample delivered again replaces its earlier rows
    upsert_samples(spark, store, sheet.filter(F.col("sample_id") == ids[0]), inp.barcode_lists, inp.matrix_entries)
    got = read_store(spark, store)
    want = gather_counts(spark, sf0001).select(*GATHER_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_failed_delivery_leaves_store_unchanged(spark, sf0001):
    inp = Inputs(spark, sf0001)
    store = tempfile.mkdtemp(prefix="store-") + "/gathered"
    upsert_samples(spark, store, inp.sample_sheet, inp.barcode_lists, inp.matrix_entries)
    before = spark.read.parquet(store).count()
    # made-up sample with no matrix entries at all
    bad = inp.sample_sheet.limit(1).withColumn("sample_id", F.lit("SC99999_XXX"))
    with pytest.raises(GatherError):
        upsert_samples(spark, store, bad, inp.barcode_lists, inp.matrix_entries)
    assert spark.read.parquet(store).count() == before


def test_redelivery_without_counts_replaces_the_sample_and_ids_stay_text(spark, tmp_path):
    sheet = spark.createDataFrame(
        [("007", "/a", None, None, "cell", None), ("12", "/b", None, None, "cell", None)],
        "sample_id string, path_to_starsolo string, path_to_cellranger string, path_to_cellbender string, "
        "cell_or_nuclei string, sequenced_at timestamp",
    )
    lists = spark.createDataFrame(
        [("007", "filtered", "AC"), ("12", "filtered", "AC")], "sample_id string, list_name string, barcode string"
    )
    entry = "sample_id string, layer string, barcode string, gene_id string, umi bigint"
    entries = spark.createDataFrame([("007", "gene", "AC", "g1", 3), ("12", "gene", "AC", "g1", 4)], entry)
    store = str(tmp_path / "store")
    upsert_samples(spark, store, sheet, lists, entries)
    assert {(r.sample_id, r.x) for r in read_store(spark, store).collect()} == {("007", 3), ("12", 4)}
    ambient_only = spark.createDataFrame([("007", "gene", "GG", "g1", 3)], entry)
    upsert_samples(spark, store, sheet.where("sample_id = '007'"), lists, ambient_only)
    assert [(r.sample_id, r.x) for r in read_store(spark, store).collect()] == [("12", 4)]


def test_stages_after_a_changed_one_run_again(spark, tmp_path, monkeypatch):
    run_dir, runs = str(tmp_path / "run"), []

    def stage(name):
        def job():
            runs.append(name)
            if name == "gather" and len(runs) in (1, 13):  # the first run and the last one bring samples
                spark.range(1).write.mode("overwrite").parquet(f"{run_dir}/gather")
            return spark.range(1)

        return job

    monkeypatch.setattr(pipeline, "_stage_jobs", lambda *_: {s: stage(s) for s in pipeline.STAGES})
    with pytest.raises(ValueError, match="starts from the stored stage"):
        run_stages(spark, "unused", run_dir, "after_qc")
    run_stages(spark, "unused", run_dir, "only_qc")
    run_stages(spark, "unused", run_dir, "after_qc")
    assert runs == list(pipeline.STAGES)
    for _ in range(6):
        run_stages(spark, "unused", run_dir)
    assert runs[6:] == ["gather"] * 6
    run_stages(spark, "unused", run_dir)
    assert runs[12:] == list(pipeline.STAGES)


def test_a_delivery_reads_only_the_entries_of_its_day(spark):
    days = [dt.datetime(2026, 1, d, 9) for d in (1, 2)]
    sheet = spark.createDataFrame([("A", days[0]), ("B", days[1]), ("A", days[1])], "sample_id string, sequenced_at timestamp")
    rows = [(s, "gene", "AAA", f"g{i}", i) for s in "ABC" for i in range(3)]
    entries = spark.createDataFrame(rows, "sample_id string, layer string, barcode string, gene_id string, umi long")
    dealt = pipeline.entries_by_day(spark, sheet, entries)
    first, second = (dealt.where(F.col("day") == f"2026-01-0{d}").drop("day") for d in (1, 2))
    assert sorted(tuple(r) for r in first.collect()) == rows[:3]
    assert sorted(tuple(r) for r in second.collect()) == rows[:6]
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
