"""Jobs that must refuse bad input do so before doing large work."""

from __future__ import annotations

import datetime as dt

import pytest

from cellqc.operators.audit import MetadataError, check_metadata, metadata_audit
from cellqc.operators.gather import GatherError, gather
from cellqc.plans import queries as q
from cellqc.sources.rules import RuleError, read_qc_priors
from cellqc.sources.sheet import SheetError, check_sample_sheet, read_sample_sheet, validate_sample_sheet

SHEET_COLS = "sample_id string, path_to_starsolo string, path_to_cellranger string, " \
    "path_to_cellbender string, cell_or_nuclei string, sequenced_at timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_sheet_with_differing_rows_is_rejected(spark, odd_dir):
    with pytest.raises(SheetError):
        q.read_sample_sheet(spark, odd_dir)


def test_sheet_prep_is_cleaned_and_unknown_prep_rejected(spark):
    ok = spark.createDataFrame(
        [("A", "/a", None, None, "  NUCLEI\t", T0), ("A", "/a", None, None, "nuclei", T0), ("B", None, "/b", "/c", None, T0)],
        SHEET_COLS,
    )
    rows = {r["sample_id"]: r for r in read_sample_sheet(ok).collect()}
    assert rows["A"]["prep"] == "nuclei" and rows["A"]["matrix_source"] == "starsolo"
    assert rows["B"]["prep"] == "cell" and rows["B"]["matrix_source"] == "cellranger"
    assert rows["B"]["has_denoised"] is True
    bad = spark.createDataFrame([("C", "/a", None, None, "organoid", T0)], SHEET_COLS)
    with pytest.raises(SheetError):
        read_sample_sheet(bad)


def test_sheet_validation_lists_problems_and_stops_the_run(spark):
    sheet = spark.createDataFrame(
        [
            ("A", "/a", None, None, "cell", T0),
            ("A", "/a", None, None, "cell", T0),
            ("B", None, None, None, None, T0),
            ("C", "/c", "/c2", None, " Cell ", T0),
            ("D", "/d", None, None, "tissue", T0),
        ],
        SHEET_COLS,
    )
    entries = spark.createDataFrame(
        [("A", "gene", "AC", "G1", 1, T0), ("C", "gene", "AC", "G1", 1, T0), ("D", "spliced", "AC", "G1", 1, T0)],
        "sample_id string, layer string, barcode string, gene_id string, umi bigint, loaded_at timestamp",
    )
    problems = validate_sample_sheet(sheet, entries)
    found = {(r["sample_id"], r["problem"]) for r in problems.collect()}
    assert found == {
        ("A", "repeated"),
        ("B", "no_matrix_path"),
        ("B", "no_gene_entries"),
        ("C", "two_matrix_paths"),
        ("D", "unknown_prep"),
        ("D", "no_gene_entries"),
    }
    with pytest.raises(SheetError):
        check_sample_sheet(problems)
    check_sample_sheet(problems.filter("problem = 'repeated'"))


def test_prior_bounds_parse_and_reject_garbage(spark):
    cols = "rule_set string, metric string, min string, max string, scale string, side string, min_pass_rate double"
    priors = spark.createDataFrame(
        [("r", "a", " 12.5 ", "None", "log", "both", 0.1), ("r", "b", "", "  ", "log", "both", 0.1), ("r", "c", None, "NONE", "log", "both", 0.1)],
        cols,
    )
    rows = {r["metric"]: r for r in read_qc_priors(priors).collect()}
    assert rows["a"]["min_value"] == 12.5 and rows["a"]["max_value"] is None
    assert rows["b"]["min_value"] is None and rows["b"]["max_value"] is None
    assert rows["c"]["min_value"] is None and rows["c"]["max_value"] is None
    bad = spark.createDataFrame([("r", "a", "12,5", None, "log", "both", 0.1)], cols)
    with pytest.raises(RuleError):
        read_qc_priors(bad)


def test_gather_fails_without_gene_entries(spark):
    sheet = spark.createDataFrame([("A", "/a", None, None, "cell", T0)], SHEET_COLS)
    lists = spark.createDataFrame([("A", "filtered", "AC")], "sample_id string, list_name string, barcode string")
    entries = spark.createDataFrame(
        [("A", "spliced", "AC", "G1", 3, T0)],
        "sample_id string, layer string, barcode string, gene_id string, umi bigint, loaded_at timestamp",
    )
    with pytest.raises(GatherError):
        gather(sheet, lists, entries)


def test_repeated_metadata_key_fails_finalize(spark, sf001):
    from cellqc.sources.tables import Inputs

    inp = Inputs(spark, sf001)
    audit = metadata_audit(inp.sample_sheet, inp.sample_meta)
    with pytest.raises(MetadataError):
        check_metadata(audit)
