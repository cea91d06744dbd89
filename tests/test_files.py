"""Matrix and classification file discovery on a folder tree the test builds."""

from __future__ import annotations

import tempfile
from pathlib import Path

from cellqc.sources.files import discover_inputs


def _touch(p: Path) -> None:
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_bytes(b"x")


def test_first_matrix_and_classification_files(spark):
    root = Path(tempfile.mkdtemp(prefix="tree-"))
    # A: a folder matrix deeper down and a file matrix higher up: the shallower file wins
    _touch(root / "A" / "outs" / "filtered_feature_bc_matrix.h5")
    _touch(root / "A" / "outs" / "sub" / "filtered_feature_bc_matrix" / "matrix.mtx.gz")
    _touch(root / "A" / "outs" / "gem_classification.csv")
    # B: a file and a folder at the same depth: the file wins
    _touch(root / "B" / "filtered_feature_bc_matrix" / "barcodes.tsv.gz")
    _touch(root / "B" / "filtered_feature_bc_matrix_extra.h5")
    # C: only a folder
    _touch(root / "C" / "x" / "filtered_feature_bc_matrix" / "matrix.mtx.gz")
    # D: listed but has no files
    samples = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("A",)], "sample_id string")
    got = {r["sample_id"]: r for r in discover_inputs(spark, str(root), samples).collect()}
    assert got["A"]["matrix_path"] == f"{root}/A/outs/filtered_feature_bc_matrix.h5"
    assert got["A"]["classification_paths"] == [f"{root}/A/outs/gem_classification.csv"]
    assert got["B"]["matrix_path"] == f"{root}/B/filtered_feature_bc_matrix_extra.h5" and got["B"]["matrix_is_file"]
    assert got["C"]["matrix_path"] == f"{root}/C/x/filtered_feature_bc_matrix" and not got["C"]["matrix_is_file"]
    assert got["D"]["matrix_path"] is None and got["D"]["classification_paths"] == []
    assert len(got) == 4
