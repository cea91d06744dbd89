"""Compare a Spark job with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "sample_sheet",
    "sample_meta",
    "barcode_lists",
    "feature_lists",
    "matrix_entries",
    "species_calls",
    "qc_priors",
    "fixed_cutoffs",
    "gene_sets",
    "celltype_weights",
    "output_files",
    "output_lines",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def diff(spark_df, expected: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark result and an expected frame, ignoring row order."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=lambda r: tuple((x is None, str(x)) for x in r))
    e = sorted(_rows(expected, cols), key=lambda r: tuple((x is None, str(x)) for x in r))
    bad = 0
    for rg, re_ in zip(g, e):
        if not all(_close(a, b, rel) for a, b in zip(rg, re_)):
            bad += 1
            if bad <= limit:
                problems.append(f"got {rg} expected {re_}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
