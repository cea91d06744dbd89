"""Summaries by cell type against plain SQL over the tables they build on."""

from __future__ import annotations

import pytest

from cellqc.operators import pooled as ops
from compare import diff

PSEUDOBULK_SQL = """
SELECT sample_id, label, gene_id, CAST(sum(x) AS BIGINT) AS umi, count(*) AS n_expressing, any_value(n_cells) AS n_cells
FROM matrix JOIN (SELECT *, count(*) OVER (PARTITION BY sample_id, label) AS n_cells FROM labels) USING (cell_id, sample_id)
WHERE x > 0 GROUP BY 1, 2, 3
"""

MARKERS_SQL = """
WITH known AS (SELECT * FROM labels WHERE label <> 'Uncertain'),
v AS (
  SELECT k.label, g.gene_id, coalesce(m.x, 0) AS x, ln(1 + coalesce(m.x, 0) * 10000.0 / k.n_counts) AS v
  FROM known k CROSS JOIN genes g LEFT JOIN matrix m ON m.cell_id = k.cell_id AND m.gene_id = g.gene_id
),
sides AS (
  SELECT l.label, v.gene_id, v.label = l.label AS inside, count(*) AS n, avg(v) AS mean,
         count(*) FILTER (WHERE x > 0) / count(*) AS frac, var_samp(v) AS var
  FROM v, (SELECT DISTINCT label FROM known) l GROUP BY 1, 2, 3
)
SELECT i.label, i.gene_id, i.n AS n_cells, i.mean AS mean_in, o.mean AS mean_out, i.frac AS frac_in, o.frac AS frac_out,
       log2((exp(i.mean) - 1 + 1e-9) / (exp(o.mean) - 1 + 1e-9)) AS log2_fold_change,
       CASE WHEN i.var / i.n + o.var / o.n > 0 THEN (i.mean - o.mean) / sqrt(i.var / i.n + o.var / o.n) END AS t_score
FROM (SELECT * FROM sides WHERE inside) i LEFT JOIN (SELECT * FROM sides WHERE NOT inside) o USING (label, gene_id)
"""


def test_marker_genes_of_a_single_label_have_nothing_to_compare_with(spark):
    cells = [("s", "a", "T"), ("s", "b", "T"), ("s", "c", "Uncertain")]
    labels = spark.createDataFrame(cells, "sample_id string, barcode string, label string")
    totals = labels.selectExpr("sample_id", "barcode", "10L AS n_counts")
    counts = spark.createDataFrame([("s", "a", "g", 10), ("s", "c", "g", 10)], "sample_id string, barcode string, gene_id string, x long")
    axis = spark.createDataFrame([("g",)], "gene_id string")
    (row,) = ops.marker_genes(counts, totals, labels, axis).collect()
    assert (row.n_cells, row.frac_in) == (2, 0.5)
    assert row.mean_out is row.frac_out is row.log2_fold_change is row.t_score is None
    assert ops.marker_genes(counts, totals, labels.limit(0), axis).isEmpty()
