-- Cells and genes of GRCh38 kept per mixed-species sample.
WITH /*common*/,
calls AS (SELECT DISTINCT sample_id, barcode, "call" FROM species_calls),
with_calls AS (SELECT DISTINCT sample_id FROM calls WHERE sample_id IN (SELECT sample_id FROM samples)),
sc AS (
  SELECT c.sample_id, c.barcode, coalesce(k."call" = 'GRCh38', false) AS kept
  FROM cells c JOIN with_calls w ON w.sample_id = c.sample_id
  LEFT JOIN calls k ON k.sample_id = c.sample_id AND k.barcode = c.barcode_listed
),
genes AS (SELECT DISTINCT sample_id, gene_id FROM feature_lists WHERE starts_with(gene_id, 'GRCh38_'))
SELECT w.sample_id,
       CAST((SELECT count(*) FROM sc WHERE sc.sample_id = w.sample_id) AS BIGINT) AS n_cells,
       CAST((SELECT count(*) FROM sc WHERE sc.sample_id = w.sample_id AND sc.kept) AS BIGINT) AS n_cells_kept,
       CAST((SELECT count(*) FROM genes g WHERE g.sample_id = w.sample_id) AS BIGINT) AS n_genes_kept,
       CAST(coalesce((SELECT sum(x) FROM counts ct
                      JOIN sc ON sc.sample_id = ct.sample_id AND sc.barcode = ct.barcode AND sc.kept
                      JOIN genes g ON g.sample_id = ct.sample_id AND g.gene_id = ct.gene_id
                      WHERE ct.sample_id = w.sample_id), 0) AS BIGINT) AS n_counts_kept
FROM with_calls w
