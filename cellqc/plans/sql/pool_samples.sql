-- Pooled per-gene totals on the gene axis shared by every pooled sample.
WITH /*common*/,
firsts AS (SELECT sample_id, bool_or(ordinal = 1 AND contains(symbol, '_')) AS prefixed FROM feature_lists GROUP BY sample_id),
named AS (
  SELECT f.sample_id, f.ordinal, f.gene_id AS listed_gene_id,
         CASE WHEN p.prefixed AND contains(f.gene_id, '_') THEN split_part(f.gene_id, '_', 2) ELSE f.gene_id END AS gene_id,
         CASE WHEN p.prefixed AND contains(f.symbol, '_') THEN split_part(f.symbol, '_', 2) ELSE f.symbol END AS symbol
  FROM feature_lists f JOIN firsts p ON p.sample_id = f.sample_id
  WHERE f.sample_id IN (SELECT sample_id FROM samples)
),
axis AS (
  SELECT gene_id, arg_min(symbol, sample_id || '|' || lpad(CAST(ordinal AS VARCHAR), 12, '0')) AS symbol
  FROM named GROUP BY gene_id
  HAVING count(DISTINCT sample_id) = (SELECT count(*) FROM samples)
),
mapped AS (
  SELECT c.sample_id, c.barcode, n.gene_id, sum(c.x) AS x, sum(c.raw) AS raw, sum(c.spliced) AS spliced, sum(c.unspliced) AS unspliced
  FROM counts c JOIN (SELECT DISTINCT sample_id, listed_gene_id, gene_id FROM named) n
    ON n.sample_id = c.sample_id AND n.listed_gene_id = c.gene_id
  GROUP BY 1, 2, 3
),
tot AS (
  SELECT gene_id, sum(x) AS cx, count(*) FILTER (WHERE x > 0) AS nx, sum(raw) AS cr, sum(spliced) AS cs, sum(unspliced) AS cu
  FROM mapped GROUP BY gene_id
)
SELECT a.gene_id, a.symbol, CAST(coalesce(t.cx, 0) AS BIGINT) AS n_counts_x, CAST(coalesce(t.nx, 0) AS BIGINT) AS n_cells_x,
       CAST(coalesce(t.cr, 0) AS BIGINT) AS n_counts_raw, CAST(coalesce(t.cs, 0) AS BIGINT) AS n_counts_spliced,
       CAST(coalesce(t.cu, 0) AS BIGINT) AS n_counts_unspliced
FROM axis a LEFT JOIN tot t ON t.gene_id = a.gene_id
