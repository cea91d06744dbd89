-- Per sample, listed gene and layer: total counts and expressing cells.
WITH /*common*/,
listed AS (SELECT DISTINCT f.sample_id, f.gene_id FROM feature_lists f JOIN samples s ON s.sample_id = f.sample_id),
per_gene AS (
  SELECT sample_id, gene_id,
         sum(x) AS cx, count(*) FILTER (WHERE x > 0) AS nx,
         sum(raw) AS cr, count(*) FILTER (WHERE raw > 0) AS nr,
         sum(spliced) AS cs, count(*) FILTER (WHERE spliced > 0) AS ns,
         sum(unspliced) AS cu, count(*) FILTER (WHERE unspliced > 0) AS nu
  FROM counts GROUP BY sample_id, gene_id
),
wide AS (
  SELECT l.sample_id, l.gene_id, s.has_velocity, p.*
  FROM listed l JOIN samples s ON s.sample_id = l.sample_id
  LEFT JOIN per_gene p ON p.sample_id = l.sample_id AND p.gene_id = l.gene_id
)
SELECT sample_id, gene_id, 'x' AS layer, CAST(coalesce(cx, 0) AS BIGINT) AS n_counts, CAST(coalesce(nx, 0) AS BIGINT) AS n_cells FROM wide
UNION ALL
SELECT sample_id, gene_id, 'raw', CAST(coalesce(cr, 0) AS BIGINT), CAST(coalesce(nr, 0) AS BIGINT) FROM wide
UNION ALL
SELECT sample_id, gene_id, 'spliced', CAST(coalesce(cs, 0) AS BIGINT), CAST(coalesce(ns, 0) AS BIGINT) FROM wide WHERE has_velocity
UNION ALL
SELECT sample_id, gene_id, 'unspliced', CAST(coalesce(cu, 0) AS BIGINT), CAST(coalesce(nu, 0) AS BIGINT) FROM wide WHERE has_velocity
