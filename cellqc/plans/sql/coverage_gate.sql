-- Whether doublet scoring runs per sample: enough listed genes with positive counts.
WITH /*common*/,
listed AS (SELECT f.sample_id, count(DISTINCT f.gene_id) AS n FROM feature_lists f GROUP BY f.sample_id),
positive AS (
  SELECT sample_id, count(*) AS n FROM (
    SELECT c.sample_id, c.gene_id FROM counts c
    JOIN (SELECT DISTINCT sample_id, gene_id FROM feature_lists) f ON f.sample_id = c.sample_id AND f.gene_id = c.gene_id
    GROUP BY c.sample_id, c.gene_id HAVING sum(c.x) > 0) t
  GROUP BY sample_id
)
SELECT s.sample_id, CAST(coalesce(l.n, 0) AS BIGINT) AS n_genes_listed, CAST(coalesce(p.n, 0) AS BIGINT) AS n_genes_positive,
       coalesce(p.n, 0) >= 0.2 * coalesce(l.n, 0) AS scored
FROM samples s LEFT JOIN listed l ON l.sample_id = s.sample_id LEFT JOIN positive p ON p.sample_id = s.sample_id
