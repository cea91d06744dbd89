-- Pooled cell-by-gene counts on the gene axis that every sample shares.
WITH /*common*/,
named AS (
  SELECT f.sample_id, f.gene_id AS listed,
         CASE WHEN p.prefixed AND contains(f.gene_id, '_') THEN split_part(f.gene_id, '_', 2) ELSE f.gene_id END AS gene_id
  FROM feature_lists f JOIN samples USING (sample_id)
  JOIN (SELECT sample_id, bool_or(ordinal = 1 AND contains(symbol, '_')) AS prefixed FROM feature_lists GROUP BY 1) p USING (sample_id)
),
axis AS (SELECT gene_id FROM named GROUP BY 1 HAVING count(DISTINCT sample_id) = (SELECT count(*) FROM samples))
SELECT c.barcode || '-' || c.sample_id AS cell_id, c.sample_id, n.gene_id, CAST(sum(x) AS BIGINT) AS x,
       CAST(sum(raw) AS BIGINT) AS raw, CAST(sum(spliced) AS BIGINT) AS spliced,
       CAST(sum(unspliced) AS BIGINT) AS unspliced, CAST(sum(ambiguous) AS BIGINT) AS ambiguous
FROM counts c JOIN (SELECT DISTINCT * FROM named) n ON n.sample_id = c.sample_id AND n.listed = c.gene_id
JOIN axis a ON a.gene_id = n.gene_id
GROUP BY 1, 2, 3
