-- Counts, genes and gene-class shares of every gathered cell in each of its layers.
WITH /*common*/,
long_counts AS (
  SELECT sample_id, barcode, gene_id, 'raw' AS layer, raw AS n FROM counts
  UNION ALL SELECT sample_id, barcode, gene_id, 'spliced', spliced FROM counts
  UNION ALL SELECT sample_id, barcode, gene_id, 'unspliced', unspliced FROM counts
),
sums AS (
  SELECT l.sample_id, l.barcode, l.layer, sum(n) AS n_counts, count(*) FILTER (WHERE n > 0) AS n_genes,
         sum(n) FILTER (WHERE is_mito) AS mito, sum(n) FILTER (WHERE is_ribo) AS ribo, sum(n) FILTER (WHERE is_hb) AS hb
  FROM long_counts l LEFT JOIN gene_class USING (sample_id, gene_id) GROUP BY 1, 2, 3
),
wanted AS (
  SELECT c.sample_id, c.barcode, l.layer
  FROM cells c JOIN samples s USING (sample_id), (VALUES ('raw'), ('spliced'), ('unspliced')) l(layer)
  WHERE l.layer = 'raw' OR s.has_velocity
)
SELECT sample_id, barcode, layer, CAST(coalesce(n_counts, 0) AS BIGINT) AS n_counts, coalesce(n_genes, 0) AS n_genes,
       CASE WHEN n_counts > 0 THEN 100.0 * coalesce(mito, 0) / n_counts END AS percent_mito,
       CASE WHEN n_counts > 0 THEN 100.0 * coalesce(ribo, 0) / n_counts END AS percent_ribo,
       CASE WHEN n_counts > 0 THEN 100.0 * coalesce(hb, 0) / n_counts END AS percent_hb
FROM wanted LEFT JOIN sums USING (sample_id, barcode, layer)
