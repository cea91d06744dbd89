-- Unspliced counts of each cell and gene against what a line through the origin predicts from the spliced ones.
WITH /*common*/,
totals AS (SELECT sample_id, barcode, sum(spliced) AS s_all, sum(unspliced) AS u_all FROM counts GROUP BY 1, 2),
scaled AS (
  SELECT sample_id, barcode, gene_id,
         coalesce(10000.0::DOUBLE * spliced / nullif(s_all, 0)::DOUBLE, 0) AS s,
         coalesce(10000.0::DOUBLE * unspliced / nullif(u_all, 0)::DOUBLE, 0) AS u
  FROM counts JOIN totals USING (sample_id, barcode) WHERE spliced > 0 OR unspliced > 0
),
slopes AS (
  SELECT sample_id, gene_id, sum(s * u) / sum(s * s) AS slope FROM scaled GROUP BY 1, 2 HAVING sum(s * s) > 0
)
SELECT sample_id, barcode, gene_id, s AS spliced_norm, u AS unspliced_norm,
       slope * s AS expected_unspliced, u - slope * s AS velocity
FROM scaled JOIN slopes USING (sample_id, gene_id)
