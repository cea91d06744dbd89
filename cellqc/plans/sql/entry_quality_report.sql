-- Data-quality counts of the matrix entries per sample.
WITH d AS (SELECT DISTINCT * FROM matrix_entries),
rows_ AS (SELECT sample_id, count(*) AS n_rows FROM matrix_entries GROUP BY sample_id),
dist AS (SELECT sample_id, count(*) AS n_distinct, count(*) FILTER (WHERE umi = 0) AS n_zero FROM d GROUP BY sample_id),
unknown AS (
  SELECT d.sample_id, count(*) AS n FROM d
  WHERE NOT EXISTS (SELECT 1 FROM feature_lists f WHERE f.sample_id = d.sample_id AND f.gene_id = d.gene_id)
  GROUP BY d.sample_id
),
offl AS (
  SELECT sample_id, count(DISTINCT barcode) AS n FROM d
  WHERE layer = 'gene'
    AND NOT EXISTS (SELECT 1 FROM barcode_lists b WHERE b.sample_id = d.sample_id AND b.barcode = d.barcode)
  GROUP BY sample_id
)
SELECT r.sample_id, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(r.n_rows - s.n_distinct AS BIGINT) AS n_repeats,
       CAST(s.n_zero AS BIGINT) AS n_stored_zeros, CAST(coalesce(u.n, 0) AS BIGINT) AS n_unknown_gene,
       CAST(coalesce(o.n, 0) AS BIGINT) AS n_off_list_barcodes,
       r.sample_id IN (SELECT sample_id FROM sample_sheet) AS listed
FROM rows_ r JOIN dist s USING (sample_id) LEFT JOIN unknown u USING (sample_id) LEFT JOIN offl o USING (sample_id)
