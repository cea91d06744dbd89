-- Subset mode: species filter and the 'strict' cutoffs, with per-sample metadata.
WITH /*common*/,
calls AS (SELECT DISTINCT sample_id, barcode, "call" FROM species_calls),
rules AS (
  SELECT DISTINCT metric, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high
  FROM fixed_cutoffs WHERE cutoff_set = 'strict'
),
kept AS (
  SELECT m.* FROM metrics m JOIN cells c ON c.sample_id = m.sample_id AND c.barcode = m.barcode
  WHERE m.sample_id NOT IN (SELECT sample_id FROM calls)
     OR EXISTS (SELECT 1 FROM calls k WHERE k.sample_id = c.sample_id AND k.barcode = c.barcode_listed AND k."call" = 'GRCh38')
),
long AS (
  SELECT sample_id, barcode, 'n_counts' AS metric, CAST(n_counts AS DOUBLE) AS value FROM kept
  UNION ALL SELECT sample_id, barcode, 'n_genes', CAST(n_genes AS DOUBLE) FROM kept
  UNION ALL SELECT sample_id, barcode, 'percent_mito', percent_mito FROM kept
  UNION ALL SELECT sample_id, barcode, 'percent_hb', percent_hb FROM kept
  UNION ALL SELECT sample_id, barcode, 'percent_ribo', percent_ribo FROM kept
  UNION ALL SELECT sample_id, barcode, 'percent_soup', percent_soup FROM kept
  UNION ALL SELECT sample_id, barcode, 'percent_spliced', percent_spliced FROM kept
),
failing AS (
  SELECT DISTINCT l.sample_id, l.barcode FROM long l JOIN rules r ON r.metric = l.metric
  WHERE NOT ((r.low IS NULL OR (l.value IS NOT NULL AND l.value >= r.low))
             AND (r.high IS NULL OR (l.value IS NOT NULL AND l.value <= r.high)))
),
meta AS (
  SELECT sample_id, CASE WHEN count(*) = 1 THEN max(donor_id) END AS donor_id,
         CASE WHEN count(*) = 1 THEN lower(trim(max(tissue))) END AS tissue
  FROM sample_meta GROUP BY sample_id
)
SELECT k.sample_id, k.barcode, k.n_counts, k.n_genes, k.percent_mito, k.percent_hb, m.donor_id, m.tissue
FROM kept k LEFT JOIN meta m ON m.sample_id = k.sample_id
WHERE NOT EXISTS (SELECT 1 FROM failing f WHERE f.sample_id = k.sample_id AND f.barcode = k.barcode)
