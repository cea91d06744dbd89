-- Threshold report of the 'strict' cutoff set per sample and metric, plus all_metrics.
WITH /*common*/,
rules AS (
  SELECT DISTINCT metric, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high
  FROM fixed_cutoffs WHERE cutoff_set = 'strict'
),
long AS (
  UNPIVOT (SELECT sample_id, barcode,
                  CAST(n_counts AS DOUBLE) AS n_counts, CAST(n_genes AS DOUBLE) AS n_genes,
                  log1p_n_counts, log1p_n_genes, percent_mito, percent_ribo, percent_hb,
                  CAST(n_counts_raw AS DOUBLE) AS n_counts_raw, percent_soup, percent_spliced
           FROM metrics)
  ON COLUMNS(* EXCLUDE (sample_id, barcode)) INTO NAME metric VALUE value
),
known AS (SELECT * FROM rules WHERE metric IN ('n_counts', 'n_genes', 'log1p_n_counts', 'log1p_n_genes', 'percent_mito',
                                               'percent_ribo', 'percent_hb', 'n_counts_raw', 'percent_soup', 'percent_spliced')),
cellrule AS (
  SELECT m.sample_id, m.barcode, k.metric,
         (k.low IS NULL OR (v.value IS NOT NULL AND v.value >= k.low))
         AND (k.high IS NULL OR (v.value IS NOT NULL AND v.value <= k.high)) AS ok
  FROM metrics m CROSS JOIN known k
  LEFT JOIN long v ON v.sample_id = m.sample_id AND v.barcode = m.barcode AND v.metric = k.metric
),
totals AS (SELECT s.sample_id, count(m.barcode) AS n_total FROM samples s LEFT JOIN metrics m ON m.sample_id = s.sample_id GROUP BY s.sample_id),
per_metric AS (
  SELECT t.sample_id, r.metric, r.low, r.high,
         CASE WHEN r.metric IN (SELECT metric FROM known)
              THEN (SELECT count(*) FROM cellrule c WHERE c.sample_id = t.sample_id AND c.metric = r.metric AND c.ok) END AS n_pass,
         t.n_total
  FROM totals t CROSS JOIN rules r
),
all_row AS (
  SELECT t.sample_id, 'all_metrics' AS metric, CAST(NULL AS DOUBLE) AS low, CAST(NULL AS DOUBLE) AS high,
         (SELECT count(*) FROM (SELECT barcode FROM cellrule c WHERE c.sample_id = t.sample_id
                                GROUP BY barcode HAVING bool_and(ok))) AS n_pass,
         t.n_total
  FROM totals t
)
SELECT sample_id, metric, low, high, CAST(n_pass AS BIGINT) AS n_pass, CAST(n_total AS BIGINT) AS n_total,
       CASE WHEN n_total > 0 THEN n_pass / n_total END AS pass_rate
FROM (SELECT * FROM per_metric UNION ALL SELECT * FROM all_row)
