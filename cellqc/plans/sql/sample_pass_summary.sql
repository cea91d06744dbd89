-- Per sample: cells, default passes and the failed / empty / oversized flags.
WITH /*common*/,
per_sample AS (
  SELECT s.sample_id,
         CAST(count(p.barcode) AS BIGINT) AS total_cell_count,
         CAST(count(p.barcode) FILTER (WHERE p.passed) AS BIGINT) AS pass_count
  FROM samples s LEFT JOIN passes p ON p.sample_id = s.sample_id
  GROUP BY s.sample_id
)
SELECT sample_id, total_cell_count, pass_count,
       CASE WHEN total_cell_count > 0 THEN pass_count / total_cell_count END AS pass_frac,
       coalesce(pass_count / nullif(total_cell_count, 0) < 0.1, true) AND pass_count < 100 AS failed,
       pass_count = 0 AS empty,
       pass_count > 10000 AS oversized
FROM per_sample
