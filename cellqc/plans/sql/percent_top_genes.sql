-- Share of each cell's counts held by its 50 highest-count genes.
WITH /*common*/,
ranked AS (
  SELECT sample_id, barcode, x, row_number() OVER (PARTITION BY sample_id, barcode ORDER BY x DESC, gene_id) AS rk
  FROM counts WHERE x > 0
),
agg AS (
  SELECT sample_id, barcode, sum(x) AS total, sum(CASE WHEN rk <= 50 THEN x ELSE 0 END) AS top
  FROM ranked GROUP BY sample_id, barcode
)
SELECT c.sample_id, c.barcode, CASE WHEN a.total > 0 THEN 100.0 * a.top / a.total END AS percent_top_50
FROM cells c LEFT JOIN agg a ON a.sample_id = c.sample_id AND a.barcode = c.barcode
