-- Histogram over samples of log10(1 + passing cells), 100 equal bins.
WITH /*common*/,
per_sample AS (
  SELECT s.sample_id, log10(1 + count(p.barcode) FILTER (WHERE p.passed)) AS v
  FROM samples s LEFT JOIN passes p ON p.sample_id = s.sample_id GROUP BY s.sample_id
),
rng AS (SELECT min(v) AS lo, (max(v) - min(v)) / 100.0 AS w FROM per_sample),
binned AS (
  SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((p.v - r.lo) / r.w) AS INTEGER), 99) ELSE 0 END AS bin
  FROM per_sample p, rng r
)
SELECT CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * r.w AS lower_edge,
       CAST((SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS BIGINT) AS n_samples
FROM range(0, 100) b(bin), rng r
