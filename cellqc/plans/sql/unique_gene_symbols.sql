-- Per-sample gene names for pooling: genome prefix stripped, repeats made unique in file order.
WITH firsts AS (
  SELECT sample_id, bool_or(ordinal = 1 AND contains(symbol, '_')) AS prefixed
  FROM feature_lists GROUP BY sample_id
),
named AS (
  SELECT DISTINCT f.sample_id, f.ordinal, f.gene_id,
         CASE WHEN p.prefixed AND contains(f.symbol, '_') THEN split_part(f.symbol, '_', 2) ELSE f.symbol END AS name
  FROM feature_lists f JOIN firsts p ON p.sample_id = f.sample_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, name ORDER BY ordinal) - 1 AS k FROM named
)
SELECT sample_id, ordinal, gene_id, CASE WHEN k = 0 THEN name ELSE name || '-' || CAST(k AS VARCHAR) END AS gene_name
FROM numbered
