-- Samples whose metadata key is repeated, missing or unlisted.
WITH listed AS (SELECT DISTINCT sample_id FROM sample_sheet),
per AS (SELECT sample_id, count(*) AS n FROM sample_meta GROUP BY sample_id)
SELECT l.sample_id, CASE WHEN p.n >= 2 THEN 'duplicate' ELSE 'missing' END AS problem, CAST(coalesce(p.n, 0) AS BIGINT) AS n_meta_rows
FROM listed l LEFT JOIN per p ON p.sample_id = l.sample_id
WHERE p.n IS NULL OR p.n >= 2
UNION ALL
SELECT p.sample_id, 'unlisted', CAST(p.n AS BIGINT) FROM per p WHERE p.sample_id NOT IN (SELECT sample_id FROM listed)
