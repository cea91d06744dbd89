-- Genes on the shared axis with their unique name in the first sample and their gene-set flags.
WITH listed AS (
  SELECT DISTINCT sample_id, ordinal, gene_id, symbol, bool_or(ordinal = 1 AND contains(symbol, '_')) OVER (PARTITION BY sample_id) AS prefixed
  FROM feature_lists WHERE sample_id IN (SELECT sample_id FROM sample_sheet)
),
bare AS (
  SELECT sample_id, ordinal,
         CASE WHEN prefixed AND contains(gene_id, '_') THEN split_part(gene_id, '_', 2) ELSE gene_id END AS gene_id,
         CASE WHEN prefixed AND contains(symbol, '_') THEN split_part(symbol, '_', 2) ELSE symbol END AS symbol
  FROM listed
),
named AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, symbol ORDER BY ordinal) - 1 AS k FROM bare
),
axis AS (
  SELECT gene_id, arg_min(CASE WHEN k = 0 THEN symbol ELSE symbol || '-' || k END, (sample_id, ordinal)) AS gene_name
  FROM named GROUP BY 1 HAVING count(DISTINCT sample_id) = (SELECT count(DISTINCT sample_id) FROM sample_sheet)
),
sets AS (SELECT DISTINCT set_name, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol FROM gene_sets)
SELECT gene_id, gene_name,
       gene_name IN (SELECT symbol FROM sets WHERE set_name = 'cc') AS cc,
       gene_name IN (SELECT symbol FROM sets WHERE set_name = 'ig') AND NOT regexp_matches(gene_name, '^IGH[ADEMG][0-9]*$') AS ig,
       gene_name IN (SELECT symbol FROM sets WHERE set_name = 'tcr') AS tcr
FROM axis
