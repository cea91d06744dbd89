-- Cell-cycle, immunoglobulin (constant regions excluded) and T-cell receptor flags per listed symbol.
WITH sets AS (
  SELECT DISTINCT set_name, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol
  FROM gene_sets WHERE regexp_replace(symbol, '^\s+|\s+$', '', 'g') <> ''
)
SELECT f.symbol,
       EXISTS (SELECT 1 FROM sets s WHERE s.set_name = 'cc' AND s.symbol = f.symbol) AS cc,
       EXISTS (SELECT 1 FROM sets s WHERE s.set_name = 'ig' AND s.symbol = f.symbol)
         AND NOT regexp_full_match(f.symbol, 'IGH[ADEMG][0-9]*') AS ig,
       EXISTS (SELECT 1 FROM sets s WHERE s.set_name = 'tcr' AND s.symbol = f.symbol) AS tcr
FROM (SELECT DISTINCT symbol FROM feature_lists) f
