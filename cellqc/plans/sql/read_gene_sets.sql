-- Distinct clean symbols per gene set.
SELECT DISTINCT set_name, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol
FROM gene_sets
WHERE regexp_replace(symbol, '^\s+|\s+$', '', 'g') <> ''
