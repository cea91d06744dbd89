-- Depth-normalised log expression of every non-zero count.
WITH /*common*/
SELECT sample_id, barcode, gene_id,
       ln(1 + x * 10000.0 / sum(x) OVER (PARTITION BY sample_id, barcode)) AS value
FROM counts WHERE x > 0
