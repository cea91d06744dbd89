-- Default filter flag of every gathered cell.
WITH /*common*/
SELECT sample_id, barcode, passed FROM passes
