-- Pooled cell ids barcode-sample.
WITH /*common*/
SELECT sample_id, barcode, barcode || '-' || sample_id AS cell_id FROM cells
