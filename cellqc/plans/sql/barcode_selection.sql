-- Cell barcodes of denoised samples under both selection modes.
SELECT DISTINCT d.sample_id, 'cellbender' AS mode, d.barcode
FROM barcode_lists d WHERE d.list_name = 'denoised'
UNION ALL
SELECT DISTINCT d.sample_id, 'starsolo', d.barcode
FROM barcode_lists d
WHERE d.list_name = 'denoised'
  AND EXISTS (SELECT 1 FROM barcode_lists f
              WHERE f.list_name = 'filtered' AND f.sample_id = d.sample_id AND f.barcode = d.barcode)
