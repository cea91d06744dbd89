-- Clean sample sheet: one row per sample.
WITH /*common*/
SELECT DISTINCT sample_id, matrix_source, prep, has_denoised, sequenced_at FROM sheet_rows
