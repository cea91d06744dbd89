-- Layered counts per sample, cell and gene over the called cells.
WITH /*common*/
SELECT sample_id, barcode, gene_id, x, raw, spliced, unspliced, ambiguous FROM counts
