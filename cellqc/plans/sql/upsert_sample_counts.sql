-- The store after every delivery: the layered counts of all listed samples, as a full rebuild gives them.
WITH /*common*/
SELECT sample_id, barcode, gene_id, x, raw, spliced, unspliced, ambiguous FROM counts
