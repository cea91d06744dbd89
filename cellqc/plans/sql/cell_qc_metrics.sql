-- Per-cell QC metrics of every gathered cell.
WITH /*common*/
SELECT sample_id, barcode, n_counts, n_genes, log1p_n_counts, log1p_n_genes, percent_mito, percent_ribo,
       percent_hb, n_counts_raw, percent_soup, percent_spliced
FROM metrics
