-- The files that gathering reads, from the sheet and from its sample ids alone.
SELECT DISTINCT 'sheet' AS mode, sample_id,
       coalesce(path_to_cellranger || '/filtered_feature_bc_matrix.h5', path_to_starsolo || '/output/GeneFull/filtered/') AS gene_path,
       path_to_starsolo || '/output/Velocyto/raw/' AS velocity_path,
       path_to_cellbender || '/cellbender.h5' AS denoised_path,
       coalesce(nullif(lower(trim(cell_or_nuclei, ' ' || chr(9) || chr(10) || chr(13))), ''), 'cell') AS prep
FROM sample_sheet
UNION ALL
SELECT DISTINCT 'ids', sample_id, '/data/starsolo/' || sample_id || '/output/GeneFull/filtered/',
       '/data/starsolo/' || sample_id || '/output/Velocyto/raw/', '/data/cellbender/' || sample_id || '/cellbender.h5', 'cell'
FROM sample_sheet
