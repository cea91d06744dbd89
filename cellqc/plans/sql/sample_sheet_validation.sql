-- Problems found on the sample sheet, one row per sample and problem.
WITH per AS (
  SELECT sample_id,
         count(*) >= 2 AS repeated,
         bool_or(path_to_starsolo IS NULL AND path_to_cellranger IS NULL) AS no_matrix_path,
         bool_or(path_to_starsolo IS NOT NULL AND path_to_cellranger IS NOT NULL) AS two_matrix_paths,
         bool_or(cell_or_nuclei IS NOT NULL
                 AND lower(regexp_replace(cell_or_nuclei, '^\s+|\s+$', '', 'g')) NOT IN ('cell', 'nuclei')) AS unknown_prep
  FROM sample_sheet GROUP BY sample_id
),
flags AS (
  SELECT p.*, NOT EXISTS (SELECT 1 FROM matrix_entries m WHERE m.sample_id = p.sample_id AND m.layer = 'gene') AS no_gene_entries
  FROM per p
)
SELECT sample_id, 'repeated' AS problem FROM flags WHERE repeated
UNION ALL SELECT sample_id, 'no_matrix_path' FROM flags WHERE no_matrix_path
UNION ALL SELECT sample_id, 'two_matrix_paths' FROM flags WHERE two_matrix_paths
UNION ALL SELECT sample_id, 'unknown_prep' FROM flags WHERE unknown_prep
UNION ALL SELECT sample_id, 'no_gene_entries' FROM flags WHERE no_gene_entries
