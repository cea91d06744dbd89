-- Counts of each gene in cells and in empty droplets, from the unfiltered matrix beside the filtered one.
WITH filtered AS (
  SELECT sample_id, path AS folder FROM output_files
  WHERE is_folder AND starts_with(split_part(path, '/', -1), 'filtered_feature_bc_matrix')
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY length(path) - length(replace(path, '/', '')), path) = 1
),
folders AS (
  SELECT DISTINCT f.sample_id, o.path AS folder FROM filtered f JOIN output_files o
  ON o.sample_id = f.sample_id AND o.is_folder AND o.path = regexp_replace(f.folder, '[^/]*$', '') || 'raw_feature_bc_matrix'
),
entries AS (
  SELECT sample_id, split_part(line, ' ', 1)::BIGINT AS gene, split_part(line, ' ', 2)::BIGINT AS cell, split_part(line, ' ', 3)::BIGINT AS n
  FROM (SELECT sample_id, line, row_number() OVER (PARTITION BY sample_id ORDER BY line_no) AS nr
        FROM output_lines JOIN folders ON path = folder || '/matrix.mtx.gz' WHERE NOT starts_with(line, '%')) WHERE nr > 1
),
cells AS (
  SELECT DISTINCT sample_id, regexp_replace(line, '-1$', '') AS barcode
  FROM output_lines JOIN filtered ON path = folder || '/barcodes.tsv.gz'
),
counts AS (
  SELECT e.sample_id, split_part(g.line, chr(9), 1) AS gene_id, e.n, c.barcode IS NOT NULL AS is_cell
  FROM entries e JOIN folders f ON f.sample_id = e.sample_id
  JOIN output_lines g ON g.path = f.folder || '/features.tsv.gz' AND g.line_no = e.gene
  JOIN output_lines b ON b.path = f.folder || '/barcodes.tsv.gz' AND b.line_no = e.cell
  LEFT JOIN cells c ON c.sample_id = e.sample_id AND c.barcode = regexp_replace(b.line, '-1$', '')
),
genes AS (
  SELECT sample_id, gene_id, coalesce(sum(n) FILTER (is_cell), 0)::BIGINT AS cell_umi,
         coalesce(sum(n) FILTER (NOT is_cell), 0)::BIGINT AS ambient_umi
  FROM counts GROUP BY 1, 2 HAVING sum(n) <> 0
)
SELECT *, cell_umi / nullif(sum(cell_umi) OVER (PARTITION BY sample_id), 0)::DOUBLE AS cell_share,
       ambient_umi / nullif(sum(ambient_umi) OVER (PARTITION BY sample_id), 0)::DOUBLE AS ambient_share
FROM genes
