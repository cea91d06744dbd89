-- Counts of every sample's first filtered matrix, from the text of its three files.
WITH folders AS (
  SELECT sample_id, path AS folder FROM output_files
  WHERE is_folder AND starts_with(split_part(path, '/', -1), 'filtered_feature_bc_matrix')
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY length(path) - length(replace(path, '/', '')), path) = 1
),
matrix AS (
  SELECT sample_id, line, row_number() OVER (PARTITION BY sample_id ORDER BY line_no) AS nr
  FROM output_lines JOIN folders ON path = folder || '/matrix.mtx.gz' WHERE NOT starts_with(line, '%')
),
entries AS (
  SELECT sample_id, split_part(line, ' ', 1)::BIGINT AS gene, split_part(line, ' ', 2)::BIGINT AS cell, split_part(line, ' ', 3)::BIGINT AS n
  FROM matrix WHERE nr > 1
),
genes AS (
  SELECT sample_id, line_no AS gene, split_part(line, chr(9), 1) AS gene_id, split_part(line, chr(9), 2) AS symbol
  FROM output_lines JOIN folders ON path = folder || '/features.tsv.gz'
)
SELECT e.sample_id, regexp_replace(b.line, '-1$', '') AS barcode, g.gene_id, any_value(s.symbol) AS symbol, CAST(sum(e.n) AS BIGINT) AS umi
FROM entries e JOIN genes g USING (sample_id, gene)
JOIN (SELECT sample_id, line_no, line FROM output_lines JOIN folders ON path = folder || '/barcodes.tsv.gz') b
  ON b.sample_id = e.sample_id AND b.line_no = e.cell
JOIN (SELECT sample_id, gene_id, arg_min(symbol, gene) AS symbol FROM genes GROUP BY 1, 2) s ON s.sample_id = g.sample_id AND s.gene_id = g.gene_id
GROUP BY 1, 2, 3 HAVING sum(e.n) <> 0
