-- Counts of the cells in the aligner's folders that are called GRCh38 and within the 'strict' cutoffs.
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
),
counts AS (
SELECT e.sample_id, regexp_replace(b.line, '-1$', '') AS barcode, g.gene_id, any_value(s.symbol) AS symbol, CAST(sum(e.n) AS BIGINT) AS umi
FROM entries e JOIN genes g USING (sample_id, gene)
JOIN (SELECT sample_id, line_no, line FROM output_lines JOIN folders ON path = folder || '/barcodes.tsv.gz') b
  ON b.sample_id = e.sample_id AND b.line_no = e.cell
JOIN (SELECT sample_id, gene_id, arg_min(symbol, gene) AS symbol FROM genes GROUP BY 1, 2) s ON s.sample_id = g.sample_id AND s.gene_id = g.gene_id
GROUP BY 1, 2, 3 HAVING sum(e.n) <> 0
),
called AS (
  SELECT DISTINCT sample_id, path FROM output_files
  WHERE NOT is_folder AND starts_with(split_part(path, '/', -1), 'gem_classification')
),
wanted AS (
  SELECT DISTINCT sample_id, regexp_replace(split_part(line, ',', 1), '-1$', '') AS barcode
  FROM output_lines JOIN called USING (path) WHERE line_no > 1 AND split_part(line, ',', 4) = 'GRCh38'
),
metrics AS (
  SELECT sample_id, barcode, sum(umi) AS n_counts, count(*) FILTER (umi > 0) AS n_genes,
         100.0 * coalesce(sum(umi) FILTER (starts_with(symbol, 'MT-')), 0) / nullif(sum(umi), 0) AS percent_mito
  FROM counts GROUP BY 1, 2
),
rules AS (SELECT DISTINCT metric, low, high FROM fixed_cutoffs WHERE cutoff_set = 'strict'),
long AS (
  SELECT sample_id, barcode, 'n_counts' AS metric, n_counts::DOUBLE AS value FROM metrics
  UNION ALL SELECT sample_id, barcode, 'n_genes', n_genes FROM metrics
  UNION ALL SELECT sample_id, barcode, 'percent_mito', percent_mito FROM metrics
),
failing AS (
  SELECT DISTINCT sample_id, barcode FROM long JOIN rules USING (metric)
  WHERE NOT coalesce((low IS NULL OR value >= low) AND (high IS NULL OR value <= high), false)
)
SELECT sample_id, barcode, gene_id, symbol AS gene_name, umi FROM counts
WHERE (sample_id, barcode) NOT IN (SELECT (sample_id, barcode) FROM failing)
  AND (sample_id NOT IN (SELECT sample_id FROM called)
       OR (starts_with(gene_id, 'GRCh38_') AND (sample_id, barcode) IN (SELECT (sample_id, barcode) FROM wanted)))
