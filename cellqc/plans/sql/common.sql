-- Shared definitions for the reference SQL of the gathered dataset (DuckDB
-- dialect, over the input tables registered as views under their names).
-- samples: one row per listed sample, latest listing wins.
sheet_rows AS (
  SELECT sample_id,
         CASE WHEN path_to_cellranger IS NOT NULL THEN 'cellranger' ELSE 'starsolo' END AS matrix_source,
         coalesce(nullif(lower(regexp_replace(cell_or_nuclei, '^\s+|\s+$', '', 'g')), ''), 'cell') AS prep,
         path_to_cellbender IS NOT NULL AS has_denoised,
         sequenced_at
  FROM sample_sheet
),
samples AS (
  SELECT r.sample_id, r.matrix_source, r.prep, r.has_denoised, r.sequenced_at,
         coalesce(l.has_gene, false) AS has_gene,
         coalesce(l.has_velocity, false) AS has_velocity
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
                                     ORDER BY sequenced_at DESC, matrix_source DESC, prep DESC, has_denoised DESC) AS rn
        FROM sheet_rows) r
  LEFT JOIN (SELECT sample_id,
                    bool_or(layer = 'gene') AS has_gene,
                    bool_or(layer IN ('spliced', 'unspliced', 'ambiguous')) AS has_velocity
             FROM matrix_entries GROUP BY sample_id) l ON l.sample_id = r.sample_id
  WHERE r.rn = 1
),
-- cells: the denoiser's list for denoised samples, else the aligner's list.
cells AS (
  SELECT DISTINCT b.sample_id,
         CASE WHEN s.matrix_source = 'cellranger' AND b.barcode LIKE '%-1'
              THEN left(b.barcode, length(b.barcode) - 2) ELSE b.barcode END AS barcode,
         b.barcode AS barcode_listed
  FROM barcode_lists b JOIN samples s ON s.sample_id = b.sample_id
  WHERE b.list_name = CASE WHEN s.has_denoised THEN 'denoised' ELSE 'filtered' END
),
entries AS (
  SELECT DISTINCT m.sample_id, m.layer,
         CASE WHEN s.matrix_source = 'cellranger' AND m.barcode LIKE '%-1'
              THEN left(m.barcode, length(m.barcode) - 2) ELSE m.barcode END AS barcode,
         m.gene_id, m.umi, s.has_denoised, s.has_velocity
  FROM matrix_entries m JOIN samples s ON s.sample_id = m.sample_id
  WHERE m.umi <> 0 AND m.layer IN ('gene', 'denoised', 'spliced', 'unspliced', 'ambiguous')
),
counts_all AS (
  SELECT e.sample_id, e.barcode, e.gene_id,
         CAST(sum(CASE WHEN e.layer = (CASE WHEN e.has_denoised THEN 'denoised' ELSE 'gene' END) THEN e.umi ELSE 0 END) AS BIGINT) AS x,
         CAST(sum(CASE WHEN e.layer = 'gene' THEN e.umi ELSE 0 END) AS BIGINT) AS raw,
         CAST(CASE WHEN bool_or(e.has_velocity) THEN sum(CASE WHEN e.layer = 'spliced' THEN e.umi ELSE 0 END) END AS BIGINT) AS spliced,
         CAST(CASE WHEN bool_or(e.has_velocity) THEN sum(CASE WHEN e.layer = 'unspliced' THEN e.umi ELSE 0 END) END AS BIGINT) AS unspliced,
         CAST(CASE WHEN bool_or(e.has_velocity) THEN sum(CASE WHEN e.layer = 'ambiguous' THEN e.umi ELSE 0 END) END AS BIGINT) AS ambiguous
  FROM entries e JOIN cells c ON c.sample_id = e.sample_id AND c.barcode = e.barcode
  GROUP BY e.sample_id, e.barcode, e.gene_id
),
counts AS (
  SELECT * FROM counts_all
  WHERE x <> 0 OR raw <> 0 OR coalesce(spliced, 0) <> 0 OR coalesce(unspliced, 0) <> 0 OR coalesce(ambiguous, 0) <> 0
),
gene_class AS (
  SELECT sample_id, gene_id,
         bool_or(starts_with(symbol, 'MT-')) AS is_mito,
         bool_or(starts_with(symbol, 'RPL') OR starts_with(symbol, 'RPS')) AS is_ribo,
         bool_or(starts_with(symbol, 'HB')) AS is_hb
  FROM feature_lists GROUP BY sample_id, gene_id
),
per_cell AS (
  SELECT c.sample_id, c.barcode,
         sum(c.x) AS n_counts,
         count(*) FILTER (WHERE c.x > 0) AS n_genes,
         sum(CASE WHEN g.is_mito THEN c.x ELSE 0 END) AS mito,
         sum(CASE WHEN g.is_ribo THEN c.x ELSE 0 END) AS ribo,
         sum(CASE WHEN g.is_hb THEN c.x ELSE 0 END) AS hb,
         sum(c.raw) AS n_counts_raw,
         sum(c.spliced) AS spl,
         sum(c.unspliced) AS unspl
  FROM counts c LEFT JOIN gene_class g ON g.sample_id = c.sample_id AND g.gene_id = c.gene_id
  GROUP BY c.sample_id, c.barcode
),
metrics AS (
  SELECT c.sample_id, c.barcode,
         CAST(coalesce(p.n_counts, 0) AS BIGINT) AS n_counts,
         CAST(coalesce(p.n_genes, 0) AS BIGINT) AS n_genes,
         ln(1 + coalesce(p.n_counts, 0)) AS log1p_n_counts,
         ln(1 + coalesce(p.n_genes, 0)) AS log1p_n_genes,
         CASE WHEN coalesce(p.n_counts, 0) > 0 THEN 100.0 * p.mito / p.n_counts END AS percent_mito,
         CASE WHEN coalesce(p.n_counts, 0) > 0 THEN 100.0 * p.ribo / p.n_counts END AS percent_ribo,
         CASE WHEN coalesce(p.n_counts, 0) > 0 THEN 100.0 * p.hb / p.n_counts END AS percent_hb,
         CAST(coalesce(p.n_counts_raw, 0) AS BIGINT) AS n_counts_raw,
         CASE WHEN coalesce(p.n_counts_raw, 0) > 0 THEN (1 - coalesce(p.n_counts, 0) / p.n_counts_raw) * 100 END AS percent_soup,
         CASE WHEN s.has_velocity THEN
              CASE WHEN coalesce(p.spl, 0) + coalesce(p.unspl, 0) = 0 THEN 0.0
                   ELSE 100.0 * coalesce(p.spl, 0) / (coalesce(p.spl, 0) + coalesce(p.unspl, 0)) END
         END AS percent_spliced
  FROM cells c
  LEFT JOIN per_cell p ON p.sample_id = c.sample_id AND p.barcode = c.barcode
  JOIN samples s ON s.sample_id = c.sample_id
),
passes AS (
  SELECT sample_id, barcode,
         coalesce(n_counts >= 1000 AND n_genes >= 200 AND percent_mito < 20, false) AS passed
  FROM metrics
)
