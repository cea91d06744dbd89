-- 2-D bins of log counts against mito share with the default-pass share.
WITH /*common*/
SELECT m.sample_id, CAST(floor(m.log1p_n_counts / 0.25) AS INTEGER) AS count_bin,
       CAST(floor(m.percent_mito / 2) AS INTEGER) AS mito_bin,
       count(*) AS n_cells, avg(CASE WHEN p.passed THEN 1.0 ELSE 0.0 END) AS frac_passed
FROM metrics m JOIN passes p ON p.sample_id = m.sample_id AND p.barcode = m.barcode
WHERE m.percent_mito IS NOT NULL
GROUP BY 1, 2, 3
