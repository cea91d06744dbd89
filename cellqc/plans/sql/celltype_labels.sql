-- Best class, its probability and Uncertain below 0.3, per cell and cell-type model.
WITH /*common*/,
weights AS (SELECT DISTINCT * FROM celltype_weights),
vals AS (
  SELECT sample_id, barcode, gene_id, ln(1 + x * 10000.0 / sum(x) OVER (PARTITION BY sample_id, barcode)) AS v
  FROM counts WHERE x > 0
),
lookup AS (SELECT sample_id, symbol, arg_min(gene_id, ordinal) AS gene_id FROM feature_lists GROUP BY sample_id, symbol),
cellset AS (SELECT DISTINCT sample_id, barcode FROM vals),
classes AS (SELECT DISTINCT model_name, class_label FROM weights),
intercepts AS (SELECT model_name, class_label, sum(coef) AS b FROM weights WHERE symbol IS NULL GROUP BY 1, 2),
terms AS (
  SELECT cs.sample_id, cs.barcode, w.model_name, w.class_label,
         sum(w.coef * (coalesce(vv.v, 0) - w.gene_mean) / w.gene_scale) AS s
  FROM cellset cs CROSS JOIN (SELECT * FROM weights WHERE symbol IS NOT NULL) w
  LEFT JOIN lookup l ON l.sample_id = cs.sample_id AND l.symbol = w.symbol
  LEFT JOIN vals vv ON vv.sample_id = cs.sample_id AND vv.barcode = cs.barcode AND vv.gene_id = l.gene_id
  GROUP BY 1, 2, 3, 4
),
probs AS (
  SELECT cs.sample_id, cs.barcode, c.model_name, c.class_label,
         1 / (1 + exp(-(coalesce(i.b, 0) + coalesce(t.s, 0)))) AS p
  FROM cellset cs CROSS JOIN classes c
  LEFT JOIN intercepts i ON i.model_name = c.model_name AND i.class_label = c.class_label
  LEFT JOIN terms t ON t.sample_id = cs.sample_id AND t.barcode = cs.barcode AND t.model_name = c.model_name AND t.class_label = c.class_label
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, barcode, model_name ORDER BY p DESC, class_label) AS rk FROM probs
)
SELECT sample_id, barcode, model_name, CASE WHEN p < 0.3 THEN 'Uncertain' ELSE class_label END AS label, p AS top_prob
FROM ranked WHERE rk = 1
