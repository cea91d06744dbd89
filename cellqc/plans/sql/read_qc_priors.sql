-- Typed range priors; empty, blank and None mean an open bound.
SELECT DISTINCT rule_set, metric,
       CASE WHEN min IS NULL OR trim(regexp_replace(min, '^\s+|\s+$', '', 'g')) = ''
                 OR lower(regexp_replace(min, '^\s+|\s+$', '', 'g')) = 'none' THEN NULL
            ELSE CAST(regexp_replace(min, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS min_value,
       CASE WHEN max IS NULL OR trim(regexp_replace(max, '^\s+|\s+$', '', 'g')) = ''
                 OR lower(regexp_replace(max, '^\s+|\s+$', '', 'g')) = 'none' THEN NULL
            ELSE CAST(regexp_replace(max, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_value,
       scale, side, min_pass_rate
FROM qc_priors
