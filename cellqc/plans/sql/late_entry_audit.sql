-- Entries loaded more than a day after the first, per sample and layer.
WITH d AS (SELECT DISTINCT * FROM matrix_entries),
b AS (SELECT sample_id, layer, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM d GROUP BY 1, 2)
SELECT b.sample_id, b.layer, b.first_loaded_at,
       CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(*) FILTER (WHERE d.loaded_at > b.first_loaded_at + INTERVAL 24 HOUR) AS BIGINT) AS n_late,
       (epoch_us(b.last_loaded_at) - epoch_us(b.first_loaded_at)) / 3600000000.0 AS max_delay_hours
FROM d JOIN b ON b.sample_id = d.sample_id AND b.layer = d.layer
GROUP BY b.sample_id, b.layer, b.first_loaded_at, b.last_loaded_at
