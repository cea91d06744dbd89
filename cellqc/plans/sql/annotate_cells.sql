-- Every gathered cell with its sample's metadata, where the sample has exactly one metadata row.
WITH /*common*/
SELECT c.sample_id, c.barcode, m.donor_id, m.tissue, m.age_group, m.sex, m.notes
FROM cells c LEFT JOIN (SELECT * FROM sample_meta QUALIFY count(*) OVER (PARTITION BY sample_id) = 1) m USING (sample_id)
