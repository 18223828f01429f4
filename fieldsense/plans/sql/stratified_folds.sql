-- Unshuffled stratified folds: within each label, rows in sample_id order cut into 3 groups, larger first.
WITH r AS (
  SELECT sample_id, label, row_number() OVER (PARTITION BY label ORDER BY sample_id) AS rn,
         count(*) OVER (PARTITION BY label) AS n
  FROM training_readings WHERE label IS NOT NULL),
s AS (SELECT *, n // 3 AS base, n - (n // 3) * 3 AS rem FROM r)
SELECT sample_id, label,
       CAST(CASE WHEN rn <= (base + 1) * rem THEN (rn - 1) // (base + 1) + 1
                 ELSE rem + (rn - (base + 1) * rem - 1) // base + 1 END AS INTEGER) AS fold
FROM s
