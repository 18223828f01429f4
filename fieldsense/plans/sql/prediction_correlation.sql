-- Pearson correlation of prp and erp, its square and its square root.
WITH s AS (
  SELECT count(*) AS n, corr(prp, erp) AS r0, var_pop(prp) AS va, var_pop(erp) AS vp
  FROM machine_perf WHERE prp IS NOT NULL AND erp IS NOT NULL),
r AS (SELECT n, CASE WHEN n >= 2 AND va > 0 AND vp > 0 THEN r0 END AS r FROM s)
SELECT n, r, r * r AS r2, CASE WHEN r >= 0 THEN sqrt(r) END AS sqrt_r FROM r
