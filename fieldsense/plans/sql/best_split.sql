-- The split with the highest gain (rounded to 12 places), then earliest feature, then lowest threshold.
WITH t AS (
  SELECT * FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
long AS (
  SELECT 0 AS fi, 'light_intensity' AS feature, light_intensity AS v, label FROM t
  UNION ALL SELECT 1, 'ground_moisture', ground_moisture, label FROM t
  UNION ALL SELECT 2, 'wind_intensity', wind_intensity, label FROM t
  UNION ALL SELECT 3, 'soil_humidity', soil_humidity, label FROM t),
cand AS (SELECT DISTINCT fi, feature, v AS threshold FROM long),
n_all AS (SELECT count(*) AS n FROM t),
h_all AS (SELECT -sum((c / n) * log2(c / n)) AS h FROM (SELECT label, count(*) AS c FROM t GROUP BY label), n_all),
side AS (
  SELECT c.fi, c.feature, c.threshold, l.label,
         count(*) FILTER (WHERE l.v <= c.threshold) AS nl_c,
         count(*) FILTER (WHERE l.v > c.threshold) AS nr_c
  FROM cand c JOIN long l ON l.fi = c.fi GROUP BY ALL),
agg AS (
  SELECT fi, feature, threshold, sum(nl_c) AS nl, sum(nr_c) AS nr,
         coalesce(-sum(CASE WHEN nl_c > 0 THEN (nl_c / sum_nl) * log2(nl_c / sum_nl) END), 0) AS hl,
         coalesce(-sum(CASE WHEN nr_c > 0 THEN (nr_c / sum_nr) * log2(nr_c / sum_nr) END), 0) AS hr
  FROM (SELECT *, sum(nl_c) OVER (PARTITION BY fi, threshold) AS sum_nl,
               sum(nr_c) OVER (PARTITION BY fi, threshold) AS sum_nr FROM side)
  GROUP BY fi, feature, threshold),
g AS (
  SELECT fi, feature, threshold,
         round(CASE WHEN nl = 0 OR nr = 0 THEN 0.0
                    ELSE (SELECT h FROM h_all) - (nl / (nl + nr)) * hl - (nr / (nl + nr)) * hr END, 12) AS gain
  FROM agg)
SELECT feature, threshold, gain FROM g ORDER BY gain DESC, fi, threshold LIMIT 1
