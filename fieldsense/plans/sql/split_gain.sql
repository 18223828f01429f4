-- Information gain of every split 'feature <= value' over complete training rows.
WITH t AS (
  SELECT * FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
long AS (
  SELECT 'light_intensity' AS feature, light_intensity AS v, label FROM t
  UNION ALL SELECT 'ground_moisture', ground_moisture, label FROM t
  UNION ALL SELECT 'wind_intensity', wind_intensity, label FROM t
  UNION ALL SELECT 'soil_humidity', soil_humidity, label FROM t),
cand AS (SELECT DISTINCT feature, v AS threshold FROM long),
cl AS (SELECT DISTINCT label FROM t),
n_all AS (SELECT count(*) AS n FROM t),
h_all AS (SELECT -sum((c / n) * log2(c / n)) AS h FROM (SELECT label, count(*) AS c FROM t GROUP BY label), n_all),
side AS (
  SELECT c.feature, c.threshold, l.label,
         count(*) FILTER (WHERE l.v <= c.threshold) AS nl_c,
         count(*) FILTER (WHERE l.v > c.threshold) AS nr_c
  FROM cand c JOIN long l ON l.feature = c.feature GROUP BY ALL),
agg AS (
  SELECT feature, threshold, sum(nl_c) AS nl, sum(nr_c) AS nr,
         coalesce(-sum(CASE WHEN nl_c > 0 THEN (nl_c / sum_nl) * log2(nl_c / sum_nl) END), 0) AS hl,
         coalesce(-sum(CASE WHEN nr_c > 0 THEN (nr_c / sum_nr) * log2(nr_c / sum_nr) END), 0) AS hr
  FROM (SELECT *, sum(nl_c) OVER (PARTITION BY feature, threshold) AS sum_nl,
               sum(nr_c) OVER (PARTITION BY feature, threshold) AS sum_nr FROM side)
  GROUP BY feature, threshold)
SELECT feature, threshold, CAST(nl AS BIGINT) AS n_left,
       CASE WHEN nl = 0 OR nr = 0 THEN 0.0
            ELSE (SELECT h FROM h_all) - (nl / (nl + nr)) * hl - (nr / (nl + nr)) * hr END AS gain
FROM agg
