-- 5-NN scored on its own training file: each sample is also its own neighbour.
WITH train AS (
  SELECT sample_id, label, light_intensity AS l, ground_moisture AS g, wind_intensity AS w, soil_humidity AS s
  FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
d AS (
  SELECT q.sample_id AS qid, q.label AS actual, t.label,
         row_number() OVER (PARTITION BY q.sample_id
           ORDER BY sqrt((q.l - t.l) * (q.l - t.l) + (q.g - t.g) * (q.g - t.g) + (q.w - t.w) * (q.w - t.w)
                         + (q.s - t.s) * (q.s - t.s)), t.sample_id) AS rank
  FROM train q, train t),
votes AS (SELECT qid, actual, label, count(*) AS n FROM d WHERE rank <= 5 GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY n DESC, label) AS pick FROM votes)
SELECT count(*) AS n, count(*) FILTER (WHERE label = actual) AS correct,
       count(*) - count(*) FILTER (WHERE label = actual) AS wrong,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = actual)) / count(*) END AS accuracy
FROM best WHERE pick = 1
