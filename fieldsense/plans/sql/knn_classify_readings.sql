-- 5-NN majority class of every distinct reading (vote ties to the lowest label);
-- readings with a missing value keep a null class.
WITH train AS (
  SELECT sample_id, label, light_intensity AS l, ground_moisture AS g, wind_intensity AS w, soil_humidity AS s
  FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
q AS (SELECT DISTINCT * FROM readings),
d AS (
  SELECT q.request_id, q.time, q.device_id, q.light_intensity AS ql, q.ground_moisture AS qg,
         q.wind_intensity AS qw, q.soil_humidity AS qs, t.sample_id, t.label,
         row_number() OVER (PARTITION BY q.request_id, q.time, q.device_id, q.light_intensity, q.ground_moisture,
                            q.wind_intensity, q.soil_humidity
           ORDER BY sqrt((q.light_intensity - t.l) * (q.light_intensity - t.l)
                         + (q.ground_moisture - t.g) * (q.ground_moisture - t.g)
                         + (q.wind_intensity - t.w) * (q.wind_intensity - t.w)
                         + (q.soil_humidity - t.s) * (q.soil_humidity - t.s)), t.sample_id) AS rank
  FROM q, train t
  WHERE q.light_intensity IS NOT NULL AND q.ground_moisture IS NOT NULL AND q.wind_intensity IS NOT NULL
    AND q.soil_humidity IS NOT NULL),
votes AS (
  SELECT request_id, time, device_id, ql, qg, qw, qs, label, count(*) AS n FROM d WHERE rank <= 5
  GROUP BY ALL),
best AS (
  SELECT request_id, time, device_id, ql, qg, qw, qs, label,
         row_number() OVER (PARTITION BY request_id, time, device_id, ql, qg, qw, qs ORDER BY n DESC, label) AS pick
  FROM votes)
SELECT q.request_id, q.time, q.device_id, q.light_intensity, q.ground_moisture, q.wind_intensity,
       q.soil_humidity, b.label AS predicted_class
FROM q LEFT JOIN best b
  ON b.pick = 1 AND b.request_id = q.request_id AND b.time = q.time AND b.device_id = q.device_id
 AND b.ql = q.light_intensity AND b.qg = q.ground_moisture AND b.qw = q.wind_intensity AND b.qs = q.soil_humidity
