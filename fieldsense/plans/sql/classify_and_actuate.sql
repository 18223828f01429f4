-- One NEW command per distinct complete reading whose 5-NN class is Bad.
WITH train AS (
  SELECT sample_id, label, light_intensity AS l, ground_moisture AS g, wind_intensity AS w, soil_humidity AS s
  FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
q AS (
  SELECT DISTINCT * FROM readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL),
d AS (
  SELECT q.request_id, q.time, q.device_id, q.light_intensity, q.ground_moisture, q.wind_intensity,
         q.soil_humidity, t.label,
         row_number() OVER (PARTITION BY q.request_id, q.time, q.device_id, q.light_intensity,
                            q.ground_moisture, q.wind_intensity, q.soil_humidity
           ORDER BY sqrt((q.light_intensity - t.l) * (q.light_intensity - t.l)
                         + (q.ground_moisture - t.g) * (q.ground_moisture - t.g)
                         + (q.wind_intensity - t.w) * (q.wind_intensity - t.w)
                         + (q.soil_humidity - t.s) * (q.soil_humidity - t.s)), t.sample_id) AS rank
  FROM q, train t),
votes AS (
  SELECT request_id, time, device_id, light_intensity, ground_moisture, wind_intensity, soil_humidity,
         label, count(*) AS n
  FROM d WHERE rank <= 5
  GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, time, device_id, light_intensity, ground_moisture,
                               wind_intensity, soil_humidity ORDER BY n DESC, label) AS pick
  FROM votes)
SELECT request_id, device_id, time AS activation_date, CAST(5000 AS BIGINT) AS length,
       'GPIO_01' AS pin_to_activate, 'NEW' AS status
FROM best WHERE pick = 1 AND label = 'Bad'
