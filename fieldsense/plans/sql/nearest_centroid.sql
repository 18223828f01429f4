-- Closest class centroid (labels in string order, ties to the lower index) of each distinct complete reading.
WITH t AS (
  SELECT label, avg(light_intensity) AS l, avg(ground_moisture) AS g, avg(wind_intensity) AS w, avg(soil_humidity) AS s
  FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL
  GROUP BY label),
q AS (
  SELECT DISTINCT * FROM readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL),
d AS (
  SELECT q.request_id, q.time, q.device_id, q.light_intensity, q.ground_moisture, q.wind_intensity, q.soil_humidity,
         t.label,
         sqrt((q.light_intensity - t.l) * (q.light_intensity - t.l) + (q.ground_moisture - t.g) * (q.ground_moisture - t.g)
              + (q.wind_intensity - t.w) * (q.wind_intensity - t.w) + (q.soil_humidity - t.s) * (q.soil_humidity - t.s)) AS distance
  FROM q, t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, time, device_id, light_intensity, ground_moisture,
                               wind_intensity, soil_humidity ORDER BY distance, label) AS pick
  FROM d)
SELECT request_id, time, device_id, label AS centroid_label, distance FROM r WHERE pick = 1
