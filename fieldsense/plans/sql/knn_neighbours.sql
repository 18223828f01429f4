-- The five nearest complete training samples of every distinct complete reading.
WITH train AS (
  SELECT sample_id, label, light_intensity AS l, ground_moisture AS g, wind_intensity AS w, soil_humidity AS s
  FROM training_readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL AND label IS NOT NULL),
q AS (
  SELECT DISTINCT request_id, time, device_id, light_intensity AS l, ground_moisture AS g,
         wind_intensity AS w, soil_humidity AS s
  FROM readings
  WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
    AND soil_humidity IS NOT NULL),
d AS (
  SELECT q.request_id, q.time, q.device_id, q.l AS ql, q.g AS qg, q.w AS qw, q.s AS qs, t.sample_id, t.label,
         sqrt((q.l - t.l) * (q.l - t.l) + (q.g - t.g) * (q.g - t.g) + (q.w - t.w) * (q.w - t.w)
              + (q.s - t.s) * (q.s - t.s)) AS distance
  FROM q, train t),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, time, device_id, ql, qg, qw, qs
                               ORDER BY distance, sample_id) AS rank
  FROM d)
SELECT request_id, time, device_id, CAST(rank AS INTEGER) AS rank, sample_id, label, distance
FROM r WHERE rank <= 5
