-- Count, mean, sample std, min, linearly interpolated quartiles and max of each reading column.
WITH long AS (
  SELECT 'light_intensity' AS "column", light_intensity AS v FROM readings
  UNION ALL SELECT 'ground_moisture', ground_moisture FROM readings
  UNION ALL SELECT 'wind_intensity', wind_intensity FROM readings
  UNION ALL SELECT 'soil_humidity', soil_humidity FROM readings)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY "column"
