-- 10 x 10 bin counts for every pair of reading columns, non-empty cells only.
WITH p AS (
  SELECT 'light_intensity' AS x_column, 'ground_moisture' AS y_column, light_intensity AS x, ground_moisture AS y FROM readings
  UNION ALL SELECT 'light_intensity', 'wind_intensity', light_intensity, wind_intensity FROM readings
  UNION ALL SELECT 'light_intensity', 'soil_humidity', light_intensity, soil_humidity FROM readings
  UNION ALL SELECT 'ground_moisture', 'wind_intensity', ground_moisture, wind_intensity FROM readings
  UNION ALL SELECT 'ground_moisture', 'soil_humidity', ground_moisture, soil_humidity FROM readings
  UNION ALL SELECT 'wind_intensity', 'soil_humidity', wind_intensity, soil_humidity FROM readings),
q AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
b AS (SELECT x_column, y_column, min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM q GROUP BY ALL)
SELECT q.x_column, q.y_column,
       CAST(CASE WHEN b.xhi > b.xlo THEN least(floor((q.x - b.xlo) / ((b.xhi - b.xlo) / 10)), 9) ELSE 0 END AS INTEGER) AS bin_x,
       CAST(CASE WHEN b.yhi > b.ylo THEN least(floor((q.y - b.ylo) / ((b.yhi - b.ylo) / 10)), 9) ELSE 0 END AS INTEGER) AS bin_y,
       count(*) AS count
FROM q JOIN b USING (x_column, y_column)
GROUP BY ALL
