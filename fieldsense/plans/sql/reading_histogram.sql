-- 50 equal-width bins per reading column between its min and max, zero bins included.
WITH long AS (
  SELECT 'light_intensity' AS "column", light_intensity AS v FROM readings
  UNION ALL SELECT 'ground_moisture', ground_moisture FROM readings
  UNION ALL SELECT 'wind_intensity', wind_intensity FROM readings
  UNION ALL SELECT 'soil_humidity', soil_humidity FROM readings),
b AS (SELECT "column", min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS width FROM long WHERE v IS NOT NULL GROUP BY "column"),
c AS (
  SELECT l."column", CAST(CASE WHEN b.width > 0 THEN least(floor((l.v - b.lo) / b.width), 49) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS n
  FROM long l JOIN b USING ("column") WHERE l.v IS NOT NULL GROUP BY ALL),
g AS (SELECT b.*, CAST(unnest(range(50)) AS INTEGER) AS bin FROM b)
SELECT g."column", g.bin, g.lo + g.bin * g.width AS bin_low, g.lo + (g.bin + 1) * g.width AS bin_high,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c."column" = g."column" AND c.bin = g.bin
