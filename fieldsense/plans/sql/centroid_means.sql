-- Mean reading vector of each label over complete training rows.
SELECT label, count(*) AS n,
       [avg(light_intensity), avg(ground_moisture), avg(wind_intensity), avg(soil_humidity)] AS centroid
FROM training_readings
WHERE light_intensity IS NOT NULL AND ground_moisture IS NOT NULL AND wind_intensity IS NOT NULL
  AND soil_humidity IS NOT NULL AND label IS NOT NULL
GROUP BY label
