-- The five training rows with the smallest sample ids, as stored.
SELECT sample_id, light_intensity, ground_moisture, wind_intensity, soil_humidity, label
FROM training_readings ORDER BY sample_id LIMIT 5
