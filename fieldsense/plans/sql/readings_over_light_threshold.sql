-- The five oldest readings with light intensity at least 60.
SELECT light_intensity, ground_moisture, wind_intensity, soil_humidity
FROM readings
WHERE light_intensity >= 60.0
ORDER BY time, request_id, device_id
LIMIT 5
