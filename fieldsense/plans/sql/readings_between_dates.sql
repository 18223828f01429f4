-- The five oldest readings of an inclusive time range, four readings only.
SELECT light_intensity, ground_moisture, wind_intensity, soil_humidity
FROM readings
WHERE time BETWEEN TIMESTAMPTZ '2025-06-10 00:00:00+00' AND TIMESTAMPTZ '2025-06-10 06:00:00+00'
ORDER BY time, request_id, device_id
LIMIT 5
