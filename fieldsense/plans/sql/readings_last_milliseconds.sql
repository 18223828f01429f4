-- The five oldest readings of the 1,800,000 ms up to 2025-06-20 12:00 UTC.
SELECT light_intensity, ground_moisture, wind_intensity, soil_humidity
FROM readings
WHERE time BETWEEN TIMESTAMPTZ '2025-06-20 11:30:00+00' AND TIMESTAMPTZ '2025-06-20 12:00:00+00'
ORDER BY time, request_id, device_id
LIMIT 5
