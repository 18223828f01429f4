-- Readings kept by a 30-day retention as of 2025-07-10 00:00 UTC.
SELECT request_id, time, device_id, light_intensity, ground_moisture, wind_intensity, soil_humidity
FROM readings
WHERE time >= TIMESTAMPTZ '2025-06-10 00:00:00+00'
