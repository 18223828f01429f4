-- The newest stored reading.
SELECT request_id, time, device_id, light_intensity, ground_moisture, wind_intensity, soil_humidity
FROM readings
ORDER BY time DESC, request_id DESC, device_id DESC
LIMIT 1
