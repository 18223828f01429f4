-- Dashboard text line of every reading in an inclusive time range.
SELECT time, request_id,
       'Light Intensity:' || coalesce(CAST(light_intensity AS VARCHAR), 'null')
       || ' Ground Moisture: ' || coalesce(CAST(ground_moisture AS VARCHAR), 'null')
       || ' Soil Humidity: ' || coalesce(CAST(soil_humidity AS VARCHAR), 'null')
       || ' Wind Intensity: ' || coalesce(CAST(wind_intensity AS VARCHAR), 'null') AS line
FROM readings
WHERE time BETWEEN TIMESTAMPTZ '2025-06-10 00:00:00+00' AND TIMESTAMPTZ '2025-06-10 06:00:00+00'
