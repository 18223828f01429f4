SELECT sample_id,
       [light_intensity / 255.0, ground_moisture / 255.0, wind_intensity / 255.0, soil_humidity / 255.0]::DOUBLE[] AS features,
       label
FROM training_readings
