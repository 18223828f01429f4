-- Gaps of more than 24 hours between a device's readings, the one up to the instant included.
WITH r AS (
  SELECT device_id, time, lead(time) OVER (PARTITION BY device_id ORDER BY time) AS next
  FROM readings WHERE time <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT device_id, time AS silent_from, next AS silent_until,
       epoch_us(coalesce(next, TIMESTAMPTZ '2025-07-01 00:00:00+00') - time) / 3600e6 AS silent_hours
FROM r WHERE coalesce(next, TIMESTAMPTZ '2025-07-01 00:00:00+00') - time > INTERVAL 24 HOUR
