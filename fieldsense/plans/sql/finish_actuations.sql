-- The actuation table after applying every ack: FINISHED with the earliest ack time.
WITH first AS (SELECT actuation_id, min(finished_at) AS finished_at FROM actuation_acks GROUP BY actuation_id)
SELECT a.id, a.activation_date, a.length, a.pin_to_activate, a.device_id,
       CASE WHEN f.finished_at IS NOT NULL THEN 'FINISHED' ELSE a.status END AS status,
       f.finished_at
FROM actuations a LEFT JOIN first f ON f.actuation_id = a.id
