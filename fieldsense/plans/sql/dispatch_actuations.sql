-- The actuation table after dispatching every due NEW command at 2025-06-20 12:00 UTC.
SELECT id, activation_date, length, pin_to_activate, device_id,
       CASE WHEN status = 'NEW' AND activation_date <= TIMESTAMPTZ '2025-06-20 12:00:00+00'
            THEN 'RUNNING' ELSE status END AS status,
       (status = 'NEW' AND activation_date <= TIMESTAMPTZ '2025-06-20 12:00:00+00') AS dispatched
FROM actuations
