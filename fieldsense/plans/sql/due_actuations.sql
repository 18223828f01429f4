-- Waiting commands due at 2025-06-20 12:00 UTC.
SELECT id, activation_date, length, pin_to_activate, device_id, status
FROM actuations
WHERE status = 'NEW' AND activation_date <= TIMESTAMPTZ '2025-06-20 12:00:00+00'
