-- Commands with the looked-up ids.
SELECT id, activation_date, length, pin_to_activate, device_id, status
FROM actuations
WHERE id IN (1, 2, 3, 999999999, 1000000000001)
