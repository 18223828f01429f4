-- Current parameter rows of the looked-up ids.
SELECT id, temperature
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_offset DESC) AS pick FROM parameter_changes)
WHERE pick = 1 AND id IN (1, 2, 3, 999999999, 1000000000001)
