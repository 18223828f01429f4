-- The read-side parameter table: per id, the whole row of its change with the greatest offset.
SELECT id, temperature, changed_at, change_offset
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_offset DESC) AS pick FROM parameter_changes)
WHERE pick = 1
