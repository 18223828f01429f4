-- Rows, labelled rows, distinct labels and majority label (ties to the lowest) of the training file.
WITH c AS (SELECT label, count(*) AS n FROM training_readings WHERE label IS NOT NULL GROUP BY label),
top AS (SELECT label, n FROM c ORDER BY n DESC, label LIMIT 1)
SELECT (SELECT count(*) FROM training_readings) AS rows,
       (SELECT count(label) FROM training_readings) AS labelled,
       (SELECT count(*) FROM c) AS distinct_labels,
       (SELECT label FROM top) AS majority_label,
       (SELECT n FROM top) AS majority_count
