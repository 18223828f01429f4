-- Shannon entropy in bits of the non-null training labels.
WITH c AS (SELECT label, count(*) AS n FROM training_readings WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT sum(n) AS total FROM c)
SELECT coalesce((SELECT total FROM t), 0) AS n,
       CASE WHEN (SELECT total FROM t) > 0
            THEN -(SELECT sum((n / total) * log2(n / total)) FROM c, t) END AS entropy
