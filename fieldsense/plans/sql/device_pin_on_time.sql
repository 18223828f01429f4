-- Union of the on-times of each device's pins per UTC date, as islands of overlapping pieces.
WITH c AS (
  SELECT id, device_id, pin_to_activate, epoch_us(activation_date) AS s, epoch_us(activation_date) + length * 1000 AS e
  FROM actuations WHERE status IN ('RUNNING', 'FINISHED') AND device_id IS NOT NULL AND length > 0),
d AS (
  SELECT device_id, pin_to_activate, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
  FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS day FROM c)),
m AS (
  SELECT *, max(e) OVER (PARTITION BY device_id, pin_to_activate, day ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d),
i AS (
  SELECT *, sum(CASE WHEN seen >= s THEN 0 ELSE 1 END) OVER (PARTITION BY device_id, pin_to_activate, day ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
  FROM m),
u AS (SELECT device_id, pin_to_activate, day, island, count(*) AS n, max(e) - min(s) AS held FROM i GROUP BY ALL)
SELECT device_id, pin_to_activate, DATE '1970-01-01' + CAST(day AS INT) AS date, CAST(sum(n) AS BIGINT) AS commands, sum(held) / 1e6 AS on_seconds
FROM u GROUP BY ALL
