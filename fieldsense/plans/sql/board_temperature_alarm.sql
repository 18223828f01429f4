-- Board alarm: running mean of temp1 strictly above 22.
SELECT sample_id, board_id, time, running_mean, running_mean > 22.0 AS alarm
FROM (
  SELECT sample_id, board_id, time,
         avg(temp1) OVER (PARTITION BY board_id ORDER BY time, sample_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
  FROM board_samples WHERE temp1 IS NOT NULL)
