-- Running count, sum and mean of each board's temp1 in (time, sample_id) order.
SELECT sample_id, board_id, time, temp1,
       count(*) OVER w AS n, sum(temp1) OVER w AS total, sum(temp1) OVER w / count(*) OVER w AS running_mean
FROM board_samples
WHERE temp1 IS NOT NULL
WINDOW w AS (PARTITION BY board_id ORDER BY time, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
