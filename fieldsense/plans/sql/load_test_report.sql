-- Requests, errors and latency percentiles of every run of points without a pause of more than five minutes.
WITH spaced AS (
  SELECT *, lag(time) OVER (ORDER BY time) AS earlier FROM latency_points),
runs AS (
  SELECT *, sum(CASE WHEN earlier IS NULL OR time - earlier > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
    OVER (ORDER BY time RANGE UNBOUNDED PRECEDING) AS run FROM spaced)
SELECT min(time) AS started_at, max(time) AS ended_at, count(value) AS requests,
       count(*) FILTER (value IS NOT NULL AND response IS DISTINCT FROM '200') AS errors,
       quantile_disc(value, 0.5) AS p50_ms, quantile_disc(value, 0.95) AS p95_ms, quantile_disc(value, 0.99) AS p99_ms,
       max(value) AS max_ms
FROM runs GROUP BY run
