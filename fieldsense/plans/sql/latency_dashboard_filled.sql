-- Per-minute latency panel over June 2025, every minute present.
WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2025-06-01 00:00:00+00', TIMESTAMPTZ '2025-06-30 23:59:00+00',
                                INTERVAL 1 MINUTE)) AS bucket_start),
agg AS (
  SELECT date_trunc('minute', time) AS bucket_start, count(value) AS requests,
         count(value) FILTER (WHERE response IS DISTINCT FROM '200') AS errors,
         avg(value) AS mean_ms, max(value) AS max_ms
  FROM latency_points
  WHERE time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1)
SELECT g.bucket_start, coalesce(a.requests, 0) AS requests, coalesce(a.errors, 0) AS errors, a.mean_ms, a.max_ms
FROM grid g LEFT JOIN agg a USING (bucket_start)
