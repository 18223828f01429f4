-- Mean and maximum latency per one-second bucket.
SELECT date_trunc('second', time) AS bucket_start, avg(value) AS mean_ms, max(value) AS max_ms
FROM latency_points GROUP BY 1
