-- Non-null latency values per one-second bucket.
SELECT date_trunc('second', time) AS bucket_start, count(value) AS requests
FROM latency_points GROUP BY 1
