-- Non-null values of non-200 responses (a missing code counts) per one-second bucket.
SELECT date_trunc('second', time) AS bucket_start, count(value) AS errors
FROM latency_points WHERE response IS DISTINCT FROM '200' GROUP BY 1
