-- Increase between neighbouring samples of a series, by the hour of the later one.
WITH s AS (
  SELECT *, lag(value) OVER (PARTITION BY local_cluster, envoy_http_conn_manager_prefix, envoy_response_code_class ORDER BY time, value) AS before
  FROM (SELECT DISTINCT * FROM counter_samples))
SELECT local_cluster, envoy_http_conn_manager_prefix, envoy_response_code_class, date_trunc('hour', time) AS hour_start,
       sum(CASE WHEN value < before THEN value ELSE value - before END) AS requests
FROM s WHERE before IS NOT NULL GROUP BY ALL
