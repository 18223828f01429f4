-- Per-second rate of each counter series at every 10 s step from its last two samples in (t - 30 s, t].
WITH s AS (
  SELECT DISTINCT local_cluster, envoy_http_conn_manager_prefix, envoy_response_code_class, time, value
  FROM counter_samples),
steps AS (
  SELECT s.*, unnest(generate_series(
            CAST(ceil(epoch_us(time) / 10000000.0) AS BIGINT) * 10000000,
            CAST(floor((epoch_us(time) + 29999999) / 10000000.0) AS BIGINT) * 10000000,
            10000000)) AS step_us
  FROM s),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY local_cluster, envoy_http_conn_manager_prefix,
                               envoy_response_code_class, step_us ORDER BY time DESC) AS rn
  FROM steps),
pairs AS (
  SELECT a.local_cluster, a.envoy_http_conn_manager_prefix, a.envoy_response_code_class, a.step_us,
         a.time AS t2, a.value AS v2, b.time AS t1, b.value AS v1
  FROM ranked a JOIN ranked b
    ON a.local_cluster = b.local_cluster AND a.envoy_http_conn_manager_prefix = b.envoy_http_conn_manager_prefix
   AND a.envoy_response_code_class = b.envoy_response_code_class AND a.step_us = b.step_us
  WHERE a.rn = 1 AND b.rn = 2)
SELECT local_cluster, envoy_http_conn_manager_prefix, envoy_response_code_class,
       make_timestamp(step_us) AS step_time,
       (CASE WHEN v2 < v1 THEN v2 ELSE v2 - v1 END) / ((epoch_us(t2) - epoch_us(t1)) / 1000000.0) AS rate
FROM pairs
