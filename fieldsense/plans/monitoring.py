"""Jobs of the monitoring dashboards, the board loop and the edge-host process tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsense.operators import hierarchy as H
from fieldsense.operators import intervals
from fieldsense.operators import series as S
from fieldsense.sources.tables import read_table

COUNTER_SERIES = ["local_cluster", "envoy_http_conn_manager_prefix", "envoy_response_code_class"]
DASHBOARD_START, DASHBOARD_END = "2025-06-01T00:00:00Z", "2025-07-01T00:00:00Z"
ALARM_THRESHOLD_C = 22.0


def request_rate(spark: SparkSession, folder: str, every_seconds: float = 1.0) -> DataFrame:
    """Requests per second of the load-test latency series."""
    return S.request_rate(read_table(spark, folder, "latency_points"), every_seconds)


def error_count(spark: SparkSession, folder: str, every_seconds: float = 1.0) -> DataFrame:
    """Non-200 responses per second."""
    return S.error_count(read_table(spark, folder, "latency_points"), every_seconds)


def latency_mean_max(spark: SparkSession, folder: str, every_seconds: float = 1.0) -> DataFrame:
    """Mean and maximum response time per second."""
    return S.latency_mean_max(read_table(spark, folder, "latency_points"), every_seconds)


def load_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per load-test run; more than five minutes without a point end a run."""
    return S.load_runs(read_table(spark, folder, "latency_points"))


def latency_dashboard_filled(spark: SparkSession, folder: str, start=DASHBOARD_START, end=DASHBOARD_END,
                             every_seconds: float = 60.0) -> DataFrame:
    """The latency dashboard per minute over a fixed range, empty minutes included."""
    return S.gap_filled_panel(read_table(spark, folder, "latency_points"), start, end, every_seconds)


def latency_dashboard_null_fill(spark: SparkSession, folder: str, start=DASHBOARD_START, end=DASHBOARD_END,
                                every_seconds: float = 60.0) -> DataFrame:
    """The per-minute latency dashboard with empty minutes left null (the dashboard's other fill mode)."""
    return S.gap_filled_panel(read_table(spark, folder, "latency_points"), start, end, every_seconds,
                              fill_zero=False)


def counter_irate(spark: SparkSession, folder: str, step_seconds: float = 10.0,
                  lookback_seconds: float = 30.0) -> DataFrame:
    """Instant request rate of every proxy counter series at every 10-second step."""
    return S.counter_irate(read_table(spark, folder, "counter_samples"), COUNTER_SERIES, step_seconds,
                           lookback_seconds)


def service_requests_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests served per hour by each service and response class, from counters that start again."""
    return intervals.hourly_increase(read_table(spark, folder, "counter_samples"), COUNTER_SERIES).withColumnRenamed("increase", "requests")


def board_running_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, sum and mean of each board's temperature."""
    out = S.running_mean(read_table(spark, folder, "board_samples"), "temp1", ["board_id"])
    return out.select("sample_id", "board_id", "time", "temp1", "n", "total", "running_mean")


def board_temperature_alarm(spark: SparkSession, folder: str, threshold: float = ALARM_THRESHOLD_C) -> DataFrame:
    """Alarm on while a board's running mean temperature is above the threshold."""
    out = S.running_mean_alarm(read_table(spark, folder, "board_samples"), "temp1", ["board_id"], threshold)
    return out.select("sample_id", "board_id", "time", "running_mean", "alarm")


def process_subtree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-first listing of every host's process tree from its root."""
    return H.subtree_listing(read_table(spark, folder, "process_nodes"))
