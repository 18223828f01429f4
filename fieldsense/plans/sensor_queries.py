"""Jobs of the query service: the reading endpoints over the reading store.

Each job takes a folder of tables and returns a DataFrame. Parameters carry
the endpoint defaults of the platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsense.operators import readings as R
from fieldsense.sources.tables import read_table


def readings_between_dates(spark: SparkSession, folder: str, start="2025-06-10T00:00:00Z",
                           end="2025-06-10T06:00:00Z", limit: int = 5) -> DataFrame:
    """The five oldest readings in an inclusive range, four readings only."""
    return R.measurement_projection(R.time_range(read_table(spark, folder, "readings"), start, end, limit))


def readings_last_minutes(spark: SparkSession, folder: str, as_of="2025-06-20T12:00:00Z",
                          minutes: float = 30, limit: int = 5) -> DataFrame:
    """The five oldest readings from ``minutes`` before ``as_of`` up to it."""
    return R.measurement_projection(R.last_minutes(read_table(spark, folder, "readings"), minutes, as_of, limit))


def readings_over_light_threshold(spark: SparkSession, folder: str, threshold: float = 60.0,
                                  limit: int = 5) -> DataFrame:
    """The five oldest readings with light intensity at least ``threshold``."""
    return R.measurement_projection(R.threshold_filter(read_table(spark, folder, "readings"), threshold, limit=limit))


def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The single newest stored reading."""
    df = read_table(spark, folder, "readings")
    return R.latest_measurement(df).select(*df.columns)


def latest_reading_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored reading of every device."""
    return R.latest_per_key(read_table(spark, folder, "readings"), ["device_id"])


def reading_report_lines(spark: SparkSession, folder: str, start="2025-06-10T00:00:00Z",
                         end="2025-06-10T06:00:00Z") -> DataFrame:
    """The dashboard text line of every reading in an inclusive range."""
    rows = R.time_range(read_table(spark, folder, "readings"), start, end, limit=None)
    return R.reading_report_lines(rows)


def readings_last_milliseconds(spark: SparkSession, folder: str, as_of="2025-06-20T12:00:00Z",
                               amount: float = 1_800_000, limit: int = 5) -> DataFrame:
    """The last-minutes endpoint as the service computes it: the amount subtracted as milliseconds.

    With the default 1,800,000 ms this is the same half hour as
    ``readings_last_minutes``; a caller passing "30" gets 30 ms, which is the
    service's literal behaviour.
    """
    df = read_table(spark, folder, "readings")
    return R.measurement_projection(R.last_minutes(df, amount, as_of, limit, unit="millisecond"))
