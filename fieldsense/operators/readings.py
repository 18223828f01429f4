"""Operators behind the reading endpoints of the query service.

Each endpoint is a filter plus a small ordered limit. The limit is the
feature (the service shows five rows), and Spark plans ``orderBy().limit()``
as ``TakeOrderedAndProject``: every task keeps its own best rows and only
those are merged, so no shuffle of the store happens. Filters on ``time``
and the readings reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.text import shortest_decimal
from fieldsense.functions.times import instant
from fieldsense.schemas import READING_COLUMNS

# Total order of stored readings: oldest first, then by key columns.
READING_ORDER = ("time", "request_id", "device_id")


def _ts(x) -> Column:
    return instant(x)


def time_range(df: DataFrame, start, end, limit: int | None = 5, order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Rows with ``start <= time <= end`` (both inclusive).

    With a ``limit`` the oldest rows in ``order`` are kept (a per-task top-n);
    without one every matching row is returned, unsorted.
    """
    out = df.where(F.col("time").between(_ts(start), _ts(end)))
    if limit is None:
        return out
    return out.orderBy(*[F.col(c).asc() for c in order]).limit(limit)


def last_minutes(df: DataFrame, minutes: float, as_of, limit: int | None = 5, unit: str = "minute") -> DataFrame:
    """``time_range`` over ``[as_of - minutes, as_of]``.

    ``unit="millisecond"`` treats the amount as milliseconds instead.
    """
    end = _ts(as_of)
    micros = {"minute": 60_000_000, "second": 1_000_000, "millisecond": 1_000}[unit]
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(int(round(minutes * micros))))
    return time_range(df, start, end, limit)


def threshold_filter(df: DataFrame, threshold: float, field: str = "light_intensity", limit: int | None = 5,
                     order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Rows with ``field >= threshold`` (inclusive; null never matches), oldest first."""
    out = df.where(F.col(field) >= F.lit(float(threshold))).orderBy(*[F.col(c).asc() for c in order])
    return out.limit(limit) if limit is not None else out


def measurement_projection(df: DataFrame) -> DataFrame:
    """Only the four readings, as the endpoints return them."""
    return df.select(*READING_COLUMNS)


def latest_measurement(df: DataFrame) -> DataFrame:
    """The newest row: greatest time, then greatest request_id, then device_id."""
    return df.orderBy(F.col("time").desc(), F.col("request_id").desc(), F.col("device_id").desc()).limit(1)


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("device_id",),
                   order: Sequence[str] = ("time", "request_id", *READING_COLUMNS)) -> DataFrame:
    """The newest row of every key, by a total order with nulls lowest.

    ``max_by`` over a struct is a declarative aggregate, so each task keeps
    one candidate per key before the shuffle: a device holding a large share
    of the rows costs no more than any other.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ranked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("__row"))
    return ranked.select(*keys, "__row.*")


def retention_filter(df: DataFrame, as_of, keep_days: float = 30) -> DataFrame:
    """Rows with ``time >= as_of - keep`` (rows newer than ``as_of`` stay)."""
    bound = F.timestamp_micros(F.unix_micros(_ts(as_of)) - F.lit(int(keep_days * 86_400_000_000)))
    return df.where(F.col("time") >= bound)


def reading_report_lines(df: DataFrame) -> DataFrame:
    """The dashboard's text line of each reading."""
    line = F.concat(
        F.lit("Light Intensity:"), shortest_decimal(F.col("light_intensity")),
        F.lit(" Ground Moisture: "), shortest_decimal(F.col("ground_moisture")),
        F.lit(" Soil Humidity: "), shortest_decimal(F.col("soil_humidity")),
        F.lit(" Wind Intensity: "), shortest_decimal(F.col("wind_intensity")))
    return df.select("time", "request_id", line.alias("line"))
