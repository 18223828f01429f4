"""Time covered by intervals, silences between events, and increases of counters.

Each works on pieces of an hour or a day first. Only one row per piece is then
put in order by key, so a busy device or series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsense.functions.times import instant

_HOUR = 3_600_000_000


def covered_per_day(df: DataFrame, keys: Sequence[str], start: Column, length_ms: Column) -> DataFrame:
    """Per ``keys`` and UTC date: intervals that cover some of it (``intervals``) and the seconds they cover together.

    Intervals of no length are left out.
    """
    spans = df.where(length_ms > 0).select(*keys, F.unix_micros(start).alias("start"), (F.unix_micros(start) + length_ms * 1000).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / _HOUR), F.floor((F.col("end") - 1) / _HOUR))
    pieces = spans.select("*", F.explode(hours).alias("hour")).select(
        *keys, "hour", F.floor(F.col("hour") / 24).alias("day"), F.greatest("start", F.col("hour") * _HOUR).alias("from"),
        F.least("end", (F.col("hour") + 1) * _HOUR).alias("to"), "start")
    opens = F.col("from") == F.greatest("start", F.col("day") * 24 * _HOUR)
    before = Window.partitionBy(*keys, "hour").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    gained = F.col("to") - F.greatest("from", F.coalesce(F.max("to").over(before), F.col("from")))
    return (pieces.select(*keys, "day", opens.alias("opens"), F.greatest(gained, F.lit(0)).alias("gained")).groupBy(*keys, "day")
            .agg(F.count_if("opens").alias("intervals"), (F.sum("gained") / 1e6).alias("seconds"))
            .select(*keys, F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "intervals", "seconds"))


def silences(df: DataFrame, key: str, as_of, hours: float = 24, time: str = "time") -> DataFrame:
    """Gaps of more than ``hours``, at least a day, between the rows of a key up to ``as_of``, a gap still open then included."""
    days = df.where(F.col(time) <= instant(as_of)).groupBy(key, F.to_date(time).alias("date")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    until = F.lead("first").over(Window.partitionBy(key).orderBy("date"))
    gaps = days.select(key, F.col("last").alias("silent_from"), until.alias("silent_until"))
    length = (F.unix_micros(F.coalesce("silent_until", instant(as_of))) - F.unix_micros("silent_from")) / _HOUR
    return gaps.withColumn("silent_hours", length).where(F.col("silent_hours") > hours)


def increase(value: Column, before: Column) -> Column:
    """Growth of a counter; one that fell has started again from zero."""
    return F.when(value < before, value).otherwise(value - before)


def hourly_increase(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Increase of every counter per hour; what was counted between two samples belongs to the hour of the later one."""
    rows = samples.select(*series, "time", "value").distinct().withColumn("hour_start", F.date_trunc("hour", "time"))
    before = F.lag("value").over(Window.partitionBy(*series, "hour_start").orderBy("time", "value"))
    hours = rows.withColumn("grown", increase(F.col("value"), before)).groupBy(*series, "hour_start").agg(
        F.sum("grown").alias("grown"), F.count(F.lit(1)).alias("n"),
        F.min_by("value", F.struct("time", "value")).alias("first"), F.max_by("value", F.struct("time", "value")).alias("last"))
    hours = hours.withColumn("before", F.lag("last").over(Window.partitionBy(*series).orderBy("hour_start")))
    entered = F.coalesce(increase(F.col("first"), F.col("before")), F.lit(0.0))
    return hours.where("n > 1 or before is not null").select(*series, "hour_start", (F.coalesce("grown", F.lit(0.0)) + entered).alias("increase"))
