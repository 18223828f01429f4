"""Time-series operators of the monitoring dashboards and the board loop.

Bucketed metrics are plain ``groupBy`` aggregations on a bucket start
computed from the epoch (partial aggregation before the shuffle). The
counter rate never sorts a whole series: each sample is copied to the few
evaluation steps whose look-back window holds it, and every (series, step)
group keeps its two newest samples. Running means use range-sliced running
sums, so a board with a large share of the samples is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsense.functions.ordered import numeric_key, running_sums
from fieldsense.functions.times import instant

_MICROS = 1_000_000


def bucket_start(time: Column, every_seconds: float) -> Column:
    """Start of the epoch-aligned bucket of ``every_seconds`` holding ``time``."""
    width = int(round(every_seconds * _MICROS))
    return F.timestamp_micros(F.floor(F.unix_micros(time) / F.lit(width)).cast("long") * F.lit(width))


def is_error(response: Column, ok: str = "200") -> Column:
    """Every response other than exactly ``ok``, a missing one included."""
    return ~response.eqNullSafe(F.lit(ok))


def request_rate(df: DataFrame, every_seconds: float = 1.0) -> DataFrame:
    """Non-null values per bucket, for every bucket holding a row."""
    return df.groupBy(bucket_start(F.col("time"), every_seconds).alias("bucket_start")).agg(
        F.count("value").alias("requests"))


def error_count(df: DataFrame, every_seconds: float = 1.0, ok: str = "200") -> DataFrame:
    """Non-null values of error responses per bucket holding an error."""
    return request_rate(df.where(is_error(F.col("response"), ok)), every_seconds).withColumnRenamed(
        "requests", "errors")


def latency_mean_max(df: DataFrame, every_seconds: float = 1.0) -> DataFrame:
    """Mean and maximum of the non-null values per bucket holding a row."""
    return df.groupBy(bucket_start(F.col("time"), every_seconds).alias("bucket_start")).agg(
        F.avg("value").alias("mean_ms"), F.max("value").alias("max_ms"))


def latency_panel(df: DataFrame, every_seconds: float, ok: str = "200", time_col: str = "time") -> DataFrame:
    """Requests, errors, mean and max per bucket in one aggregation."""
    err = is_error(F.col("response"), ok) & F.col("value").isNotNull()
    return df.groupBy(bucket_start(F.col(time_col), every_seconds).alias("bucket_start")).agg(
        F.count("value").alias("requests"), F.count_if(err).alias("errors"),
        F.avg("value").alias("mean_ms"), F.max("value").alias("max_ms"))


def bucket_grid(spark, start, end, every_seconds: float) -> DataFrame:
    """Every bucket start in ``[start, end)``, generated in parallel by ``spark.range``."""
    import datetime as dt

    def micros(x):
        if isinstance(x, str):
            x = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
        if x.tzinfo is None:
            x = x.replace(tzinfo=dt.timezone.utc)
        return int(round(x.timestamp() * _MICROS))

    width = int(round(every_seconds * _MICROS))
    lo, hi = micros(start), micros(end)
    first = -(-lo // width) * width
    n = max(0, -(-(hi - first) // width))
    return spark.range(n).select(F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(width)).alias("bucket_start"))


def gap_filled_panel(df: DataFrame, start, end, every_seconds: float = 60.0, ok: str = "200",
                     fill_zero: bool = True) -> DataFrame:
    """The latency panel over a fixed range with every bucket present.

    Empty buckets get zero counts (``fill_zero``, the "null as zero" mode) or
    null counts, and null mean and max. Points outside the range are ignored
    (the filter reaches the scan).
    """
    spark = df.sparkSession
    grid = bucket_grid(spark, start, end, every_seconds)
    lo, hi = instant(start), instant(end)
    inside = df.where((F.col("time") >= lo) & (F.col("time") < hi))
    panel = latency_panel(inside, every_seconds, ok)
    joined = grid.join(panel, on="bucket_start", how="left")
    if not fill_zero:
        return joined.select("bucket_start", "requests", "errors", "mean_ms", "max_ms")
    return joined.select(
        "bucket_start", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("errors", F.lit(0)).alias("errors"), "mean_ms", "max_ms")


def counter_irate(df: DataFrame, series: Sequence[str], step_seconds: float = 10.0,
                  lookback_seconds: float = 30.0) -> DataFrame:
    """Per-second rate of each counter series at every step, from its last two samples.

    For step ``t`` the samples in ``(t - lookback, t]`` count. A drop in value
    is a counter reset, so the increase is then the new value. Fewer than two
    samples give no row. Identical samples count once.
    """
    series = list(series)
    step = int(round(step_seconds * _MICROS))
    look = int(round(lookback_seconds * _MICROS))
    samples = df.select(*series, "time", "value").dropDuplicates()
    t = F.unix_micros(F.col("time"))
    first_step = (F.floor((t + F.lit(step - 1)) / F.lit(step)) * F.lit(step)).cast("long")
    # steps t with time <= t < time + lookback
    last_step = (F.floor((t + F.lit(look - 1)) / F.lit(step)) * F.lit(step)).cast("long")
    spread = samples.select(*series, "time", "value", F.explode(
        F.sequence(first_step, last_step, F.lit(step).cast("long"))).alias("__step"))
    spread = spread.where(F.col("__step") >= t)
    grouped = spread.groupBy(*series, "__step").agg(
        F.max_by(F.struct("time", "value"), F.col("time")).alias("last"),
        F.count(F.lit(1)).alias("__n"),
        F.collect_list(F.struct("time", "value")).alias("__all"))
    prev = F.array_max(F.filter(F.col("__all"), lambda s: s["time"] < F.col("last.time")))
    out = grouped.where(F.col("__n") >= 2).select(*series, F.timestamp_micros("__step").alias("step_time"),
                                                  F.col("last"), prev.alias("prev"))
    v1, v2 = F.col("prev.value"), F.col("last.value")
    increase = F.when(v2 < v1, v2).otherwise(v2 - v1)
    dt_s = (F.unix_micros(F.col("last.time")) - F.unix_micros(F.col("prev.time"))) / F.lit(float(_MICROS))
    return out.select(*series, "step_time", (increase / dt_s).alias("rate"))


def running_mean(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[str] = ("time", "sample_id")) -> DataFrame:
    """Count, sum and mean of ``value`` over each key's rows so far, current included.

    Rows with a null value are dropped first; they neither count nor get a row.
    """
    rows = df.where(F.col(value).isNotNull())
    summed = running_sums(rows, keys, [F.col(c).asc() for c in order], numeric_key(rows, order[0]),
                          {"n": F.lit(1).cast("long"), "total": F.col(value)})
    return summed.withColumn("running_mean", F.col("total") / F.col("n"))


def running_mean_alarm(df: DataFrame, value: str, keys: Sequence[str], threshold: float = 22.0,
                       order: Sequence[str] = ("time", "sample_id")) -> DataFrame:
    """``running_mean`` plus ``alarm``: on while the mean is strictly above ``threshold``."""
    return running_mean(df, value, keys, order).withColumn("alarm", F.col("running_mean") > F.lit(float(threshold)))


def load_runs(df: DataFrame, gap_seconds: float = 300.0, percentiles: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """One row per unbroken run of points: its times, requests, errors and latency percentiles.

    A run ends where the next point comes more than ``gap_seconds`` later. Points
    of one bucket of that width always belong together, so only the buckets are
    put in order, one row for each ``gap_seconds`` with points. Percentiles are
    the least value that at least so many percent of the values don't exceed.
    """
    points = df.select("time", "value", is_error(F.col("response")).alias("__error"), bucket_start(F.col("time"), gap_seconds).alias("__bucket"))
    spans = points.groupBy("__bucket").agg(F.min("time").alias("__first"), F.max("time").alias("__last"))
    in_order = Window.orderBy("__bucket")
    pause = F.unix_micros("__first") - F.unix_micros(F.lag("__last").over(in_order))
    begins = F.when(pause.isNull() | (pause > int(round(gap_seconds * _MICROS))), F.col("__first"))
    runs = spans.withColumn("__begins", begins).select("__bucket", F.last("__begins", ignorenulls=True).over(in_order).alias("started_at"))
    placed = points.join(runs, "__bucket")
    totals = placed.groupBy("started_at").agg(
        F.max("time").alias("ended_at"), F.count("value").alias("requests"),
        F.count_if(F.col("__error") & F.col("value").isNotNull()).alias("errors"), F.max("value").alias("max_ms"))
    values = placed.where(F.col("value").isNotNull()).groupBy("started_at", "value").agg(F.count(F.lit(1)).alias("__n"))
    upto = running_sums(values, ["started_at"], [F.col("value").asc()], F.col("value"), {"__upto": F.col("__n")})
    ranked = upto.join(totals.select("started_at", "requests"), "started_at").groupBy("started_at").agg(*[
        F.min(F.when(F.col("__upto") * 100 >= F.col("requests") * p, F.col("value"))).alias(f"p{p}_ms") for p in percentiles])
    return totals.join(ranked, "started_at", "left").select(
        "started_at", "ended_at", "requests", "errors", *[f"p{p}_ms" for p in percentiles], "max_ms")
