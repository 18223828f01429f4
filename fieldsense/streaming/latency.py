"""Per-minute latency metrics kept current on a stream, however late a point comes.

Counts, sums and maxima of a window can be added up at any time, so every
micro-batch appends those of its own points, with its batch number. Readers
merge them. A batch that is repeated after a failure has the same points and
writes the same rows again, which count once. No window has to be kept open, so
no point is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsense.operators.series import is_error
from fieldsense.streaming.runner import foreach_batch

PARTS = "batch long, window_start timestamp, window_end timestamp, requests long, errors long, total_ms double, max_ms double"


def window_parts(points: DataFrame, every: str = "1 minute", ok: str = "200") -> DataFrame:
    """What ``points`` add to each window."""
    err = is_error(F.col("response"), ok) & F.col("value").isNotNull()
    return points.groupBy(F.window("time", every).alias("w")).agg(
        F.count("value").alias("requests"), F.count_if(err).alias("errors"), F.sum("value").alias("total_ms"), F.max("value").alias("max_ms")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "errors", "total_ms", "max_ms")


def start_window_metrics(points: DataFrame, parts: str, checkpoint: str, every: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Append every batch's share of the windows to the table at ``parts``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        rows = window_parts(batch, every).select(F.lit(batch_id).cast("long").alias("batch"), "*")
        rows.write.mode("append").parquet(parts)

    return foreach_batch(points, add, checkpoint, None, available_now)


def window_metrics(spark: SparkSession, parts: str) -> DataFrame:
    """Requests, errors, mean and maximum of every window so far."""
    each = spark.read.schema(PARTS).parquet(parts).dropDuplicates(["batch", "window_start"])
    return each.groupBy("window_start", "window_end").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.try_divide(F.sum("total_ms"), F.sum("requests")).alias("mean_ms"), F.max("max_ms").alias("max_ms"))
