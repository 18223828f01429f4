"""Continuous ingest of the sensor topic into reading stores.

Each store is fed by its own streaming queries with their own checkpoints (the
ingest, query and analytics services each keep a copy). The ingest store takes
the topic: every micro-batch is decoded, de-duplicated by offset within the
batch and appended with the same idempotent step as the batch ingest: offsets
already in the store are skipped, and only the date partitions the batch
touches are read for that check. A replayed batch after a restart therefore
adds nothing. The other stores follow the files of the ingest store, whose rows
are typed and free of copies, through Parquet sinks that write each row once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsense.session import read_parquet_or_none
from fieldsense.sources import messages as M
from fieldsense.streaming.runner import drain, foreach_batch, trigger


def append_batch(spark: SparkSession, batch: DataFrame, store: str, quarantine: str) -> None:
    """Decode one batch of messages and append it to a store and its quarantine."""
    decoded = M.decode_sensor_messages(batch).persist()
    try:
        rows = M.stored_readings(decoded)
        dates = [r[0] for r in rows.select("date").distinct().collect()]
        existing = read_parquet_or_none(spark, store)
        if existing is not None and dates:
            seen = existing.where(F.col("date").isin(dates)).select("topic_offset")
            rows = rows.join(seen, on="topic_offset", how="left_anti")
        rows.write.mode("append").partitionBy("date").parquet(store)
        bad = M.quarantined(decoded)
        old_bad = read_parquet_or_none(spark, quarantine)
        if old_bad is not None:
            bad = bad.join(old_bad.select("topic_offset"), on="topic_offset", how="left_anti")
        bad.write.mode("append").parquet(quarantine)
    finally:
        decoded.unpersist()


def start_ingest(spark: SparkSession, messages: DataFrame, store: str, quarantine: str, checkpoint: str,
                 name: str | None = None, available_now: bool = True):
    """Start one store's ingest query over a stream of sensor messages."""
    return foreach_batch(messages, lambda b, i: append_batch(spark, b, store, quarantine), checkpoint, name,
                         available_now)


def start_copy(rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Write every row of a stream once to the Parquet table at ``path``."""
    return trigger(rows.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
                   .option("checkpointLocation", checkpoint).outputMode("append"), available_now).start()


def start_three_stores(spark: SparkSession, messages: DataFrame, root: str, available_now: bool = True) -> list:
    """The ingest, query and analytics copies, each with its own store, quarantine and checkpoints.

    The topic is read and decoded once, for the ingest copy, which the other two follow.
    """
    decoded = M.decode_sensor_messages(messages, distinct=False)
    tables = [("store", M.stored_readings(decoded).schema, ["date"]), ("quarantine", M.quarantined(decoded).schema, [])]
    for table, schema, parts in tables:  # a stream can only follow a folder that exists
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts).parquet(f"{root}/ingest/{table}")
    first = start_ingest(spark, messages, f"{root}/ingest/store", f"{root}/ingest/quarantine", f"{root}/ingest/_checkpoint",
                         None, available_now)
    if available_now:
        drain([first])
    return [first, *[start_copy(spark.readStream.schema(schema).parquet(f"{root}/ingest/{table}"), f"{root}/{s}/{table}",
                                f"{root}/{s}/_checkpoint_{table}", parts, available_now)
                     for s in ("query", "analytics") for table, schema, parts in tables]]


def start_rejections(messages: DataFrame, rejected: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the offset, arrival and reason of every unreadable message as it streams in."""
    bad = M.quarantined(M.decode_sensor_messages(messages, distinct=False)).select("topic_offset", "received_at", "reason")
    return trigger(bad.writeStream.format("parquet").option("path", rejected).option("checkpointLocation", checkpoint)
                   .outputMode("append"), available_now).start()


def rejections_per_minute(spark: SparkSession, rejected: str) -> DataFrame:
    """Messages rejected per minute of arrival; one delivered several times counts once, a late one in its own minute."""
    rows = spark.read.schema("topic_offset long, received_at timestamp, reason string").parquet(rejected).dropDuplicates(["topic_offset"])
    return rows.groupBy(F.date_trunc("minute", "received_at").alias("window_start")).agg(F.count(F.lit(1)).alias("rejected"))
