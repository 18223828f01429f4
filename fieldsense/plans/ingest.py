"""Ingestion jobs: decode the sensor topic, fill the reading store, expire old data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.operators.readings import retention_filter
from fieldsense.schemas import READING_COLUMNS
from fieldsense.session import job_dir
from fieldsense.sources import messages as M
from fieldsense.sources.store import Snapshots, append_new
from fieldsense.sources.tables import read_table

STORE_COLUMNS = ["topic_offset", "request_id", "time", "date", "device_id", *READING_COLUMNS]

QUARANTINE = "topic_offset long, received_at timestamp, payload string, reason string"


def sensor_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every distinct sensor message, with a validity flag."""
    decoded = M.decode_sensor_messages(read_table(spark, folder, "sensor_messages"))
    return decoded.select(*M.SENSOR_DECODED_COLUMNS)


def store_decoded(spark: SparkSession, decoded: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Append readable messages to the date-partitioned store and rejected ones
    (with a reason) to the quarantine; both keyed by offset, so a re-run adds
    nothing. ``decoded`` is read several times. Returns the store."""
    append_new(spark, M.stored_readings(decoded), store, "topic_offset", partition_by="date")
    append_new(spark, M.quarantined(decoded), quarantine, "topic_offset")
    return spark.read.schema(M.stored_readings(decoded).schema).parquet(store).select(*STORE_COLUMNS)


def ingest_messages(spark: SparkSession, messages: DataFrame, store: str, quarantine: str) -> DataFrame:
    """Decode messages and store them (see :func:`store_decoded`)."""
    decoded = M.decode_sensor_messages(messages).cache()
    stored = store_decoded(spark, decoded, store, quarantine)
    decoded.unpersist()
    return stored


def sensor_ingest(spark: SparkSession, folder: str, decoded: DataFrame | None = None) -> DataFrame:
    """Batch ingest of the sensor topic into the reading store of this input folder.

    ``decoded`` are the topic's messages, if the caller has decoded them already.
    """
    root = job_dir(spark, "sensor_ingest", folder)
    places = f"{root}/store", f"{root}/quarantine"
    if decoded is not None:
        return store_decoded(spark, decoded, *places)
    return ingest_messages(spark, read_table(spark, folder, "sensor_messages"), *places)


def retention_expire(spark: SparkSession, folder: str, as_of="2025-07-10T00:00:00Z", keep_days: float = 30) -> DataFrame:
    """Drop expired readings from the store and return those that stay.

    The readings are read anew on every run. The live ones become the store's
    next version, which later readers follow; it may be empty.
    """
    store = Snapshots(spark, job_dir(spark, "live_readings", folder))
    kept = retention_filter(read_table(spark, folder, "readings"), as_of, keep_days)
    return store.commit(kept).select("request_id", "time", "device_id", *READING_COLUMNS)


def sensor_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sensor messages per UTC day and reason, with their first and last offsets.

    The topic is ingested first, so messages that came since the last run count.
    """
    sensor_ingest(spark, folder)
    q = spark.read.schema(QUARANTINE).parquet(f"{job_dir(spark, 'sensor_ingest', folder)}/quarantine")
    return q.groupBy(F.to_date("received_at").alias("date"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"))
