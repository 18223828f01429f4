"""Live views kept as versioned snapshots: newest reading per device, recent commands.

Each micro-batch is merged with the previous snapshot and written as the
snapshot of its batch id. A replayed batch id finds its snapshot already
committed and changes nothing; a restart continues from the last snapshot.
The state is the view itself: one row per device, or at most n commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsense.operators.actuation import ACTUATION_COLUMNS, recent_actuations
from fieldsense.operators.readings import latest_per_key
from fieldsense.sources.store import Snapshots
from fieldsense.streaming.runner import foreach_batch

READING_VIEW = ["device_id", "request_id", "time", "light_intensity", "ground_moisture", "wind_intensity",
                "soil_humidity"]


def _merge_latest(spark: SparkSession, batch: DataFrame, batch_id: int, snaps: Snapshots) -> None:
    prev = snaps.read()
    rows = batch.select(*READING_VIEW)
    if prev is not None:
        rows = rows.unionByName(prev.select(*READING_VIEW))
    snaps.commit(latest_per_key(rows, ["device_id"]).select(*READING_VIEW), version=batch_id)


def start_latest_reading(spark: SparkSession, readings: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True):
    """Keep the newest reading of every device current."""
    snaps = Snapshots(spark, root)
    return foreach_batch(readings, lambda b, i: _merge_latest(spark, b, i, snaps), checkpoint, None, available_now)


def _merge_recent(spark: SparkSession, batch: DataFrame, batch_id: int, snaps: Snapshots, n: int) -> None:
    prev = snaps.read()
    rows = batch.select(*ACTUATION_COLUMNS)
    if prev is not None:
        rows = rows.unionByName(prev.select(*ACTUATION_COLUMNS))
    snaps.commit(recent_actuations(rows, n), version=batch_id)


def start_recent_actuations(spark: SparkSession, actuations: DataFrame, root: str, checkpoint: str, n: int = 5,
                            available_now: bool = True):
    """Keep the n most recently sent commands; the state never exceeds n rows."""
    snaps = Snapshots(spark, root)
    return foreach_batch(actuations, lambda b, i: _merge_recent(spark, b, i, snaps, n), checkpoint, None,
                         available_now)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed snapshot of a view."""
    return Snapshots(spark, root).read()
