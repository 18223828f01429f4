"""Streaming replication of the parameter table from its change log.

Every micro-batch is upserted into the read table snapshot of its batch id
(last write per id in log order wins, whole rows). Replaying a batch id
returns the committed snapshot, and an older change arriving late never
overwrites a newer one, so the result does not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsense.plans.parameters import upsert_into_snapshot
from fieldsense.sources.store import Snapshots
from fieldsense.streaming.runner import foreach_batch


def start_replicate(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True):
    snaps = Snapshots(spark, root)
    return foreach_batch(changes, lambda b, i: upsert_into_snapshot(spark, snaps, b, version=i), checkpoint, None,
                         available_now)
