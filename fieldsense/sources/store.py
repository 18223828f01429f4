"""Date-partitioned reading store and versioned table snapshots.

The store is Parquet partitioned by ``date``, so retention and time-range
reads prune whole folders. Appends are idempotent: rows whose key is already
stored are skipped, so re-running an ingest over the same messages adds
nothing. Mutable tables (commands, parameters, models) are written as
numbered snapshots; a job reads version ``n`` and writes ``n + 1``, never the
folder it is reading.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsense.session import read_parquet_or_none

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, partition_by: str | None = None) -> int:
    """Append rows whose ``key`` is not yet in the table at ``path``; create it if missing.

    Returns the number of rows appended. Only the key column of the existing
    table is read (pruned scan) for the anti join, and with ``partition_by``
    only the partitions the new rows fall into (a copy of a message lands in
    the same partition as the original, so older partitions never need to be
    read again).
    """
    existing = read_parquet_or_none(spark, path)
    new = rows
    if existing is not None:
        if partition_by:
            # bounded by the number of partitions (days) the batch touches
            parts = [r[0] for r in rows.select(partition_by).distinct().collect()]
            existing = existing.where(F.col(partition_by).isin(parts))
        new = rows.join(existing.select(key), on=key, how="left_anti")
    new = new.cache()
    n = new.count()
    if n or existing is None:
        writer = new
        if partition_by:
            writer = writer.repartitionByRange(partition_by, key)
            writer.write.mode("append").partitionBy(partition_by).parquet(path)
        else:
            writer.write.mode("append").parquet(path)
    new.unpersist()
    return n


class Snapshots:
    """Numbered snapshots of one table under ``root`` with a commit log.

    Every commit writes a new folder and then appends one row to the log;
    readers follow the log, so a half-written folder is never seen. A commit
    of a version that is already logged (a replayed stream batch) returns
    the logged snapshot instead of writing again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # commits made or read by this process: version -> path (the log is append-only)
        self._known: dict[int, str] | None = None

    def _log(self) -> DataFrame | None:
        return read_parquet_or_none(self.spark, f"{self.root}/_commits", _LOG_SCHEMA)

    def _load(self) -> dict[int, str]:
        if self._known is None:
            log = self._log()
            known: dict[int, str] = {}
            if log is not None:
                for r in log.orderBy(F.col("committed_at").desc()).select("version", "path").collect():
                    known[r["version"]] = r["path"]  # the first commit of a version wins
            self._known = known
        return self._known

    def _entry(self, version: int | None) -> tuple[int, str] | None:
        known = self._load()
        if not known:
            return None
        v = max(known) if version is None else version
        return (v, known[v]) if v in known else None

    def latest_version(self) -> int | None:
        e = self._entry(None)
        return None if e is None else e[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        e = self._entry(version)
        return None if e is None else self.spark.read.parquet(e[1])

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and return it read back."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        else:
            done = self._entry(version)
            if done is not None:
                return self.spark.read.parquet(done[1])
        target = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        entry = self.spark.createDataFrame(
            [(version, target, dt.datetime.now(dt.timezone.utc))], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._load()[version] = target
        return self.spark.read.parquet(target)
