"""Jobs of the device service: record, dispatch and finish commands.

Each job reads the actuation table of a folder, applies one step of the
command flow to the whole table, writes the result as a new snapshot and
publishes the messages the step sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.operators import actuation as A
from fieldsense.session import run_dir
from fieldsense.sources import messages as M
from fieldsense.sources.store import Snapshots
from fieldsense.sources.tables import read_table

DISPATCH_AS_OF = "2025-06-20T12:00:00Z"
LIFECYCLE_AS_OF = "2025-07-01T00:00:00Z"
LOOKUP_IDS = (1, 2, 3, 999999999, 1000000000001)


def _publish_commands(rows: DataFrame, path: str) -> None:
    M.publish(M.to_json_messages(rows, M.command_payload_fields(rows), F.col("id")), path)


def record_commands(spark: SparkSession, folder: str) -> DataFrame:
    """New NEW rows from the command topic and hand entries, with fresh ids.

    Writes the extended actuation table as a new snapshot and the rejected
    messages to a quarantine; returns the new rows.
    """
    out = run_dir(spark, "record_commands")
    table = read_table(spark, folder, "actuations")
    decoded = A.decode_command_messages(read_table(spark, folder, "command_messages")).persist()
    try:
        new, rejected = A.record_commands(None, table, decoded)
        rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
        new.write.mode("errorifexists").parquet(f"{out}/new_rows")
        extended = table.withColumn("msg_offset", F.lit(None).cast("long")).unionByName(
            spark.read.parquet(f"{out}/new_rows").select(*A.ACTUATION_COLUMNS, "msg_offset"))
        Snapshots(spark, f"{out}/actuations").commit(extended)
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out}/new_rows")


def due_actuations(spark: SparkSession, folder: str, as_of=DISPATCH_AS_OF) -> DataFrame:
    """Commands waiting and due at ``as_of``."""
    return A.due_actuations(read_table(spark, folder, "actuations"), as_of)


def dispatch_actuations(spark: SparkSession, folder: str, as_of=DISPATCH_AS_OF) -> DataFrame:
    """Move due commands to RUNNING, publish them and write the new table."""
    out = run_dir(spark, "dispatch_actuations")
    table = A.dispatch(read_table(spark, folder, "actuations"), as_of)
    snap = Snapshots(spark, f"{out}/actuations").commit(table)
    _publish_commands(snap.where("dispatched"), f"{out}/device_topic")
    return snap.select(*A.ACTUATION_COLUMNS, "dispatched")


def finish_actuations(spark: SparkSession, folder: str) -> DataFrame:
    """Apply device acks: FINISHED with the earliest ack time; new snapshot."""
    out = run_dir(spark, "finish_actuations")
    table = A.finish(read_table(spark, folder, "actuations"), read_table(spark, folder, "actuation_acks"))
    snap = Snapshots(spark, f"{out}/actuations").commit(table.select(*A.ACTUATION_COLUMNS, "finished_at"))
    return snap


def actuation_lifecycle(spark: SparkSession, folder: str, as_of=LIFECYCLE_AS_OF) -> DataFrame:
    """The whole command flow up to ``as_of`` in one batch run."""
    out = run_dir(spark, "actuation_lifecycle")
    table = read_table(spark, folder, "actuations")
    decoded = A.decode_command_messages(read_table(spark, folder, "command_messages")).persist()
    try:
        new, rejected = A.record_commands(None, table, decoded)
        rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
        state = A.lifecycle(table, new, read_table(spark, folder, "actuation_acks"), as_of)
        snap = Snapshots(spark, f"{out}/actuations").commit(state)
    finally:
        decoded.unpersist()
    _publish_commands(snap.where("dispatched"), f"{out}/device_topic")
    return snap.select(*A.ACTUATION_COLUMNS, "finished_at")


def actuation_by_id(spark: SparkSession, folder: str, ids=LOOKUP_IDS) -> DataFrame:
    """Commands by primary key; missing ids give no row."""
    return A.lookup_by_id(read_table(spark, folder, "actuations"), ids)


def recent_actuations(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five most recently sent commands, newest first."""
    return A.recent_actuations(read_table(spark, folder, "actuations"), n)


def command_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard line of every command."""
    return A.command_report_lines(read_table(spark, folder, "actuations"))
