"""Device commands: intake, dispatch, completion and the dashboard views.

A command is a row of the actuation table with a status that only moves
forward: NEW (recorded), RUNNING (sent to the device), FINISHED (the device
acknowledged it). Every step is a set-at-a-time DataFrame transformation of
the whole table; jobs write the result as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsense.functions import json_values as J
from fieldsense.functions.ordered import row_numbers
from fieldsense.functions.text import or_null
from fieldsense.functions.times import instant
from fieldsense.schemas import STATUS_FINISHED, STATUS_NEW, STATUS_RUNNING

ACTUATION_COLUMNS = ["id", "activation_date", "length", "pin_to_activate", "device_id", "status"]


def decode_command_messages(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed command messages, one row per distinct ``msg_offset`` (or per message, without ``distinct``).

    Valid when the payload is a JSON object with ``activationDate`` (epoch
    milliseconds as a JSON integer, or ISO-8601 text with an offset),
    ``length`` (an integer, or text holding one) above zero and a non-null
    ``pinToActivate``. ``deviceId`` and ``requestId`` are optional.
    """
    # one pass extracts every field once (as text, or its JSON type);
    # the typed values are then cheap string work on those columns
    # redelivered copies are identical rows: a plain distinct keeps one per offset
    parsed = (messages.distinct() if distinct else messages).select(
        "msg_offset", "channel", "received_at", "payload", J.parsed_once(F.col("payload")).alias("__v"))
    v = F.col("__v")
    fields = parsed.select(
        "msg_offset", "channel", "received_at", "payload", v.isNull().alias("__not_json"),
        J.is_object(v).alias("__obj"), J.json_type(v, "activationDate").alias("__date_type"),
        *[J.raw_text(v, f).alias(f"__{f}") for f in ("activationDate", "length", "pinToActivate", "deviceId",
                                                     "requestId")],
        J.json_type(v, "length").alias("__length_type"))
    obj = F.col("__obj")
    date_text = F.col("__activationDate")
    date = F.coalesce(
        F.when(J.is_integer_type(F.col("__date_type")), J.millis_instant(date_text)),
        F.when(F.col("__date_type") == "STRING", J.iso_instant(date_text)))
    length_text = J.trimmed(F.col("__length"))
    length = F.when((J.is_integer_type(F.col("__length_type")) | (F.col("__length_type") == "STRING"))
                    & length_text.rlike(r"^[+-]?[0-9]+$"), length_text.try_cast("bigint"))
    out = fields.select(
        "msg_offset", "channel", "received_at", "payload",
        F.when(obj, F.col("__requestId")).alias("request_id"),
        F.when(obj, date).alias("activation_date"),
        F.when(obj, length).alias("length"),
        F.when(obj, F.col("__pinToActivate")).alias("pin_to_activate"),
        F.when(obj, F.col("__deviceId")).alias("device_id"),
        "__not_json", obj)
    reason = (F.when(F.col("__not_json"), F.lit("payload is not valid JSON"))
              .when(~F.col("__obj"), F.lit("payload is not a JSON object"))
              .when(F.col("activation_date").isNull(), F.lit("missing or unreadable activationDate"))
              .when(F.col("length").isNull(), F.lit("missing or unreadable length"))
              .when(F.col("length") <= 0, F.lit("length is not positive"))
              .when(F.col("pin_to_activate").isNull(), F.lit("missing pinToActivate")))
    typed = ["request_id", "activation_date", "length", "pin_to_activate", "device_id"]
    checked = out.withColumn("__checked", J.computed_once(F.struct(*typed, reason.alias("reason"))))
    return checked.select("msg_offset", "channel", "received_at", "payload", "__checked.*",
                          F.col("__checked.reason").isNull().alias("valid"))


def drop_resends(decoded: DataFrame) -> DataFrame:
    """Drop topic commands whose ``requestId`` already appeared at a smaller offset.

    The first offset of every request id is one partial aggregation; no
    window over a hot request id is needed. Commands without an id and those of
    other channels are never joined.
    """
    first = decoded.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min("msg_offset").alias("__first"))
    may_repeat = F.coalesce(F.col("channel") == "topic", F.lit(False)) & F.col("request_id").isNotNull()
    once = decoded.where(may_repeat).join(first, on="request_id").where("msg_offset <= __first")
    return decoded.where(~may_repeat).unionByName(once.drop("__first"))


def assign_ids(rows: DataFrame, start_after: int, order_col: str = "msg_offset", id_col: str = "id") -> DataFrame:
    """Fresh ids ``start_after + 1, + 2, ...`` in ``order_col`` order."""
    numbered = row_numbers(rows, [], [F.col(order_col).asc()], F.col(order_col), name="__rn")
    return numbered.withColumn(id_col, F.lit(start_after) + F.col("__rn")).drop("__rn")


def max_id(table: DataFrame, id_col: str = "id") -> int:
    return table.agg(F.max(id_col)).first()[0] or 0


def record_commands(messages: DataFrame, actuations: DataFrame,
                    decoded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """New NEW rows for valid, first-seen command messages, and the quarantine.

    Returns ``(new_rows, rejected)``. ``new_rows`` carry ``msg_offset``,
    ``channel`` and ``request_id`` beside the table columns. Messages whose
    offset is already recorded in ``actuations`` (a ``msg_offset`` column,
    null for rows that came from elsewhere) are skipped, so a re-run adds
    nothing. ``decoded`` may pass messages already decoded (and cached) by
    the caller.
    """
    decoded = decode_command_messages(messages) if decoded is None else decoded
    # a re-send is judged against every message, recorded earlier or not
    kept = drop_resends(decoded.where("valid"))
    if "msg_offset" in actuations.columns:
        seen = actuations.where(F.col("msg_offset").isNotNull()).select("msg_offset")
        decoded = decoded.join(seen, on="msg_offset", how="left_anti")
        kept = kept.join(seen, on="msg_offset", how="left_anti")
    rejected = decoded.where(~F.col("valid")).select("msg_offset", "channel", "received_at", "payload", "reason")
    new = assign_ids(kept, max_id(actuations))
    new = new.select("id", "msg_offset", "channel", "request_id", "activation_date", "length", "pin_to_activate",
                     F.when(F.col("channel") == "rest", F.lit(None).cast("string")).otherwise(F.col("device_id"))
                     .alias("device_id"), F.lit(STATUS_NEW).alias("status"))
    return new, rejected


def due_actuations(df: DataFrame, as_of, status: str = STATUS_NEW) -> DataFrame:
    """Commands in ``status`` whose activation date is at or before ``as_of``."""
    return df.where((F.col("status") == status) & (F.col("activation_date") <= instant(as_of)))


def dispatch(df: DataFrame, as_of) -> DataFrame:
    """Move due NEW commands to RUNNING; ``dispatched`` marks the moved rows."""
    due = (F.col("status") == STATUS_NEW) & (F.col("activation_date") <= instant(as_of))
    return df.withColumn("dispatched", F.coalesce(due, F.lit(False))).withColumn(
        "status", F.when(F.col("dispatched"), F.lit(STATUS_RUNNING)).otherwise(F.col("status")))


def first_acks(acks: DataFrame, as_of=None) -> DataFrame:
    """Earliest finish time per acknowledged command (repeats and copies collapse)."""
    if as_of is not None:
        acks = acks.where(F.col("finished_at") <= instant(as_of))
    return acks.groupBy(F.col("actuation_id").alias("id")).agg(F.min("finished_at").alias("finished_at"))


def finish(df: DataFrame, acks: DataFrame, as_of=None) -> DataFrame:
    """Mark acknowledged commands FINISHED with the earliest ack time.

    Acks for unknown ids add no row (left join from the table). Status never
    moves back.
    """
    first = first_acks(acks, as_of)
    joined = df.join(first, on="id", how="left")
    return joined.withColumn("status", F.when(F.col("finished_at").isNotNull(), F.lit(STATUS_FINISHED))
                             .otherwise(F.col("status")))


def lifecycle(table: DataFrame, new_rows: DataFrame, acks: DataFrame, as_of) -> DataFrame:
    """State of every command at ``as_of``: recorded, dispatched when due, finished when acked.

    Acks apply only to rows of ``table``; new rows cannot have been
    acknowledged before they existed. ``dispatched`` marks rows sent in this run.
    """
    t = instant(as_of)
    base = table.select(*ACTUATION_COLUMNS, F.lit(True).alias("__known")).unionByName(
        new_rows.select(*ACTUATION_COLUMNS, F.lit(False).alias("__known")))
    first = first_acks(acks, as_of)
    joined = base.join(first, on="id", how="left").withColumn(
        "finished_at", F.when(F.col("__known"), F.col("finished_at")))
    finished = (F.col("status") == STATUS_FINISHED) | F.col("finished_at").isNotNull()
    running = (F.col("status") == STATUS_RUNNING) | (F.col("activation_date") <= t)
    return joined.select(
        "id", "activation_date", "length", "pin_to_activate", "device_id",
        F.when(finished, F.lit(STATUS_FINISHED)).when(running, F.lit(STATUS_RUNNING))
        .otherwise(F.lit(STATUS_NEW)).alias("status"),
        "finished_at",
        ((F.col("status") == STATUS_NEW) & (F.col("activation_date") <= t)).alias("dispatched"))


def lookup_by_id(df: DataFrame, ids: Iterable[int], id_col: str = "id") -> DataFrame:
    """Rows whose key is in ``ids``; missing ids give no row."""
    return df.where(F.col(id_col).isin([int(i) for i in ids]))


def lookup_by_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose key is in a table of ids (left semi join, no duplicates)."""
    return df.join(ids.select(F.col(ids.columns[0]).alias(id_col)), on=id_col, how="left_semi")


def recent_actuations(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently sent commands (RUNNING or FINISHED), newest first, ranked.

    ``orderBy().limit()`` is a per-task top-n followed by one merge of at
    most n rows per task; ranking the n survivors is then trivial.
    """
    top = (df.where(F.col("status").isin(STATUS_RUNNING, STATUS_FINISHED))
           .orderBy(F.col("activation_date").desc(), F.col("id").desc()).limit(n))
    w = Window.orderBy(F.col("activation_date").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *ACTUATION_COLUMNS)


def command_report_lines(df: DataFrame) -> DataFrame:
    """The dashboard's device text line of every command."""
    line = F.concat(
        F.lit("Device id: "), or_null(F.col("device_id")),
        F.lit(", status: "), or_null(F.col("status")),
        F.lit(", pinToActivate: "), or_null(F.col("pin_to_activate")),
        F.lit(", activationDate: "), or_null(F.unix_millis(F.col("activation_date"))),
        F.lit(", length: "), or_null(F.col("length")))
    return df.select("id", line.alias("line"))


def status_rank(status: Column) -> Column:
    """0 for NEW, 1 for RUNNING, 2 for FINISHED: status may only increase."""
    ranks = F.create_map(F.lit(STATUS_NEW), F.lit(0), F.lit(STATUS_RUNNING), F.lit(1), F.lit(STATUS_FINISHED), F.lit(2))
    return ranks[status]
