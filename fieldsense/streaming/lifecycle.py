"""Command lifecycle on streams: wait in keyed state until due, then run, then finish.

Command messages, device acks, the starting table and a clock are read as
one stream. Commands are dealt by a hash of their key to ``GROUPS`` groups, and
Spark keeps one state per group, so a batch costs a call for each group it
touches and not one for each command. A command that is not due yet waits; its
group sets an event-time timer on the next activation date, and when the clock
reaches it, the command is dispatched. An ack finishes a command of the
starting table, due or not. Commands leave the state some time after they
were dispatched or finished.

Event time is that of the clock and of arriving command messages. It is read
from copies of the rows, which are dropped again, so a message or an ack is
never discarded for being late. Rows of the clock are all that is needed to go
on when no messages come.

Every change of status is one row of the event log, written by Spark's file
sink exactly once. A second stream reads what the first has committed and
sends the dispatched commands to the devices, so a restart between the two
neither loses nor repeats a message. New commands are numbered when the
table is read, in order of their messages.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldsense.functions.times import instant
from fieldsense.operators import actuation as A
from fieldsense.schemas import STATUS_FINISHED, STATUS_NEW, STATUS_RUNNING
from fieldsense.session import read_parquet_or_none, ship_package
from fieldsense.sources import messages as M
from fieldsense.streaming.runner import trigger

#: What is kept of a command; times are epoch milliseconds.
_FIELDS = {"id": "long", "msg_offset": "long", "due": "long", "length": "long", "pin": "string", "device": "string", "status": "string"}
_COMMAND = ", ".join(f"{c} {kind}" for c, kind in _FIELDS.items())
#: Kinds of rows in the order in which one batch applies them.
TABLE, MESSAGE, ACK = 0, 1, 2
#: Days for which a dispatched or finished command still recognises late acks and repeated messages.
KEEP_DAYS = 30
#: Groups of commands that share a state; a checkpoint is tied to their number.
GROUPS = 1024
_DAY = 86_400_000


def with_clock(rows: DataFrame, time: str, only_time: bool = False) -> DataFrame:
    """``rows`` with a null ``tick``, beside copies whose ``tick`` is ``time``; with ``only_time`` just the copies."""
    ticks = [F.col(time)] if only_time else [F.lit(None).cast("timestamp"), F.col(time)]
    return rows.withColumn("tick", F.explode(F.array(*ticks)))


def envelopes(table: DataFrame, commands: DataFrame, acks: DataFrame, clock: DataFrame) -> DataFrame:
    """One stream of all that happens to commands, by group, whose watermark is the clock.

    A topic command is known by its request id, so a message sent again meets the first one.
    Each row is JSON text, in which whole numbers beside nulls stay exact.
    """
    decoded = A.decode_command_messages(commands, distinct=False).where("valid")
    from_topic = (F.col("channel") == "topic") & F.col("request_id").isNotNull()
    device = F.when(F.col("channel") == "rest", F.lit(None)).otherwise(F.col("device_id"))
    none = F.lit(None).cast("timestamp")
    parts = [
        table.select(F.concat(F.lit("id "), "id").alias("key"), F.lit(TABLE).alias("kind"), "id", "activation_date", "length",
                     F.col("pin_to_activate").alias("pin"), F.col("device_id").alias("device"), "status", none.alias("at"), none.alias("tick")),
        with_clock(decoded, "received_at").select(
            F.when(from_topic, F.concat(F.lit("request "), "request_id")).otherwise(F.concat(F.lit("message "), "msg_offset")).alias("key"),
            F.lit(MESSAGE).alias("kind"), "msg_offset", "activation_date", "length", F.col("pin_to_activate").alias("pin"),
            device.alias("device"), F.lit(STATUS_NEW).alias("status"), F.col("received_at").alias("at"), "tick"),
        acks.select(F.concat(F.lit("id "), "actuation_id").alias("key"), F.lit(ACK).alias("kind"), F.col("finished_at").alias("at"), none.alias("tick")),
        with_clock(clock, "at", only_time=True).select("at", "tick"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    # reading the event time keeps this filter behind the watermark
    rows = rows.withWatermark("tick", "0 seconds").where("tick is null").withColumns(
        {"due": F.unix_millis("activation_date"), "at": F.unix_millis("at")})
    return rows.select(F.pmod(F.xxhash64("key"), F.lit(GROUPS)).alias("group"), F.to_json(F.struct("key", "kind", *_FIELDS, "at")).alias("row"), "tick")


def _step(keep_days: int):
    """What one batch, or a timer, does to the commands of one group."""
    fields = ["key", *_FIELDS, "finished", "until"]

    def step(group, batches, state):
        held = [dict(zip(fields, c)) for c in json.loads(state.get[0])] if state.exists else []
        commands = {c["key"]: c for c in held}
        now, events, touched = state.getCurrentWatermarkMs(), [], set()

        def event(s: dict, status: str, at: int) -> None:
            s["status"] = status
            events.append([*(s[c] for c in _FIELDS), at])

        rows = [json.loads(r) for b in batches for r in b["row"]]
        for r in sorted(rows, key=lambda r: (r["kind"], r.get("msg_offset") or 0)):
            key = r.get("key")
            s = commands.get(key)
            touched.add(key)
            if r["kind"] == ACK:
                # an ack for a command that doesn't exist changes nothing
                if s is not None and s["id"] is not None and (s["finished"] is None or r["at"] < s["finished"]):
                    s["finished"] = r["at"]
                    event(s, STATUS_FINISHED, r["at"])
            elif s is None:
                s = commands[key] = {**dict.fromkeys(fields), "key": key, **{c: r.get(c) for c in _FIELDS}}
                if r["kind"] == MESSAGE:
                    event(s, STATUS_NEW, r["at"])
        kept, wake = [], []
        for key, s in commands.items():
            if s["status"] == STATUS_NEW and s["due"] <= now:
                event(s, STATUS_RUNNING, s["due"])
                touched.add(key)
            if s["status"] == STATUS_NEW:
                wake.append(s["due"])
            else:
                if key in touched:
                    s["until"] = max(now, s["due"], s["finished"] or 0) + keep_days * _DAY
                elif s["until"] <= now:
                    continue
                wake.append(s["until"])
            kept.append([s[c] for c in fields])
        if kept:
            state.update((json.dumps(kept),))
            state.setTimeoutTimestamp(max(1, min(wake) - 1))  # timers go off once the clock has passed them
        elif state.exists:
            state.remove()
        if events:
            out = pd.DataFrame(events, columns=[*_FIELDS, "at"], dtype=object)
            yield out.astype({c: "Int64" for c, kind in _FIELDS.items() if kind == "long"} | {"at": "int64"})
    return step


def start_lifecycle(spark: SparkSession, table: DataFrame, commands: DataFrame, acks: DataFrame, clock: DataFrame, root: str,
                    keep_days: int = KEEP_DAYS, available_now: bool = True) -> StreamingQuery:
    """Track every command of the streams ``table``, ``commands`` and ``acks``; ``clock`` has the event times reached (``at``).

    Status changes go to ``root``/events. The whole table must come with the first batch.
    """
    ship_package(spark)
    changes = envelopes(table, commands, acks, clock).groupBy("group").applyInPandasWithState(
        _step(keep_days), f"{_COMMAND}, at long", "commands string", "append", GroupStateTimeout.EventTimeTimeout)
    changes = changes.withColumn("at", F.timestamp_millis("at"))
    return trigger(changes.writeStream.format("parquet").option("path", f"{root}/events")
                   .option("checkpointLocation", f"{root}/_tracking").outputMode("append"), available_now).start()


def start_sending(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    """Send every dispatched command that the lifecycle has committed, once, as a JSON message in ``root``/outbox."""
    sent = spark.readStream.schema(f"{_COMMAND}, at timestamp").parquet(f"{root}/events").where(F.col("status") == STATUS_RUNNING)
    sent = sent.select(F.timestamp_millis("due").alias("activation_date"), "length", F.col("pin").alias("pin_to_activate"), F.col("device").alias("device_id"))
    return trigger(M.to_json_messages(sent, M.command_payload_fields(sent)).select("value").writeStream.format("text")
                   .option("path", f"{root}/outbox").option("checkpointLocation", f"{root}/_sending").outputMode("append"), available_now).start()


def events(spark: SparkSession, root: str) -> DataFrame:
    """Every status change so far."""
    schema = f"{_COMMAND}, at timestamp"
    found = read_parquet_or_none(spark, f"{root}/events", schema)
    return spark.createDataFrame([], schema) if found is None else found


def command_table(spark: SparkSession, root: str, table: DataFrame, as_of) -> DataFrame:
    """The commands at ``as_of``: those of the starting ``table``, and new ones with ids after its largest."""
    log = events(spark, root)
    new = log.where((F.col("status") == STATUS_NEW) & F.col("msg_offset").isNotNull()).select(
        "msg_offset", F.timestamp_millis("due").alias("activation_date"), "length", F.col("pin").alias("pin_to_activate"), F.col("device").alias("device_id"), "status")
    both = table.select(*A.ACTUATION_COLUMNS).unionByName(A.assign_ids(new, A.max_id(table)), allowMissingColumns=True)
    reached = log.where(F.col("at") <= instant(as_of)).groupBy(F.col("id").alias("__id"), F.col("msg_offset").alias("__offset")).agg(
        F.min(F.when(F.col("status") == STATUS_FINISHED, F.col("at"))).alias("finished_at"), F.count_if(F.col("status") == STATUS_RUNNING).alias("ran"))
    known = F.when(F.col("msg_offset").isNull(), F.col("id"))
    state = both.join(reached, known.eqNullSafe(F.col("__id")) & F.col("msg_offset").eqNullSafe(F.col("__offset")), "left")
    status = (F.when(F.col("finished_at").isNotNull(), F.lit(STATUS_FINISHED))
              .when((F.col("status") == STATUS_NEW) & (F.col("ran") > 0), F.lit(STATUS_RUNNING)).otherwise(F.col("status")))
    return state.select("id", "activation_date", "length", "pin_to_activate", "device_id", status.alias("status"), "finished_at")
