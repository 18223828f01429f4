"""Streams that issue, track and send commands: waiting, restarts, a clock ahead of its messages, sending once. All messages are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from fieldsense import schemas
from fieldsense.operators import actuation as A
from fieldsense.session import run_dir
from fieldsense.sources.tables import read_table, stream_table
from fieldsense.streaming import classify, lifecycle
from fieldsense.streaming.runner import drain

AS_OF = "2025-07-01T00:00:00Z"


class Topics:
    """Folders into which commands, acks and clock readings arrive, and the two streams that read them."""

    def __init__(self, spark, table):
        self.spark, self.table, self.root = spark, table, run_dir(spark, "test_commands")
        table.write.parquet(f"{self.root}/actuations")

    def arrive(self, name, rows):
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def clock(self, at):
        self.arrive("clock", self.spark.sql(f"select timestamp '{at}' at"))

    def track(self):
        topics = [stream_table(self.spark, f"{self.root}/{t}", t, max_files_per_trigger=1) for t in ("actuations", "command_messages", "actuation_acks")]
        drain([lifecycle.start_lifecycle(self.spark, *topics, self.spark.readStream.schema("at timestamp").parquet(f"{self.root}/clock"), self.root)])

    def send(self):
        drain([lifecycle.start_sending(self.spark, self.root)])
        return [json.loads(r[0]) for r in self.spark.read.text(f"{self.root}/outbox").collect()]

    def state(self, as_of=AS_OF):
        return lifecycle.command_table(self.spark, self.root, self.table, as_of)


@pytest.fixture
def few(spark):
    """Two waiting commands, one running, and no messages yet."""
    table = spark.sql("""select * from values (1L, timestamp '2025-06-02T00:00:00Z', 5L, 'GPIO_01', 'a', 'NEW'), (2L, timestamp '2025-06-20T00:00:00Z', 5L, 'GPIO_02', null, 'NEW'),
        (3L, timestamp '2025-06-01T00:00:00Z', 5L, 'GPIO_03', 'b', 'RUNNING') t (id, activation_date, length, pin_to_activate, device_id, status)""")
    topics = Topics(spark, table)
    topics.arrive("command_messages", spark.createDataFrame([], "msg_offset long, channel string, received_at timestamp, payload string"))
    topics.arrive("actuation_acks", spark.createDataFrame([], "ack_offset long, actuation_id long, device_id string, finished_at timestamp"))
    topics.clock("2025-06-01T00:00:00Z")
    return topics


def message(offset, request, at, received, channel="topic"):
    payload = json.dumps({"activationDate": at, "length": 7, "pinToActivate": "GPIO_04", "deviceId": "d", "requestId": request})
    return f"{offset}L, '{channel}', timestamp '{received}', '{payload}'"


def test_stream_equals_batch_after_a_restart(spark, odd):
    table, commands, acks = (read_table(spark, odd, t) for t in ("actuations", "command_messages", "actuation_acks"))
    topics = Topics(spark, table)
    for part in range(2):  # every second message comes late, after a stop
        topics.arrive("command_messages", commands.where(F.col("msg_offset") % 2 == part))
        topics.arrive("actuation_acks", acks.where(F.col("ack_offset") % 2 == part))
        topics.clock(("2025-06-10T00:00:00Z", AS_OF)[part])
        topics.track()
    new, _ = A.record_commands(commands, table)
    want = A.lifecycle(table, new, acks, AS_OF).select("activation_date", "status", "finished_at")
    assert sorted(map(str, topics.state().select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert {r[0] for r in lifecycle.events(spark, topics.root).select("status").distinct().collect()} == {"NEW", "RUNNING", "FINISHED"}


def test_commands_wait_for_the_clock_and_messages_behind_it_count(spark, few):
    few.clock("2025-06-10T00:00:00Z")
    few.track()
    assert {r["id"]: r["status"] for r in few.state().collect()} == {1: "RUNNING", 2: "NEW", 3: "RUNNING"}
    # the clock is ahead of these: a command that was due before, its repetition, and an ack of a command that still waits
    rows = [message(7, "x", "2025-06-03T00:00:00Z", "2025-06-03T00:00:00Z"), message(8, "x", "2025-06-04T00:00:00Z", "2025-06-03T00:00:01Z"),
            message(9, "x", "2025-07-09T00:00:00Z", "2025-06-03T00:00:02Z", "rest")]
    few.arrive("command_messages", spark.sql(f"select * from values ({'), ('.join(rows)}) t (msg_offset, channel, received_at, payload)"))
    few.arrive("actuation_acks", spark.sql("select * from values (1L, 2L, 'c', timestamp '2025-06-05T00:00:00Z'), (2L, 99L, 'c', timestamp '2025-06-05T00:00:00Z'), "
                                           "(3L, 3L, 'c', timestamp '2025-07-02T00:00:00Z') t (ack_offset, actuation_id, device_id, finished_at)"))
    few.track()
    assert {r["id"]: (r["status"], r["finished_at"] is None) for r in few.state().collect()} == {
        1: ("RUNNING", True), 2: ("FINISHED", False), 3: ("RUNNING", True), 4: ("RUNNING", True), 5: ("NEW", True)}


def test_a_command_runs_as_soon_as_the_clock_reaches_its_date(few):
    few.track()
    few.clock("2025-06-20T00:00:00Z")
    few.track()
    assert {r["id"]: r["status"] for r in few.state().collect()} == {1: "RUNNING", 2: "RUNNING", 3: "RUNNING"}


def test_commands_share_a_bounded_number_of_states(spark):
    table = spark.range(20_000).select("id", F.lit(None).cast("timestamp").alias("activation_date"), F.lit(5).cast("long").alias("length"),
                                       F.lit("GPIO_01").alias("pin_to_activate"), F.lit("d").alias("device_id"), F.lit("NEW").alias("status"))
    none = [spark.createDataFrame([], schemas.TABLES[t]) for t in ("command_messages", "actuation_acks")]
    rows = lifecycle.envelopes(table, *none, spark.createDataFrame([], "at timestamp"))
    assert rows.count() == 20_000 and rows.select("group").distinct().count() <= lifecycle.GROUPS


def test_a_stop_before_sending_neither_loses_nor_repeats_a_message(few):
    few.clock("2025-06-10T00:00:00Z")
    few.track()
    few.clock("2025-06-21T00:00:00Z")
    few.track()  # stopped twice before anything was sent
    assert sorted(m["pinToActivate"] for m in few.send()) == ["GPIO_01", "GPIO_02"]
    few.track()
    assert len(few.send()) == 2


def test_a_batch_written_twice_publishes_each_command_once(spark, odd):
    root, train = run_dir(spark, "test_classify"), read_table(spark, odd, "training_readings")
    messages = read_table(spark, odd, "sensor_messages").where("topic_offset % 20 = 0")
    messages.where("topic_offset % 40 = 0").coalesce(1).write.parquet(f"{root}/topic")

    def run():
        stream = stream_table(spark, f"{root}/topic", "sensor_messages")
        drain([classify.start_classifying(stream, train, f"{root}/commands", f"{root}/_classifying")])

    run()
    first = spark.read.parquet(f"{root}/commands").collect()
    # as after a crash between writing the table and noting that the batch is done
    spark.createDataFrame(first, classify.COMMAND_SCHEMA).write.mode("append").parquet(f"{root}/commands")
    messages.coalesce(1).write.mode("append").parquet(f"{root}/topic")  # half of them are delivered again
    run()
    for _ in range(2):
        drain([classify.start_publishing(spark, f"{root}/commands", f"{root}/out", f"{root}/_publishing")])
    issued = classify.issued_commands(spark, f"{root}/commands")
    assert len(first) > 0 and spark.read.text(f"{root}/out").count() == issued.count() == issued.select("topic_offset").distinct().count()
