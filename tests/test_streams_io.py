"""Streams equal batch across restarts; stores, snapshots and sinks are idempotent; plans stay JVM-side."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldsense.operators import actuation as A
from fieldsense.operators import series as S
from fieldsense.plans import classifier, commands, ingest, sensor_queries
from fieldsense.schemas import TABLES
from fieldsense.session import run_dir
from fieldsense.sources import files, messages
from fieldsense.sources.store import Snapshots
from fieldsense.sources.tables import read_table, stream_table
from fieldsense.streaming import board
from fieldsense.streaming import ingest as streams
from fieldsense.streaming.runner import drain


@pytest.fixture()
def odd_folder(data_root):
    return os.path.join(data_root, "odd")


def test_board_alarm_stream_equals_arrival_order_batch(spark, odd_folder):
    root = run_dir(spark, "test_board_stream")
    src = read_table(spark, odd_folder, "board_samples")
    staged = f"{root}/staged"
    src.withColumn("__half", (F.col("sample_id") > src.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sample_id)")).first()[0]).cast("int")) \
        .write.partitionBy("__half").parquet(staged)
    for half in (0, 1):
        spark.read.parquet(f"{staged}/__half={half}").coalesce(1).write.parquet(f"{root}/topic/p{half}")
        stream = stream_table(spark, f"{root}/topic", "board_samples", max_files_per_trigger=1)
        drain([board.start_board_alarm(spark, stream, f"{root}/sink", f"{root}/ck")])
    got = {r["sample_id"]: (r["running_mean"], r["alarm"]) for r in spark.read.parquet(f"{root}/sink").collect()}
    # arrival order is sample_id order, so the batch operator ordered by sample_id gives the same rows
    exp = {r["sample_id"]: (r["running_mean"], r["alarm"]) for r in
           S.running_mean_alarm(src, "temp1", ["board_id"], 22.0, order=("sample_id",)).collect()}
    assert got.keys() == exp.keys()
    for k, (mean, alarm) in exp.items():
        assert got[k][0] == pytest.approx(mean, rel=1e-12) and got[k][1] == alarm


def test_ingest_rerun_adds_nothing(spark, odd_folder):
    root = run_dir(spark, "test_ingest")
    msgs = read_table(spark, odd_folder, "sensor_messages")
    first = ingest.ingest_messages(spark, msgs, f"{root}/store", f"{root}/q").count()
    second = ingest.ingest_messages(spark, msgs, f"{root}/store", f"{root}/q").count()
    assert first == second > 0
    assert spark.read.parquet(f"{root}/store").select("topic_offset").distinct().count() == first


def test_three_stores_decode_each_batch_once(spark, tmp_path, monkeypatch):
    # made-up messages: a copy in the same batch and one in the next, null columns, unreadable payloads, one offset with two payloads
    good = '{"requestId":"a","lightIntensity":"-0","groundMoisture":1,"windIntensity":2.5,"soilHumidity":"3"}'
    days = [dt.datetime(2025, 6, d, 12, tzinfo=dt.timezone.utc) for d in (1, 2)]
    parts = [[(1, "sensors/d/measurement", days[0], good), (1, "sensors/d/measurement", days[0], good), (2, None, days[0], good),
              (3, "sensors/d/measurement", days[0], "no json"), (4, "sensors/d/measurement", days[1], None), (5, "sensors/e/measurement", None, good)],
             [(1, "sensors/d/measurement", days[0], good), (3, "sensors/d/measurement", days[0], "no json"),
              (6, "sensors/d/measurement", days[1], good), (6, "sensors/d/measurement", days[1], "{}")], []]
    batches, decode = [], messages.decode_sensor_messages
    monkeypatch.setattr(messages, "decode_sensor_messages", lambda m, *a, **k: batches.append(m.isStreaming) or decode(m, *a, **k))
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, TABLES["sensor_messages"]).coalesce(1).write.parquet(f"{tmp_path}/topic/{i}")
        drain(streams.start_three_stores(spark, stream_table(spark, f"{tmp_path}/topic", "sensor_messages"), f"{tmp_path}/stores"))
    assert batches.count(False) == len(parts)
    for s in ("ingest", "query", "analytics"):
        stored, rejected = (spark.read.parquet(f"{tmp_path}/stores/{s}/{t}") for t in ("store", "quarantine"))
        assert sorted((r["topic_offset"], r["device_id"], r["date"] and r["date"].day, str(r["light_intensity"])) for r in stored.collect()) == [
            (1, "d", 1, "-0.0"), (2, None, 1, "-0.0"), (5, "e", None, "-0.0"), (6, "d", 2, "-0.0")]
        assert sorted((r["topic_offset"], r["payload"]) for r in rejected.collect()) == [(3, "no json"), (4, None), (6, "{}")]
        assert any(f.startswith("date=") for f in os.listdir(f"{tmp_path}/stores/{s}/store"))


def test_record_commands_rerun_adds_nothing(spark, odd_folder):
    msgs = read_table(spark, odd_folder, "command_messages")
    table = read_table(spark, odd_folder, "actuations").withColumn("msg_offset", F.lit(None).cast("long"))
    new, _ = A.record_commands(msgs, table)
    assert new.count() > 0
    assert new.select("id").distinct().count() == new.count()
    extended = table.unionByName(new.select(*A.ACTUATION_COLUMNS, "msg_offset"))
    again, _ = A.record_commands(msgs, extended)
    assert again.count() == 0


def test_dispatch_twice_dispatches_nothing(spark, odd_folder):
    table = read_table(spark, odd_folder, "actuations")
    once = A.dispatch(table, "2025-06-20T12:00:00Z")
    twice = A.dispatch(once.drop("dispatched"), "2025-06-20T12:00:00Z")
    assert once.where("dispatched").count() > 0
    assert twice.where("dispatched").count() == 0


def test_snapshots_never_overwrite(spark):
    snaps = Snapshots(spark, run_dir(spark, "test_snapshots"))
    a = snaps.commit(spark.range(3))
    b = snaps.commit(spark.range(5))
    assert (a.count(), b.count(), snaps.latest_version()) == (3, 5, 1)
    replay = snaps.commit(spark.range(100), version=1)
    assert replay.count() == 5
    assert snaps.read(0).count() == 3


def test_labeled_csv_scan_skips_blank_lines(spark):
    path = run_dir(spark, "test_csv") + "/train.data"
    os.makedirs(path)
    # made-up training file lines for the test: a full row, an all-empty row, a missing value, no label
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("5.1,3.5,1.4,0.2,Good\n,,,,\n4.9,,1.4,0.2,Bad\n1.0,2.0,3.0,4.0,\n\n")
    got = [(list(r["features"]), r["label"]) for r in files.labeled_csv_scan(spark, path).collect()]
    assert got == [([5.1, 3.5, 1.4, 0.2], "Good"), ([4.9, None, 1.4, 0.2], "Bad"), ([1.0, 2.0, 3.0, 4.0], None)]


def test_csv_round_trip_with_quotes(spark):
    df = spark.createDataFrame([(1, 'a,"b"', None), (2, "plain", 2.5)], "id long, name string, v double")
    path = run_dir(spark, "test_csv_rt") + "/t.csv"
    files.write_csv(df, path)
    back = files.csv_scan(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = _plan(sensor_queries.readings_between_dates(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "time" in plan.split("PushedFilters")[1].split("]")[0]
    assert "TakeOrderedAndProject" in plan


def test_knn_runs_arrow_batches_not_row_udfs(spark, data_root):
    plan = _plan(classifier.knn_neighbours(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan or "MapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_latest_per_device_aggregates_partially(spark, data_root):
    plan = _plan(sensor_queries.latest_reading_per_device(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_max_by" in plan


def test_recent_actuations_is_a_top_n(spark, data_root):
    plan = _plan(commands.recent_actuations(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
