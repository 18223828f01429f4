"""Messages, keys and numbers that must not stop or mislead a job. All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from fieldsense.functions import json_values as J
from fieldsense.functions.ordered import running_sums
from fieldsense.functions.text import shortest_decimal
from fieldsense.operators.actuation import decode_command_messages, drop_resends
from fieldsense.plans import devices
from fieldsense.plans.ingest import ingest_messages
from fieldsense.sources import messages
from fieldsense.sources.messages import decode_sensor_messages
from fieldsense.sources.tables import read_table

READINGS = '"lightIntensity":"\\t5.5 ","groundMoisture":1,"windIntensity":2,"soilHumidity":3'


def test_bad_sensor_messages_beside_a_good_one(spark):
    payloads = [f'{{"requestId":"a","sentAt":1750000000000,{READINGS}}}', f'{{"sentAt":99999999999999999999,{READINGS}}}',
                f'{{"sentAt":9223372036854775807,{READINGS}}}', f"{{{READINGS}}} and more", f"{{{READINGS}}},{{}}", f"{{{READINGS}}}] x", "", None,
                f'{{{READINGS}}}] {{"b":2}}', f"{{{READINGS}}}\n] x", f'{{{READINGS}}},"x"', f" \n{{{READINGS}}}\t "]
    df = spark.createDataFrame([(i, "sensors/d/measurement", p) for i, p in enumerate(payloads)], "topic_offset long, topic string, payload string")
    got = {r["topic_offset"]: r for r in decode_sensor_messages(df.withColumn("received_at", F.current_timestamp())).collect()}
    assert sorted(i for i in got if got[i]["valid"]) == [0, 1, 2, 11] and len(got) == 12
    assert got[0]["light_intensity"] == 5.5 and got[0]["sent_at"] is not None and got[1]["sent_at"] is None and got[2]["sent_at"] is None


def test_a_command_with_an_impossible_date_is_invalid(spark):
    rows = [(i, "rest", f'{{"activationDate":{d},"length":5,"pinToActivate":"GPIO_01"}}') for i, d in enumerate((1750000000000, 9223372036854775807))]
    df = spark.createDataFrame(rows, "msg_offset long, channel string, payload string").withColumn("received_at", F.current_timestamp())
    got = {r["msg_offset"]: r["activation_date"] for r in decode_command_messages(df).collect()}
    assert got[0] is not None and got[1] is None


@pytest.mark.parametrize("rows_per_slice", [3, 1000])
def test_running_sums_with_null_keys_and_a_far_value(spark, rows_per_slice):
    data = [(k, float(v)) for k in ("a", None) for v in [*range(20), 1e12]]
    df = spark.createDataFrame(data, "k string, v double")
    got = running_sums(df, ["k"], ["v"], F.col("v"), {"n": F.lit(1)}, rows_per_slice=rows_per_slice).collect()
    for k in ("a", None):
        assert [r["n"] for r in sorted((r for r in got if r["k"] == k), key=lambda r: r["v"])] == list(range(1, 22))


def test_numbers_print_without_exponents(spark):
    df = spark.createDataFrame([(x,) for x in (0.0005, 12345678.5, 1e7, -2.5e-7, 35.75, 42.0)], "x double")
    assert [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()] == ["0.0005", "12345678.5", "10000000.0", "-0.00000025", "35.75", "42.0"]


def test_only_topic_commands_with_a_known_request_id_are_resends(spark):
    sent = [(1, "topic", "a"), (2, "topic", "a"), (3, "rest", "a"), (4, "topic", None), (5, "topic", None), (6, None, "a")]  # made up for the test
    kept = drop_resends(spark.createDataFrame(sent, "msg_offset long, channel string, request_id string"))
    assert sorted(r["msg_offset"] for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_a_run_without_readable_messages_leaves_an_empty_store(spark, tmp_path):
    bad = spark.createDataFrame([(1, "sensors/d/measurement", None, "no json")], "topic_offset long, topic string, received_at timestamp, payload string")
    assert ingest_messages(spark, bad, f"{tmp_path}/store", f"{tmp_path}/quarantine").count() == 0


def test_a_filter_on_validity_does_not_read_the_payload_again(spark, odd):
    for decoded in (decode_sensor_messages(read_table(spark, odd, "sensor_messages")), decode_command_messages(read_table(spark, odd, "command_messages"))):
        plan = decoded.where("not valid")._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
        assert filters and not any("variant_get" in line for line in filters)


def test_device_run_decodes_the_topic_once(spark, sf, monkeypatch):
    calls, decode = [], messages.decode_sensor_messages
    monkeypatch.setattr(messages, "decode_sensor_messages", lambda *given: calls.append(1) or decode(*given))
    assert devices.sensor_to_device_run(spark, sf).count() and len(calls) == 1


def test_device_run_numbers_commands_from_kept_rows(spark, sf, monkeypatch):
    given, assign_ids = [], devices.A.assign_ids
    monkeypatch.setattr(devices.A, "assign_ids", lambda rows, *a: given.append((rows.storageLevel.useMemory, rows.columns)) or assign_ids(rows, *a))
    commands = devices.sensor_to_device_run(spark, sf)
    assert given == [(True, ["topic_offset", "received_at", "device_id"])]
    assert commands.count() == commands.select("id").distinct().count() > read_table(spark, sf, "actuations").count()


def test_only_objects_count_as_objects(spark):
    # made-up payloads
    texts = ["{}", ' \n{"a": 1}', "\t{\"a\": {}}\r ", "[1]", "null", '"{"', '{"a": 1} x', '{"a": 1}, 2', "", None, "{"]
    rows = spark.createDataFrame([(t,) for t in texts], "payload string").select("payload", J.parsed_once(F.col("payload")).alias("v"))
    found = {r["payload"] for r in rows.where(J.object_text(F.col("payload"), F.col("v"))).collect()}
    assert found == set(texts[:3]) == {r["payload"] for r in rows.where(J.is_object(F.col("v"))).collect()}
