"""Explicit schemas of the platform's tables and messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The four sensor readings, in the order every feature vector uses.
READING_COLUMNS = ["light_intensity", "ground_moisture", "wind_intensity", "soil_humidity"]

# Payload field names of the sensor message, in the same order.
READING_FIELDS = ["lightIntensity", "groundMoisture", "windIntensity", "soilHumidity"]

# Command states, in the only order a command may move through them.
STATUS_NEW, STATUS_RUNNING, STATUS_FINISHED = "NEW", "RUNNING", "FINISHED"

_VEC3 = T.StructType([T.StructField(c, T.DoubleType()) for c in ("x", "y", "z")])

TABLES: dict[str, T.StructType] = {
    "sensor_messages": T.StructType([
        T.StructField("topic_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "readings": T.StructType(
        [T.StructField("request_id", T.StringType()),
         T.StructField("time", T.TimestampType()),
         T.StructField("device_id", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in READING_COLUMNS]),
    "training_readings": T.StructType(
        [T.StructField("sample_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in READING_COLUMNS]
        + [T.StructField("label", T.StringType())]),
    "command_messages": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "actuations": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("activation_date", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("pin_to_activate", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "actuation_acks": T.StructType([
        T.StructField("ack_offset", T.LongType()),
        T.StructField("actuation_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "parameter_changes": T.StructType([
        T.StructField("change_offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "latency_points": T.StructType([
        T.StructField("time", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("response", T.StringType()),
    ]),
    "counter_samples": T.StructType([
        T.StructField("time", T.TimestampType()),
        T.StructField("local_cluster", T.StringType()),
        T.StructField("envoy_http_conn_manager_prefix", T.StringType()),
        T.StructField("envoy_response_code_class", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "board_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("board_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("temp1", T.DoubleType()),
        T.StructField("temp2", T.DoubleType()),
        T.StructField("hum", T.DoubleType()),
        T.StructField("press", T.DoubleType()),
        T.StructField("accel1", _VEC3),
        T.StructField("accel2", _VEC3),
        T.StructField("gyro", _VEC3),
        T.StructField("magn", _VEC3),
    ]),
    "process_nodes": T.StructType([
        T.StructField("pid", T.LongType()),
        T.StructField("parent_pid", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.LongType()),
    ]),
    "machine_perf": T.StructType(
        [T.StructField("row_id", T.LongType()),
         T.StructField("vendor", T.StringType()),
         T.StructField("model", T.StringType())]
        + [T.StructField(c, T.DoubleType())
           for c in ("myct", "mmin", "mmax", "cach", "chmin", "chmax", "prp", "erp")]),
}

# Regression features of the machine-performance set, in model order.
MACHINE_FEATURES = ["myct", "mmin", "mmax", "cach", "chmin", "chmax", "prp"]
MACHINE_TARGET = "erp"

# The stored reading row (what the query service reads).
READING_STORE = T.StructType([
    T.StructField("topic_offset", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("device_id", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in READING_COLUMNS])

PARAMETERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_offset", T.LongType()),
])
