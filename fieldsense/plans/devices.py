"""Jobs about devices: the whole flow from message to command, daily reports, outages and time switched on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.operators import actuation as A
from fieldsense.operators import intervals, knn
from fieldsense.plans.classifier import COMMAND_LENGTH_MS, COMMAND_PIN, TRIGGER_CLASS, classify_readings
from fieldsense.plans.ingest import sensor_ingest
from fieldsense.schemas import READING_COLUMNS, STATUS_FINISHED, STATUS_NEW, STATUS_RUNNING
from fieldsense.session import run_dir
from fieldsense.sources import messages as M
from fieldsense.sources.tables import read_table

AS_OF = "2025-07-01T00:00:00Z"


def sensor_to_device_run(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The whole flow in one run; returns the command table afterwards.

    Raw messages are stored or put into quarantine, readable ones are
    classified, every Bad one becomes a command, and commands that are due are
    dispatched and published.
    """
    out = run_dir(spark, "sensor_to_device")
    decoded = M.decode_sensor_messages(read_table(spark, folder, "sensor_messages")).cache()
    sensor_ingest(spark, folder, decoded)
    readable = decoded.where("valid")
    train = knn.training_set(read_table(spark, folder, "training_readings"))
    knn.knn_classify(readable.select("topic_offset", "request_id", "device_id", "received_at", *READING_COLUMNS), train).write.parquet(f"{out}/analysed")
    decoded.unpersist()
    bad = spark.read.parquet(f"{out}/analysed").where(F.col("predicted_class") == TRIGGER_CLASS)
    bad = bad.select("topic_offset", "received_at", "device_id").cache()  # numbering reads them several times
    table = read_table(spark, folder, "actuations").select(*A.ACTUATION_COLUMNS)
    new = A.assign_ids(bad, A.max_id(table), "topic_offset").select(
        "id", F.col("received_at").alias("activation_date"), F.lit(COMMAND_LENGTH_MS).cast("long").alias("length"),
        F.lit(COMMAND_PIN).alias("pin_to_activate"), "device_id", F.lit(STATUS_NEW).alias("status"))
    A.dispatch(table.unionByName(new), as_of).write.parquet(f"{out}/actuations")
    bad.unpersist()
    commands = spark.read.parquet(f"{out}/actuations")
    sent = commands.where("dispatched")
    M.publish(M.to_json_messages(sent, M.command_payload_fields(sent)), f"{out}/device_topic")
    return commands.select(*A.ACTUATION_COLUMNS)


def device_command_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Commands that the classify-and-command rule issues per device and hour."""
    bad = classify_readings(spark, folder).where(F.col("predicted_class") == TRIGGER_CLASS)
    return bad.groupBy("device_id", F.date_trunc("hour", "time").alias("hour_start")).agg(F.count(F.lit(1)).alias("commands"))


def device_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: readings, those classified Bad, commands due, and those carried out."""
    acked = read_table(spark, folder, "actuation_acks").select(F.col("actuation_id").alias("id")).distinct().withColumn("acked", F.lit(True))
    commands = read_table(spark, folder, "actuations").where("device_id is not null").join(acked, "id", "left")
    done = (F.col("status") == STATUS_FINISHED) | F.col("acked").isNotNull()
    nothing = F.lit(0).cast("long")
    days = [
        classify_readings(spark, folder).groupBy("device_id", F.to_date("time").alias("date")).agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(F.col("predicted_class") == TRIGGER_CLASS).alias("bad_readings"),
            nothing.alias("commands"), nothing.alias("finished_commands")),
        commands.groupBy("device_id", F.to_date("activation_date").alias("date")).agg(
            nothing.alias("readings"), nothing.alias("bad_readings"), F.count(F.lit(1)).alias("commands"), F.count_if(done).alias("finished_commands"))]
    counts = ["readings", "bad_readings", "commands", "finished_commands"]
    return days[0].unionByName(days[1]).groupBy("device_id", "date").agg(*[F.sum(c).alias(c) for c in counts])


def device_outages(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Silences of more than a day between the stored readings of a device."""
    return intervals.silences(read_table(spark, folder, "readings"), "device_id", as_of)


def device_pin_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long each pin of a device was on per day; time that several commands cover counts once."""
    sent = read_table(spark, folder, "actuations").where(F.col("status").isin(STATUS_RUNNING, STATUS_FINISHED) & F.col("device_id").isNotNull())
    days = intervals.covered_per_day(sent, ["device_id", "pin_to_activate"], F.col("activation_date"), F.col("length"))
    return days.withColumnsRenamed({"intervals": "commands", "seconds": "on_seconds"})
