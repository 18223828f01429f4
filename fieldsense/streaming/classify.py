"""Stream classification: a command for every incoming reading classified Bad.

Two streams are chained. The first decodes each micro-batch of sensor
messages, classifies it with the same search tree as the batch job and
appends the commands to the command table. The second reads what the first
has written and publishes it as JSON messages.

The first may write a batch twice, after a failure or when a message is
delivered again. Commands are known by their message offset, which the
second stream keeps in its state, so each is published once; readers of the
table use :func:`issued_commands`, which takes each offset once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsense.operators import knn
from fieldsense.schemas import READING_COLUMNS
from fieldsense.sources import messages as M
from fieldsense.streaming.runner import foreach_batch, trigger

COMMAND_SCHEMA = "topic_offset long, request_id string, device_id string, activation_date timestamp, length long, pin_to_activate string"
COMMAND_COLUMNS = [c.split()[0] for c in COMMAND_SCHEMA.split(", ")]
#: How far behind the newest command a repeated one is still recognised, and a late one still published.
REMEMBERED = "30 days"


def commands_of_readings(readings: DataFrame, tree: knn.SearchTree, k: int = 5, trigger: str = "Bad", length: int = 5000,
                         pin: str = "GPIO_01") -> DataFrame:
    """Commands for decoded, valid readings classified as ``trigger``."""
    queries = readings.select("topic_offset", "request_id", "device_id", "received_at", *READING_COLUMNS)
    voted = knn.knn_search(queries, tree, k).withColumn("predicted_class", knn.majority_label(F.col("neighbours.label")))
    return voted.where(F.col("predicted_class") == trigger).select(
        "topic_offset", "request_id", "device_id", F.col("received_at").alias("activation_date"),
        F.lit(length).cast("long").alias("length"), F.lit(pin).alias("pin_to_activate"))


def start_classifying(messages: DataFrame, train: DataFrame, table: str, checkpoint: str, available_now: bool = True, k: int = 5) -> StreamingQuery:
    """Classify a stream of sensor messages; ``train`` is the training table, whose tree serves every batch."""
    tree = knn.search_tree(knn.without_surplus_copies(knn.training_set(train), k), pack_rows=knn.SEARCHED_ROWS)

    def issue(batch: DataFrame, batch_id: int) -> None:
        commands_of_readings(M.decode_sensor_messages(batch).where("valid"), tree, k).write.mode("append").parquet(table)

    return foreach_batch(messages, issue, checkpoint, None, available_now)


def start_publishing(spark: SparkSession, table: str, topic: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish every command of the table once, as a JSON message."""
    new = spark.readStream.schema(COMMAND_SCHEMA).parquet(table)
    once = new.withWatermark("activation_date", REMEMBERED).dropDuplicatesWithinWatermark(["topic_offset"])
    return trigger(M.to_json_messages(once, M.command_payload_fields(once)).select("value").writeStream.format("text").option("path", topic)
                   .option("checkpointLocation", checkpoint).outputMode("append"), available_now).start()


def issued_commands(spark: SparkSession, table: str) -> DataFrame:
    """The commands issued so far, one per message offset."""
    return spark.read.schema(COMMAND_SCHEMA).parquet(table).dropDuplicates(["topic_offset"])
