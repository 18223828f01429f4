"""Decoding and publishing topic messages.

Topic tables carry Kafka's envelope shape (offset, topic or channel, arrival
time, payload text), so the same functions serve a batch table, a file
stream and a Kafka stream. Decoding never drops a message: it returns every
distinct offset with ``valid`` and, for bad ones, a ``reason`` so the caller
can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsense.functions import json_values as J
from fieldsense.schemas import READING_COLUMNS, READING_FIELDS


def device_from_topic(topic: Column) -> Column:
    """The middle segment of ``sensors/<device_id>/measurement``."""
    return F.nullif(F.regexp_extract(topic, r"^[^/]*/(.*)/[^/]*$", 1), F.lit(""))


def decode_sensor_messages(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed readings of sensor messages, one row per distinct ``topic_offset``.

    A reading is accepted as a JSON number or as a string that, trimmed, is a
    decimal literal; it must be finite. A payload that is not a JSON object
    yields nulls in every payload column. ``valid`` is true when all four
    readings were read.
    """
    # redelivered copies are identical rows, so a plain distinct (hash
    # aggregation on the row) keeps one of each offset
    src = messages.distinct() if distinct else messages
    # one pass extracts every field once (as text, or its JSON type);
    # the typed values are then cheap string work on those columns
    parsed = src.select("topic_offset", "received_at", "payload", "topic", J.parsed_once(F.col("payload")).alias("__v"))
    v = F.col("__v")
    fields = parsed.select(
        "topic_offset", "received_at", "payload", "topic", v.isNull().alias("__not_json"),
        J.object_text(F.col("payload"), v).alias("__obj"), J.raw_text(v, "requestId").alias("__rid"),
        J.json_type(v, "sentAt").alias("__sent_type"), J.raw_text(v, "sentAt").alias("__sent"),
        *[J.raw_text(v, f).alias(f"__t_{c}") for c, f in zip(READING_COLUMNS, READING_FIELDS)])
    obj = F.col("__obj")
    sent = F.when(J.is_integer_type(F.col("__sent_type")), J.millis_instant(F.col("__sent")))
    out = fields.select(
        "topic_offset", "received_at", "payload",
        device_from_topic(F.col("topic")).alias("device_id"),
        F.when(obj, F.col("__rid")).alias("request_id"),
        F.col("received_at").alias("time"),
        F.when(obj, sent).alias("sent_at"),
        *[F.when(obj, J.number_from_text(F.col(f"__t_{c}"))).alias(c) for c in READING_COLUMNS],
        "__not_json", obj,
    )
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in READING_COLUMNS])
    reason = (F.when(F.col("__not_json"), F.lit("payload is not valid JSON"))
              .when(~F.col("__obj"), F.lit("payload is not a JSON object"))
              .when(missing != "", F.concat(F.lit("unreadable or missing: "), missing)))
    checked = out.withColumn("__checked", J.computed_once(F.struct(*READING_COLUMNS, reason.alias("reason"))))
    return checked.select("topic_offset", "received_at", "payload", "device_id", "request_id", "time", "sent_at",
                          "__checked.*", F.col("__checked.reason").isNull().alias("valid"))


SENSOR_DECODED_COLUMNS = ["topic_offset", "received_at", "device_id", "request_id", "time", "sent_at",
                          *READING_COLUMNS, "valid"]


def stored_readings(decoded: DataFrame) -> DataFrame:
    """Rows of the reading store: valid messages, time at millisecond precision."""
    t = F.date_trunc("millisecond", F.col("received_at"))
    return decoded.where("valid").select(
        "topic_offset", "request_id", t.alias("time"), F.to_date(t).alias("date"), "device_id", *READING_COLUMNS)


def quarantined(decoded: DataFrame, offset_col: str = "topic_offset") -> DataFrame:
    """Rejected messages with their raw payload and the reason."""
    return decoded.where(~F.col("valid")).select(offset_col, "received_at", "payload", "reason")


def to_json_messages(df: DataFrame, fields: dict[str, Column], key: Column | None = None) -> DataFrame:
    """Envelope rows ``(key, value)`` with a JSON object per row, nulls written out."""
    value = F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})
    return df.select((key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
                     value.alias("value"))


def publish(messages: DataFrame, path: str) -> None:
    """Append JSON message rows to a topic folder (one JSON object per line).

    With a Kafka cluster the same rows go to ``write.format("kafka")``.
    """
    messages.select("value").write.mode("append").text(path)


def command_payload_fields(df: DataFrame) -> dict[str, Column]:
    """The command message as devices receive it: epoch-ms date, length, pin, device."""
    return {
        "activationDate": F.unix_millis(F.col("activation_date")),
        "length": F.col("length"),
        "pinToActivate": F.col("pin_to_activate"),
        "deviceId": F.col("device_id"),
    }
