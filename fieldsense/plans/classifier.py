"""Jobs of the analytics service: 5-NN classification and the command rule.

The platform's main flow: every stored reading is classified by the
unweighted vote of its five nearest labelled training samples, and every
reading classified ``Bad`` issues one device command (no debouncing).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsense.functions.vectors import all_present, feature_vector
from fieldsense.operators import knn
from fieldsense.schemas import READING_COLUMNS, STATUS_NEW
from fieldsense.session import job_dir, read_parquet_or_none, run_dir
from fieldsense.sources import messages as M
from fieldsense.sources.store import Snapshots
from fieldsense.sources.tables import read_table

QUERY_KEY = ["request_id", "time", "device_id"]

# The command the rule issues for a "Bad" reading: pin and duration in ms.
TRIGGER_CLASS, COMMAND_LENGTH_MS, COMMAND_PIN = "Bad", 5000, "GPIO_01"

MODEL_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.StringType()),
])
SAVE_SCHEMA = "folder string, checksum string, saved_at timestamp"


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return knn.training_set(read_table(spark, folder, "training_readings"))


def _distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings").dropDuplicates()


def knn_neighbours(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest training samples of every distinct complete reading."""
    queries = _distinct_readings(spark, folder).where(all_present(READING_COLUMNS))
    found = knn.knn_search(queries.select(*QUERY_KEY, *READING_COLUMNS), _training(spark, folder), k)
    return knn.explode_neighbours(found, QUERY_KEY)


def classify_readings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every distinct reading with its predicted class (null when a reading is missing)."""
    return knn.knn_classify(_distinct_readings(spark, folder), _training(spark, folder), k)


def knn_classify_readings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Classify the reading store and write the analysed readings as a new snapshot."""
    analysed = classify_readings(spark, folder, k).select(*QUERY_KEY, *READING_COLUMNS, "predicted_class")
    return Snapshots(spark, job_dir(spark, "analysed_readings", folder)).commit(analysed)


def actuation_rule(classified: DataFrame, trigger: str = TRIGGER_CLASS, length: int = COMMAND_LENGTH_MS,
                   pin: str = COMMAND_PIN, time_col: str = "time", extra: tuple[str, ...] = ()) -> DataFrame:
    """One NEW command per reading of the trigger class, due at the reading's time."""
    return classified.where(F.col("predicted_class") == trigger).select(
        *extra, "request_id", F.coalesce(F.col("device_id"), F.lit("1")).alias("device_id"),
        F.col(time_col).alias("activation_date"), F.lit(length).cast("long").alias("length"),
        F.lit(pin).alias("pin_to_activate"), F.lit(STATUS_NEW).alias("status"))


def classify_and_actuate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Classify stored readings and issue (and publish) a command per ``Bad`` one."""
    commands = actuation_rule(classify_readings(spark, folder, k))
    out = run_dir(spark, "classify_and_actuate")
    commands.write.mode("errorifexists").parquet(f"{out}/commands")
    written = spark.read.parquet(f"{out}/commands")
    M.publish(M.to_json_messages(written, M.command_payload_fields(written), F.col("device_id")), f"{out}/topic")
    return written


def _checksum(model: DataFrame) -> str:
    """Number of rows and sum of their hashes."""
    total = F.coalesce(F.sum(F.xxhash64(*model.columns).cast("decimal(38,0)")), F.lit(0))
    return model.agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), total.cast("string"))).first()[0]


def load_or_train_knn(spark: SparkSession, path: str, train: DataFrame) -> DataFrame:
    """The saved 5-NN model at ``path``; trained from ``train`` and saved when missing.

    The model of a k-NN classifier is its training set: (sample_id,
    features, label) rows. A save counts only once its rows are written and
    agree with the checksum noted afterwards, so what an interrupted run or a
    lost file leaves behind is never used; the model is trained again.
    """
    saves = read_parquet_or_none(spark, f"{path}/saves", SAVE_SCHEMA)
    for save in saves.orderBy("saved_at", "folder").collect() if saves is not None else []:
        saved = read_parquet_or_none(spark, f"{path}/{save['folder']}", MODEL_SCHEMA)
        if saved is not None and _checksum(saved) == save["checksum"]:
            return saved
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    model = knn.training_set(train).select("sample_id", feature_vector(READING_COLUMNS).alias("features"), "label")
    model.write.mode("errorifexists").parquet(f"{path}/{folder}")
    saved = spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/{folder}")
    note = spark.range(1).select(F.lit(folder).alias("folder"), F.lit(_checksum(saved)).alias("checksum"), F.current_timestamp().alias("saved_at"))
    note.write.mode("append").parquet(f"{path}/saves")
    return saved


def knn_model_load_or_train(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the saved classifier of this input folder, or train and save it."""
    path = path or f"{job_dir(spark, 'knn_model', folder)}/model"
    return load_or_train_knn(spark, path, read_table(spark, folder, "training_readings"))


def model_training_rows(model: DataFrame) -> DataFrame:
    """Unpack a saved k-NN model into training rows."""
    return model.select("sample_id", *[F.col("features")[i].alias(c) for i, c in enumerate(READING_COLUMNS)], "label")


def knn_self_accuracy(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Score the classifier on its own training file (each sample is its own neighbour)."""
    train = _training(spark, folder)
    scored = knn.knn_classify(train, train, k)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_class") == F.col("label")).alias("correct")).select(
        "n", "correct", (F.col("n") - F.col("correct")).alias("wrong"),
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))
