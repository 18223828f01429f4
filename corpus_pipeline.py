"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: reject poor texts, keep one of
each group of near copies, mask secrets, mix the sources to their target
weights, pack token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm import mixing, packing, quality, secrets, similarity
from fieldsense.session import checkpoint_dir
from fieldsense.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't reject."""
    model = quality.learn(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    if model is None:
        return docs
    return quality.score_quality(docs, model, "quality_score").where(F.col("quality_score") >= quality.KEEP_AT).drop("quality_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return similarity.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by the kind of credential."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    import uuid

    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
