"""Assign rows to weighted shards by rendezvous hashing.

Every (key, shard) pair has a pseudo-random score, and a row goes to the
shard with the best one. The key and the list of shards alone decide, so a
new shard takes rows only into itself (its share of every old shard), and no
table of assignments is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, number_within, text_or_empty, unit_interval


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of ``key`` among ``len(weights)`` shards.

    The score of a shard is an exponential variate with the shard's weight
    as its rate; the least one wins, with probability in proportion to the
    weight. A null key is a key like any other. Shards of weight 0 get none.
    """
    bids = [F.struct((-F.ln(unit_interval(F.xxhash64(key, F.lit(i)))) / F.lit(float(w))).alias("wait"), F.lit(i).alias("shard"))
            for i, w in enumerate(weights) if w > 0]
    if not bids:
        raise ValueError("at least one shard needs a positive weight")
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def shard_rows(df: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """``df`` with its shard in column ``name`` (an existing one is replaced)."""
    return df.withColumn(name, rendezvous_shard(F.col(key), weights))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard, position in the shard, and shard after adding one more, of every document.

    ``size`` is the UTF-8 length of the text plus 8 (null text: 8).
    Repeated ids share a shard and get positions of their own.
    """
    text = text_or_empty()
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = shard_rows(rows, "doc_id", [1.0] * shards)
    rows = shard_rows(rows, "doc_id", [1.0] * (shards + 1), "grown_shard")
    placed = number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")
