"""Repeatable splits of labelled rows: hold-out parts and stratified folds.

Membership depends only on the seed and each row's id (a 64-bit hash), never
on partitioning or file order, so the same split comes out on any cluster.
Exact part sizes and fold cuts need row positions; those come from
range-sliced running counts, so the majority label or the whole table is
never numbered in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.ordered import row_numbers


def train_test_split(df: DataFrame, id_col: str = "sample_id", test_size: float = 0.2, seed: int = 1234,
                     part_col: str = "part") -> DataFrame:
    """Label every row ``train`` or ``test``; exactly ``ceil(test_size * n)`` rows are test.

    Rows are ranked by ``xxhash64(seed, id)`` (ties by id) and the lowest
    ranks form the test part.
    """
    n = df.count()
    n_test = math.ceil(test_size * n - 1e-12)
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = row_numbers(df.withColumn("__h", h), [], [F.col("__h").asc(), F.col(id_col).asc()], F.col("__h"),
                         name="__rank", max_rows=n)
    return ranked.withColumn(part_col, F.when(F.col("__rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("__h", "__rank")


def stratified_folds(df: DataFrame, label: str = "label", id_col: str = "sample_id", k: int = 3,
                     fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds 1..k: within each label, rows in id order are cut
    into k consecutive groups whose sizes differ by at most one, larger groups first."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    n = df.count()
    ranked = row_numbers(df, [label], [F.col(id_col).asc()], F.col(id_col), name="__r", max_rows=n)
    j = ranked.join(sizes, on=label)
    base = F.floor(F.col("__n") / k)
    rem = F.col("__n") - base * k
    big = (base + 1) * rem  # rows in the larger folds
    fold = F.when(F.col("__r") <= big, F.floor((F.col("__r") - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((F.col("__r") - big - 1) / base) + 1)
    return j.withColumn(fold_col, fold.cast("int")).drop("__n", "__r")


def holdout_by_id(df: DataFrame, id_col: str = "sample_id", modulus: int = 5, part_col: str = "part") -> DataFrame:
    """Deterministic hold-out: ids divisible by ``modulus`` are test rows."""
    return df.withColumn(part_col, F.when(F.pmod(F.col(id_col), F.lit(modulus)) == 0, F.lit("test"))
                         .otherwise(F.lit("train")))
