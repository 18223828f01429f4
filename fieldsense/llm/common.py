"""Helpers the corpus operators share: reading, numbering, hashing, small joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.session import checkpoint_dir
from fieldsense.sources.tables import read_table

#: Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hashed, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def reliable(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder; lost executors never recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = 200_000,
               max_entries: int = 4_000_000) -> DataFrame:
    """Join a stored per-group table to wide rows, null-safe on ``on``.

    The table's rows and the entries of its arrays are counted. Up to
    ``max_rows`` and ``max_entries`` it is broadcast, so the wide rows don't
    move. Beyond that it is an ordinary join, whose hot keys adaptive execution
    splits. ``on`` columns of ``table`` are dropped.
    """
    renamed = table.select(*[F.col(c).alias(f"__on_{c}") for c in on], *[c for c in table.columns if c not in on])
    arrays = [F.coalesce(F.size(c), F.lit(0)) for c, kind in table.dtypes if kind.startswith("array")]
    n, entries = table.agg(F.count(F.lit(1)), F.sum(sum(arrays, F.lit(0)))).first()
    if n <= max_rows and (entries or 0) <= max_entries:
        renamed = F.broadcast(renamed)
    match = F.lit(True)
    for c in on:
        match = match & df[c].eqNullSafe(F.col(f"__on_{c}"))
    return df.join(renamed, match, how).drop(*[f"__on_{c}" for c in on])


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str, slices: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, hot groups included.

    A group is cut into hashed slices. Each slice is numbered by itself and
    starts where the slices before it end, so no task holds a whole group.
    Rows that agree in all ``order`` columns are interchangeable.
    ``group`` must not be null.
    """
    cut = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(group, "__slice").agg(F.count(F.lit(1)).alias("__n"))
              .select(group, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(group, "__slice").orderBy(*order)) - 1
    return (cut.withColumn("__place", place).join(starts, [group, "__slice"])
            .withColumn(name, F.col("__start") + F.col("__place")).drop("__slice", "__place", "__start"))
