"""Reading the platform's tables from a folder of Parquet files.

Every job takes the folder as an argument and reads ``<folder>/<name>.parquet``
with the declared schema, so column pruning and filter pushdown reach the
scan and the plan never depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsense import schemas
from fieldsense.session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    prepare(spark)
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's files under ``path``.

    ``path`` is a folder into which files of the table arrive (or a single
    table file for a one-batch replay). Files are picked up in arrival
    order; ``max_files_per_trigger`` bounds each micro-batch.
    """
    prepare(spark)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
