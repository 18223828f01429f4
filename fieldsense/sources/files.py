"""CSV sources: data sets with a header, and headerless labelled training files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect: comma separated, double quotes, a quote inside quotes doubled.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header line; empty fields read as null.

    With ``schema`` the columns are typed as declared (no inference pass over
    the data); without it types are inferred from the file.
    """
    reader = spark.read.options(header=True, **CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def labeled_csv_scan(spark: SparkSession, path: str, label_index: int = 4, n_fields: int = 5,
                     sep: str = ",") -> DataFrame:
    """Read a headerless CSV of feature fields and one label field.

    Returns ``features array<double>`` (the other fields, in order, null
    where empty) and ``label string``. Blank lines and lines whose fields are
    all empty give no row.
    """
    fields = [f"_f{i}" for i in range(n_fields)]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    raw = spark.read.options(header=False, **{**CSV_OPTIONS, "sep": sep}).schema(schema).csv(path)
    any_field = F.lit(False)
    for f in fields:
        any_field = any_field | (F.col(f).isNotNull() & (F.col(f) != ""))
    feats = [F.nullif(F.trim(F.col(f)), F.lit("")).try_cast("double") for i, f in enumerate(fields) if i != label_index]
    return raw.where(any_field).select(F.array(*feats).alias("features"),
                                       F.nullif(F.col(fields[label_index]), F.lit("")).alias("label"))


def write_csv(df: DataFrame, path: str, header: bool = True, columns: Sequence[str] | None = None) -> None:
    """Write a table as CSV (one file per task) in the dialect ``csv_scan`` reads."""
    out = df.select(*columns) if columns else df
    out.write.options(header=header, **CSV_OPTIONS).mode("errorifexists").csv(path)
