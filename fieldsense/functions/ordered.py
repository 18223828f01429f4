"""Running totals in a stated order without one task per key.

A plain ``Window.partitionBy(keys).orderBy(...)`` sends every row of a key to
one task: a key holding a third of the table (a hot device, the majority
label, the whole table when there is no key) would sort in a single task.
``running_sums`` cuts the order into equal-width ranges of a numeric bucket
expression, sums inside each (key, range) slice in parallel, and adds the
totals of the earlier slices of the same key. Row numbers are running sums
of ones, so the same routine numbers rows, cuts folds and assigns ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range slice. A slice is sorted inside one task, so this bounds
# the work of a single task no matter how the keys are skewed.
DEFAULT_ROWS_PER_SLICE = 2_000_000

_BUCKET = "__slice"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket_by: Column,
    values: dict[str, Column],
    *,
    rows_per_slice: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add one inclusive running-sum column per entry of ``values``.

    ``order`` is the full row order within a key; ``bucket_by`` is a numeric
    expression that never decreases along it (its first component), used to
    cut ranges. Rows tied in ``order`` must be tied in ``bucket_by`` too, which
    holds when it is derived from the first order column. ``max_rows`` is an
    upper bound on the row count the caller already knows; when it fits one
    slice the sizing pass is skipped.
    """
    rows_per_slice = rows_per_slice or DEFAULT_ROWS_PER_SLICE
    keys = list(keys)
    order_cols = _as_cols(order)
    src = df.select("*", *[v.alias(f"__v_{k}") for k, v in values.items()],
                    bucket_by.cast("double").alias("__b"))
    if max_rows is not None and max_rows <= rows_per_slice:
        n, lo, hi = max_rows, None, None
    else:
        stats = src.agg(F.count(F.lit(1)).alias("n"), F.min("__b").alias("lo"), F.max("__b").alias("hi")).first()
        n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    slices = max(1, math.ceil((n or 0) / rows_per_slice))
    if slices == 1 or lo is None or hi is None or hi <= lo:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = src
        for k in values:
            out = out.withColumn(k, F.sum(f"__v_{k}").over(w))
        return out.drop("__b", *[f"__v_{k}" for k in values])

    # ranges end at quantiles, so that a few far values don't leave all others in one
    cuts = src.agg(F.percentile_approx("__b", [i / slices for i in range(1, slices)], max(10_000, 20 * slices))).first()[0]
    bounds = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))])
    sliced = src.withColumn(_BUCKET, F.when(F.col("__b").isNull(), F.lit(-1)).otherwise(F.size(F.filter(bounds, lambda c: c < F.col("__b")))))
    w_in = (Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for k in values:
        sliced = sliced.withColumn(f"__c_{k}", F.sum(f"__v_{k}").over(w_in))
    totals = sliced.groupBy(*keys, _BUCKET).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
    w_off = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, *[
        F.coalesce(F.sum(f"__t_{k}").over(w_off), F.lit(0)).alias(f"__o_{k}") for k in values])
    # null keys are groups too
    named = offsets.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate([*keys, _BUCKET])], *[f"__o_{k}" for k in values])
    same = [F.col(k).eqNullSafe(F.col(f"__k_{i}")) for i, k in enumerate([*keys, _BUCKET])]
    joined = sliced.join(named, on=same, how="left").drop(*[f"__k_{i}" for i in range(len(same))])
    for k in values:
        joined = joined.withColumn(k, F.col(f"__c_{k}") + F.col(f"__o_{k}"))
    drop = ["__b", _BUCKET] + [f"__{p}_{k}" for k in values for p in ("v", "c", "o")]
    return joined.drop(*drop)


def numeric_key(df: DataFrame, col: str) -> Column:
    """A numeric expression ordered like ``col`` (timestamps as epoch microseconds)."""
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if dtype == "date":
        return F.unix_date(F.col(col))
    return F.col(col).cast("double")


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket_by: Column,
                name: str = "row_number", **kw) -> DataFrame:
    """1-based row number within ``keys`` in ``order`` (order must be total)."""
    return running_sums(df, keys, order, bucket_by, {name: F.lit(1).cast("long")}, **kw)
