"""Linear regression by full-batch gradient descent from sufficient statistics.

With a column of ones appended to X, the gradient step
``w -= rate * X'(Xw - y) / n`` only needs ``X'X``, ``X'y`` and ``n``. Those
are one Spark aggregation over all rows (a few dozen sums, partial
aggregation per task); the steps then run on a (d+1) x (d+1) matrix on the
driver, so 90,000 steps cost one pass over the data, not 90,000.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram(df: DataFrame, features: Sequence[str], target: str, model_col: str | None = None) -> dict:
    """``X'X`` (with the ones column last), ``X'y`` and ``n``, per model."""
    xs = [F.col(c).cast("double") for c in features] + [F.lit(1.0)]
    y = F.col(target).cast("double")
    d = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.sum(xs[i] * y).alias(f"b_{i}") for i in range(d)]
    aggs += [F.count(F.lit(1)).alias("n")]
    grouped = df.groupBy(model_col).agg(*aggs) if model_col else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        g = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        b = np.array([row[f"b_{i}"] or 0.0 for i in range(d)])
        out[row[model_col] if model_col else None] = (g, b, row["n"])
    return out


def descend(g: np.ndarray, b: np.ndarray, n: int, rate: float, steps: int) -> np.ndarray:
    """Weights (bias last) after ``steps`` full-batch steps from zero."""
    w = np.zeros(len(b))
    if n == 0:
        return w
    scale = rate / n
    for _ in range(steps):
        w = w - scale * (g @ w - b)
    return w


def fit(df: DataFrame, features: Sequence[str], target: str, rate: float = 0.001, steps: int = 1000,
        model_col: str | None = None) -> dict:
    """Fitted weights per model: ``{model: (weights, bias)}``."""
    return {m: (w[:-1], w[-1]) for m, (g, b, n) in gram(df, features, target, model_col).items()
            for w in [descend(g, b, n, rate, steps)]}


def predict_expr(features: Sequence[str], weights: Sequence[float], bias: float) -> Column:
    """``x . w + b`` as a column expression."""
    out = F.lit(float(bias))
    for c, w in zip(features, weights):
        out = out + F.col(c).cast("double") * F.lit(float(w))
    return out


def coefficients_table(spark, features: Sequence[str], weights: Sequence[float], bias: float) -> DataFrame:
    """One row per term (features, then ``bias``) with its weight."""
    rows = [(f, float(w)) for f, w in zip(features, weights)] + [("bias", float(bias))]
    return spark.createDataFrame(rows, "term string, weight double")
