"""Logistic and softmax regression by full-batch gradient descent.

Each step needs a pass over the rows (the gradient is not a function of a
fixed sufficient statistic). Two execution paths give the same steps:

* distributed: every step is one Spark aggregation of the gradient sums over
  the cached rows, with the current weights as one literal in the plan;
* in-memory: when the training set is below a stated row bound, its feature
  matrix (at most ``max_local_rows`` x d doubles) is fetched once through
  Arrow and the steps run in NumPy. A fixed 2000-step schedule would
  otherwise cost 2000 scheduled jobs for a few thousand rows.

The bound is checked with a count before anything is fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest training set (rows) whose feature matrix is fetched for in-memory steps.
MAX_LOCAL_ROWS = 2_000_000


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def descend_local(x: np.ndarray, y: np.ndarray, k: int, rate: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """NumPy steps. ``k == 1``: logistic with y in {0, 1}; else softmax with y in 0..k-1."""
    n, d = x.shape
    if k == 1:
        w, b = np.zeros(d), 0.0
        if n == 0:
            return w, np.array([b])
        for _ in range(steps):
            r = _sigmoid(x @ w + b) - y
            w = w - rate * (x.T @ r) / n
            b = b - rate * r.mean()
        return w, np.array([b])
    w, b = np.zeros((k, d)), np.zeros(k)
    if n == 0:
        return w, b
    onehot = np.zeros((n, k))
    onehot[np.arange(n), y.astype(int)] = 1.0
    for _ in range(steps):
        r = _softmax(x @ w.T + b) - onehot
        w = w - rate * (r.T @ x) / n
        b = b - rate * r.mean(axis=0)
    return w, b


def _linear(features: Sequence[str], w: np.ndarray, b: float) -> Column:
    z = F.lit(float(b))
    for c, wi in zip(features, w):
        z = z + F.col(c) * F.lit(float(wi))
    return z


def _softmax_terms(zs: Sequence[Column]) -> list[Column]:
    zmax = F.greatest(*zs) if len(zs) > 1 else zs[0]
    es = [F.exp(z - zmax) for z in zs]
    total = sum(es[1:], es[0])
    return [e / total for e in es]


def descend_groups(df: DataFrame, features: Sequence[str], y_col: str, k: int, rate: float, steps: int,
                   group: str) -> dict:
    """Same steps with one Spark aggregation per step over cached rows, for every value of ``group`` at once.

    All weights are one literal, so that Spark compiles the step only once.
    """
    d = len(features)
    rows = df.select(F.col(group).alias("__g"), F.col(y_col).alias("__y"), *[F.col(c).cast("double").alias(c) for c in features]).persist()
    try:
        sizes = {r["__g"]: r["count"] for r in rows.groupBy("__g").count().collect()}
        weights = {g: np.zeros((k, d + 1)) for g in sizes}
        for _ in range(steps if sizes else 0):
            table = F.create_map(*[c for g, w in weights.items() for c in (F.lit(g), F.lit(w.ravel().tolist()))])
            own = F.element_at(table, F.col("__g"))
            zs = []
            for j in range(k):
                z = own[j * (d + 1) + d]
                for i, c in enumerate(features):
                    z = z + F.col(c) * own[j * (d + 1) + i]
                zs.append(z)
            if k == 1:
                errors = [F.lit(1.0) / (F.lit(1.0) + F.exp(-zs[0])) - F.col("__y")]
            else:
                errors = [p - F.when(F.col("__y") == j, 1.0).otherwise(0.0) for j, p in enumerate(_softmax_terms(zs))]
            sums = rows.groupBy("__g").agg(*[F.sum(s) for r in errors for s in (*[r * F.col(c) for c in features], r)])
            for r in sums.collect():
                weights[r[0]] = weights[r[0]] - rate * np.array(r[1:]).reshape(k, d + 1) / sizes[r[0]]
        return {g: (w[0, :d] if k == 1 else w[:, :d], w[:, d]) for g, w in weights.items()}
    finally:
        rows.unpersist()


def descend_distributed(df: DataFrame, features: Sequence[str], y_col: str, k: int, rate: float,
                        steps: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`descend_groups` for a single model."""
    found = descend_groups(df.withColumn("__one", F.lit(1)), features, y_col, k, rate, steps, "__one")
    return found.get(1, (np.zeros(len(features) if k == 1 else (k, len(features))), np.zeros(k)))


def fit_groups(df: DataFrame, features: Sequence[str], y_col: str, group: str, k: int = 1, rate: float = 0.0005,
               steps: int = 2000, max_local_rows: int = MAX_LOCAL_ROWS) -> dict:
    """:func:`fit` for every value of ``group`` in the same jobs: ``{value: (weights, biases)}``."""
    if df.count() > max_local_rows:
        return descend_groups(df, features, y_col, k, rate, steps, group)
    pdf = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(y_col).alias("__y"),
                    F.col(group).alias("__g")).toPandas()
    return {g: descend_local(part[list(features)].to_numpy(dtype="float64"), part["__y"].to_numpy(dtype="float64"), k, rate, steps)
            for g, part in pdf.groupby("__g")}


def fit(df: DataFrame, features: Sequence[str], y_col: str, k: int = 1, rate: float = 0.0005, steps: int = 2000,
        max_local_rows: int = MAX_LOCAL_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after ``steps`` full-batch steps from zero.

    ``k == 1`` fits a logistic model on a 0/1 target; ``k > 1`` a softmax
    model on class indices ``0..k-1``.
    """
    found = fit_groups(df.withColumn("__one", F.lit(1)), features, y_col, "__one", k, rate, steps, max_local_rows)
    return found.get(1, (np.zeros(len(features) if k == 1 else (k, len(features))), np.zeros(k)))


def logistic_probability(features: Sequence[str], w: np.ndarray, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_linear(features, w, b)))


def softmax_probabilities(features: Sequence[str], w: np.ndarray, b: np.ndarray) -> list[Column]:
    return _softmax_terms([_linear(features, w[j], b[j]) for j in range(len(b))])


def argmax_index(ps: Sequence[Column]) -> Column:
    """Index of the largest value; ties to the lowest index."""
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(-i).alias("neg_i")) for i, p in enumerate(ps)]))
    return (-best["neg_i"]).cast("int")
