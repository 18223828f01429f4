"""Lloyd's k-means from a fixed start, one Spark aggregation per round.

Each round assigns every point to its nearest centroid (the k centroids are
one literal in the projection, ties to the lower index) and averages the
points per cluster with a partial aggregation; only k mean vectors reach
the driver. An empty cluster keeps its centroid. Rounds stop when no
centroid moves more than ``tol`` or after ``max_iter`` rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_expr(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Index of the nearest centroid (squared Euclidean distance; ties to the lower index)."""
    # one literal for all centroids: new values don't make Spark compile new code
    all_of_them = F.lit(np.asarray(centroids, dtype=float).ravel().tolist())
    dists = []
    for i in range(len(centroids)):
        d2 = None
        for j, f in enumerate(features):
            diff = F.col(f) - all_of_them[i * len(features) + j]
            d2 = diff * diff if d2 is None else d2 + diff * diff
        dists.append(F.struct(d2.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*dists))["i"]


def sampled_points(df: DataFrame, features: Sequence[str], k: int, seed: int) -> np.ndarray:
    """The vectors of ``k`` different rows drawn at random, each row equally likely.

    Rows are ranked by a hash of the seed and their contents, so neither their
    order nor their distribution matters. Equal rows are told apart by numbers
    that are dealt to their group in blocks. k rows reach the driver.
    """
    block = 4096
    kinds = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    blocks = kinds.withColumn("__first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n"), F.lit(block).cast("long"))))
    rows = blocks.withColumn("__copy", F.explode(F.sequence("__first", F.least(F.col("__first") + block - 1, "__n"))))
    names = sorted(df.columns)
    drawn = rows.orderBy(F.xxhash64(F.lit(seed), *names, "__copy"), *names, "__copy").limit(k).select(
        *[F.col(f).cast("double") for f in features]).collect()
    if len(drawn) < k:
        raise ValueError(f"fewer than {k} points")
    return np.array([tuple(r) for r in drawn])


def first_distinct_points(df: DataFrame, features: Sequence[str], order: Sequence[str], k: int) -> np.ndarray:
    """The first ``k`` points in ``order`` whose vectors are pairwise different.

    Equal vectors are aggregated to their first place; k rows reach the driver.
    """
    vectors = df.groupBy(*[F.col(f).cast("double").alias(f) for f in features]).agg(F.min(F.struct(*order)).alias("__first"))
    found = vectors.orderBy("__first").select(*features).limit(k).collect()
    if len(found) < k:
        raise ValueError(f"fewer than {k} distinct points")
    return np.array([tuple(r) for r in found])


def lloyd(points: DataFrame, features: Sequence[str], start: np.ndarray, max_iter: int = 150,
          tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Run the rounds; returns (final centroids, centroids of the last assignment,
    point counts of the last assignment, rounds run)."""
    k, d = start.shape
    cents = start.astype(float).copy()
    cached = points.select(*[F.col(c).cast("double").alias(c) for c in features]).persist()
    try:
        counts = np.zeros(k, dtype=np.int64)
        used = cents
        rounds = 0
        for rounds in range(1, max_iter + 1):
            used = cents
            agg = cached.groupBy(assign_expr(features, cents).alias("cluster")).agg(
                F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in features]).collect()
            new = cents.copy()
            counts = np.zeros(k, dtype=np.int64)
            for r in agg:
                counts[r["cluster"]] = r["n"]
                new[r["cluster"]] = [r[c] for c in features]
            moved = np.sqrt(((new - cents) ** 2).sum(axis=1)).max()
            cents = new
            if moved <= tol:
                break
        return cents, used, counts, rounds
    finally:
        cached.unpersist()
