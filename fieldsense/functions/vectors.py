"""Feature vectors, distances and entropy as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsense.schemas import READING_COLUMNS


def feature_vector(cols: Sequence[str] = READING_COLUMNS) -> Column:
    """Pack columns into ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def scaled_features(cols: Sequence[str] = READING_COLUMNS, divisor: float = 255.0) -> Column:
    """The feature vector with every value divided by ``divisor``."""
    return F.array(*[F.col(c).cast("double") / F.lit(float(divisor)) for c in cols])


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def squared_distance(xs: Sequence[Column], ys: Sequence[Column]) -> Column:
    """Sum of squared differences, added in feature order."""
    total = None
    for x, y in zip(xs, ys):
        d = (x - y) * (x - y)
        total = d if total is None else total + d
    return total


def entropy_bits(counts: Sequence[Column], n: Column) -> Column:
    """``-sum(p * log2(p))`` over the classes with ``p > 0``."""
    total = F.lit(0.0)
    for c in counts:
        p = c / n
        total = total - F.when(c > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    return total
