"""Rendering values as the dashboard prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, with at least one fraction digit.

    Spark's double-to-string cast already gives the shortest round-trip digits
    (``35.75``, ``42.0``); it switches to scientific notation only outside
    ``[1e-3, 1e7)``. Those digits are then written out, from 1e-13 up to
    1e19. Null prints as ``null``.
    """
    s = x.cast("string")
    size = F.abs(x)
    plain = (F.when(size.between(1e-13, 1e-3), s.try_cast("decimal(38,30)").cast("string"))
             .when((size >= 1e7) & (size < 1e19), s.try_cast("decimal(38,18)").cast("string")))
    s = F.when(s.contains("E"), F.coalesce(F.regexp_replace(plain, r"(\.[0-9]+?)0*$", "$1"), s)).otherwise(s)
    return F.coalesce(
        F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s),
        F.lit("null"))


def or_null(x: Column) -> Column:
    """Text of a value, ``null`` when missing (as string concatenation in the UI)."""
    return F.coalesce(x.cast("string"), F.lit("null"))
