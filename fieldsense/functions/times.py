"""Instants given as ISO-8601 text or datetimes, as timestamp columns (UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(x) -> Column:
    """A timestamp column from ISO-8601 text (``Z`` or an offset), a datetime or a column.

    Naive datetimes and text without an offset are read as UTC.
    """
    if isinstance(x, Column):
        return x
    if isinstance(x, dt.datetime):
        x = (x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)).isoformat()
    text = str(x).strip()
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    return F.to_timestamp(F.lit(text))
