"""Small DataFrames built inside tests."""

import datetime as dt

UTC = dt.timezone.utc


def ts(seconds: float, base=dt.datetime(2025, 6, 1, tzinfo=UTC)) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """rows of (request_id, seconds, device_id, light, ground, wind, soil)."""
    from fieldsense.schemas import TABLES
    return spark.createDataFrame([(r[0], ts(r[1]), *r[2:]) for r in rows], TABLES["readings"])
