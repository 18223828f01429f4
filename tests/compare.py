"""Compare a Spark result with expected rows as multisets, doubles to a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "fieldsense" / "plans" / "sql"


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(spark_df):
    return [tuple(r) for r in spark_df.collect()]


def assert_same_rows(actual, expected, digits: int = 6, columns=None):
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            # allow last-digit rounding differences
            ok = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 10 ** -(digits - 1) * max(1.0, abs(q)))
                for p, q in zip(x, y))
            assert ok, f"row {i} differs{(' ' + str(columns)) if columns else ''}:\n  spark {x}\n  sql   {y}"


def check_against_sql(spark_df, duck, name: str, digits: int = 6):
    expected = duck.execute(expected_sql(name)).fetchall()
    assert_same_rows(rows_of(spark_df), expected, digits, spark_df.columns)
