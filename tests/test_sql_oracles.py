"""Every library query with expected-result SQL matches DuckDB over the same tables.

Runs on the small scale folder and on the odd copy (nulls, repeated rows,
repeated keys).
"""

import importlib
import os

import duckdb
import pytest

from compare import SQL_DIR, assert_same_rows, expected_sql, rows_of

PLAN_MODULES = ["sensor_queries", "ingest", "classifier", "commands", "devices", "monitoring", "parameters", "learning"]


def _jobs():
    jobs = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"fieldsense.plans.{m}")
        for p in SQL_DIR.glob("*.sql"):
            if hasattr(mod, p.stem):
                jobs[p.stem] = getattr(mod, p.stem)
    return jobs


JOBS = _jobs()


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module")
def folders(data_root):
    return {"sf0.001": os.path.join(data_root, "sf0.001"), "odd": os.path.join(data_root, "odd")}


def test_every_sql_file_has_a_job():
    assert set(JOBS) == {p.stem for p in SQL_DIR.glob("*.sql")}


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_sql(spark, folders, name, where):
    folder = folders[where]
    con = _duck(folder)
    df = JOBS[name](spark, folder)
    assert_same_rows(rows_of(df), con.execute(expected_sql(name)).fetchall(), 6, df.columns)
