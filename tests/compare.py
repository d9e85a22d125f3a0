"""The test data's folders, and row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

from shoplens.sources.landing import LANDING, landing_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('"
                    f"{landing_path(folder, name)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9):
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y, columns)
            else:
                assert u == v, (x, y, columns)
