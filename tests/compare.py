"""Order-insensitive comparison of Spark results with DuckDB SQL of the expected result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

VIEW_TABLES = ("customers_data", "products_data", "sales_data", "stores_data", "campaigns_data", "returns_data", "slips_data")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in VIEW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in
                 [round(x, 4) if isinstance(x, float) else x for x in row])


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows_, rel=1e-6, abs_tol=1e-6):
    assert list(spark_cols) == list(duck_cols), f"columns differ: {spark_cols} vs {duck_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, abs_tol), f"row {i} column {spark_cols[j]}: spark {x!r} vs expected {y!r}\n{a}\n{b}"
