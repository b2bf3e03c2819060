"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "deposit_daily", "dda_transfers", "cif_daily", "crm_customer_daily", "product_daily",
    "branch_daily", "load_log", "table_edges", "load_messages", "extract_lines",
]


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (3, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, (int,)):
        return (3, str(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_canon(x) for x in v]))
    if isinstance(v, (bytes, bytearray)):
        return (6, bytes(v).hex())
    return (7, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(actual: list, expected: list, label: str = "") -> None:
    got = sorted((tuple(r) for r in actual), key=lambda r: [_canon(v) for v in r])
    want = sorted((tuple(r) for r in expected), key=lambda r: [_canon(v) for v in r])
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"{label}: row width {len(g)} vs {len(w)}"
        if not all(_same(x, y) for x, y in zip(g, w)):
            raise AssertionError(f"{label}: row {i} differs\n got  {g}\n want {w}")
