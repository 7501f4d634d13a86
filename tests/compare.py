"""Comparing a Spark result with an independent DuckDB evaluation."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "invoice_lines",
    "retail_csv_rows",
    "lookup_requests",
    "backtest_splits",
    "segment_playbook",
    "covariate_sets",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, date_like=False):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp,)):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and date_like:
        return v.date()
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, date_like=True) for v in rec))
    return out


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = rows(actual, cols)
    e = rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {c}: {va!r} != {ve!r}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
