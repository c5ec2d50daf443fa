"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

CREDIT_TABLES = (
    "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
    "pos_cash_balance", "credit_card_balance", "installments_payments",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, f"{c}: {va!r} vs {ve!r} in {ra} / {re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"{c}: {va} vs {ve}"
            else:
                assert va == ve, f"{c}: {va!r} vs {ve!r}"
