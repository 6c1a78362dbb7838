"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd

INPUT_TABLES = ("fuel_transactions", "feature_snapshot", "model_runs", "forecast_history", "landing_lines")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v, rel: float):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip(" 0:") == "" else str(v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v.item() if hasattr(v, "item") else v, 1e-9) for v in rec))
    def key(t):
        return tuple((x is not None, f"{x:.4e}" if isinstance(x, float) else str(x)) for x in t)

    return sorted(out, key=key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    assert set(columns) <= set(got.columns), (set(columns) - set(got.columns))
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
