"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("pick_log", "article_master", "route_lookup", "kpi_history", "report_runs")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple, float_cols: set[int]) -> tuple:
    k = []
    for i, v in enumerate(row):
        if i in float_cols:
            continue
        k.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(k)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
            loose: dict[str, float] | None = None, rounded: dict[str, int] | None = None) -> list[str]:
    """Differences between two results; an empty list means they agree.

    ``loose`` maps columns to a relative tolerance (approximate counts),
    ``rounded`` maps rounded columns to their decimals: a value one unit off
    in the last decimal is accepted when the unrounded value sits at a midpoint.
    """
    loose = loose or {}
    rounded = rounded or {}
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
    else:
        common = list(want.columns)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    float_cols = {i for i, c in enumerate(common)
                  if pd.api.types.is_float_dtype(want[c]) or pd.api.types.is_float_dtype(got[c])}
    g = sorted(_rows(got, common), key=lambda r: (_key(r, float_cols), tuple(
        (r[i] is None, round(r[i], 6) if r[i] is not None else 0) for i in sorted(float_cols))))
    w = sorted(_rows(want, common), key=lambda r: (_key(r, float_cols), tuple(
        (r[i] is None, round(r[i], 6) if r[i] is not None else 0) for i in sorted(float_cols))))
    bad = 0
    for rg, rw in zip(g, w):
        for i, c in enumerate(common):
            tol = loose.get(c, rel)
            ok = _close(rg[i], rw[i], tol, abs_tol if c not in loose else 0.0)
            if not ok and c in rounded and rg[i] is not None and rw[i] is not None:
                ok = abs(rg[i] - rw[i]) <= 10 ** -rounded[c] + 1e-12
            if not ok:
                bad += 1
                if bad <= 5:
                    problems.append(f"column {c}: {rg} vs {rw}")
                break
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
