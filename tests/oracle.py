"""Run expected-result SQL in DuckDB and compare result tables with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_transactions", "score_requests", "cluster_centers", "feature_scales", "woe_values", "score_weights"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, bool):
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.8g}"))
        elif isinstance(v, int):
            out.append((1, f"{float(v):.8g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns in order and the same multiset of rows, floats within tolerance."""
    got_cols = list(spark_df.columns)
    assert got_cols == list(expected.columns), (got_cols, list(expected.columns))
    got = sorted(rows_of(pd.DataFrame(spark_df.collect(), columns=got_cols)), key=_sort_key)
    exp = sorted(rows_of(expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(got_cols, g, e):
            assert _close(a, b, rel, abs_), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
