"""Order-free comparison of a Spark result with a DuckDB statement."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("policies", "policy_feed", "policy_scores")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not type(v).__name__ == "ndarray":
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns):
    rows = []
    for rec in df[columns].itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0)
                 if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(_rows(got, columns), key=_key)
    e = sorted(_rows(expected, columns), key=_key)
    for gr, er in zip(g, e):
        for c, a, b in zip(columns, gr, er):
            assert _close(a, b, rel, abs_tol), (c, gr, er)
