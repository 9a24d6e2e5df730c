"""Bounded-memory variants against exact values within their allowed error."""

import numpy as np
import pandas as pd
import pytest

from riskfold.plans import portfolio, profiling
from riskfold.schema import PROFILED_NUMERIC
from tests.compare import duckdb_frame


def _values(tables, col):
    df = pd.read_parquet(f"{tables}/policies.parquet", columns=[col])
    v = df[col].astype(float).to_numpy()
    return np.sort(v[~np.isnan(v)])


def _within_rank(v, got, pos, slack):
    lo = v[max(0, int(np.floor(pos - slack)))]
    hi = v[min(len(v) - 1, int(np.ceil(pos + slack)))]
    return lo <= got <= hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_numeric_summary(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["ColumnName"]: r for r in profiling.approx_numeric_summary(spark, tables).collect()}
    exact = {r["ColumnName"]: r for r in profiling.numeric_summary(spark, tables).collect()}
    for col in PROFILED_NUMERIC:
        v = _values(tables, col)
        n = len(v)
        for label, q in (("P25", .25), ("P50", .5), ("P75", .75), ("P95", .95)):
            assert _within_rank(v, got[col][label], (n - 1) * q, 0.001 * n), (col, label)
        for k in ("Count", "Mean", "Std", "Min", "Max", "Skewness", "Kurtosis"):
            assert got[col][k] == pytest.approx(exact[col][k], rel=1e-9), (col, k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fill_values(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["ColumnName"]: r for r in profiling.approx_fill_values(spark, tables).collect()}
    exact = {r["ColumnName"]: r for r in profiling.missing_fill_values(spark, tables).collect()}
    assert set(got) == set(exact)
    for col, r in exact.items():
        assert (got[col]["MissingPct"], got[col]["Action"], got[col]["FillText"]) == \
            (r["MissingPct"], r["Action"], r["FillText"])
        if r["FillNumber"] is not None:
            v = _values(tables, col)
            n = len(v)
            assert _within_rank(v, got[col]["FillNumber"], (n - 1) / 2, 0.001 * n), col


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_column_profile(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["ColumnName"]: r for r in profiling.approx_column_profile(spark, tables).collect()}
    exp = duckdb_frame(tables, profiling.COLUMN_PROFILE_SQL)
    for _, r in exp.iterrows():
        g = got[r.ColumnName]
        assert (g["DataType"], g["FirstValue"]) == (r.DataType, r.FirstValue)
        if r.DistinctCount < 100:
            assert g["DistinctCount"] == r.DistinctCount
        else:
            assert abs(g["DistinctCount"] - r.DistinctCount) <= 0.05 * r.DistinctCount


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_tail_concentration(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    r = portfolio.approx_tail_concentration(spark, tables).first()
    v = _values(tables, "TotalClaims")
    n = len(v)
    assert _within_rank(v, r["Threshold"], 0.99 * (n - 1), 0.0005 * n)
    above = v[v > r["Threshold"]]
    assert r["RowsAbove"] == len(above)
    assert r["ClaimsAbove"] == pytest.approx(above.sum())
    assert r["TotalClaims"] == pytest.approx(v.sum())
    assert r["SharePct"] == pytest.approx(100 * above.sum() / v.sum())
