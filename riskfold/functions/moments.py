"""Bias-adjusted sample moments from Spark's population moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjusted_skewness(n: Column, g1: Column, var: Column) -> Column:
    """G1 = g1 * sqrt(n (n - 1)) / (n - 2); null below 3 values, 0 if constant."""
    n = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(var == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def adjusted_kurtosis(n: Column, g2: Column, var: Column) -> Column:
    """G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2)(n - 3)); null below 4, 0 if constant."""
    n = n.cast("double")
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(var == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
