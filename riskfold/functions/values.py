"""Missing values, ratios and rounding as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(df: DataFrame, name: str) -> Column:
    """Missing means null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column, keeping column order."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(field.name).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def ratio_of_sums(num: Column, den: Column) -> Column:
    """num / den with the conventions of a loss ratio of totals.

    Positive over zero is +Infinity, negative over zero -Infinity and 0 / 0 is
    null (Spark's ANSI division would raise instead).
    """
    return (F.when(den != 0, num / den)
            .when(num > 0, F.lit(float("inf")))
            .when(num < 0, F.lit(float("-inf"))))


def policy_loss_ratio(claims: str | Column = "TotalClaims",
                      premium: str | Column = "TotalPremium") -> Column:
    """Per-policy claims over premium, only where premium is positive."""
    claims, premium = col_of(claims), col_of(premium)
    return F.when(premium > 0, claims / premium).cast("double")


def margin(premium: str | Column = "TotalPremium",
           claims: str | Column = "TotalClaims") -> Column:
    return (col_of(premium) - col_of(claims)).cast("double")


def has_claim(claims: str | Column = "TotalClaims") -> Column:
    """1 when claims are positive, else 0 (also for a missing amount)."""
    return F.when(col_of(claims) > 0, 1).otherwise(0).cast("int")


def round_half_even(c: Column, digits: int) -> Column:
    """Round like NumPy: scale, round half to even in binary, scale back."""
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def safe_div0(num: Column, den: Column) -> Column:
    """num / den, with 0 for a zero or null denominator."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")
