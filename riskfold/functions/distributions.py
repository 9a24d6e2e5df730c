"""Tail probabilities of the chi-squared, t and F distributions.

They are evaluated inside Spark with the regularised gamma and beta functions
of Apache Commons Math, which ships with Spark, through ``try_reflect``. The
statistics are reduced on the cluster first, so these run on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _d(c: Column) -> Column:
    return c.cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for X ~ chi-squared(dof); 1 when dof is 0."""
    return (F.when(dof == 0, F.lit(1.0))
            .when(stat.isNotNull() & (dof > 0), regularized_gamma_q(dof / 2.0, stat / 2.0)))


def t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & (dof > 0), regularized_beta(x, dof / 2.0, F.lit(0.5)))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f) for X ~ F(d1, d2)."""
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNotNull() & (d1 >= 1) & (d2 >= 1), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def decision(p_value: Column, alpha: float) -> Column:
    """Reject H0 when p < alpha, else Fail to Reject H0 (also for null p)."""
    return F.when(p_value < alpha, F.lit("Reject H0")).otherwise(F.lit("Fail to Reject H0"))
