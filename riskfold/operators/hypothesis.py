"""Significance tests reduced to counts and moments on the cluster.

Samples never leave the executors: a chi-squared test needs the zero-filled
contingency counts, a t-test the count, mean and variance of two groups, and
an ANOVA the same per group. p-values are computed from those few rows with
the distribution functions of ``riskfold.functions.distributions``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.distributions import (
    chi2_upper_tail, decision, f_upper_tail, t_two_sided)


def chi_squared_from_counts(cells: DataFrame, keys: list[str] | None = None,
                            alpha: float = 0.05) -> DataFrame:
    """Chi-squared test of independence per ``keys`` from observed counts.

    ``cells`` holds ``keys`` plus ``g`` (group), ``o`` (outcome) and ``n``, the
    observed count of each combination that occurs. The outcome labels (few,
    size-checked) are pivoted into columns, so each group is one row holding
    a count for every outcome, 0 where none occurred. Expected counts are row
    total x column total / N; Yates' correction applies when there is one
    degree of freedom; with none, the statistic is 0 and p is 1. Returns
    keys, Groups, Chi2, DoF, PValue, Decision.
    """
    keys = list(keys or [])
    # A boolean outcome has known labels; one that never occurs has a zero
    # column total and drops out of the degrees of freedom and the sum.
    if isinstance(cells.schema["o"].dataType, T.BooleanType):
        outcomes = [False, True]
    else:
        outcomes = [r[0] for r in cells.select("o").distinct().orderBy("o").collect()]
    wide = cells.groupBy(*keys, "g").pivot("o", outcomes).agg(F.sum("n"))
    m = len(outcomes)
    obs = wide.select(*keys, "g", *[F.coalesce(wide[c], F.lit(0)).cast("double").alias(f"_o{i}")
                                    for i, c in enumerate(wide.columns[len(keys) + 1:])])
    row_total = sum((F.col(f"_o{i}") for i in range(m)), F.lit(0.0))
    obs = obs.withColumn("_rt", row_total)
    sums = [*[F.sum(f"_o{i}").alias(f"_ct{i}") for i in range(m)],
            F.sum("_rt").alias("_total"), F.count(F.lit(1)).alias("_r")]
    names = [f"_ct{i}" for i in range(m)] + ["_total", "_r"]
    if keys:
        joined = obs.join(obs.groupBy(*keys).agg(*sums), keys)
    else:
        # One table: its totals are one row, read once as a scalar subquery.
        tot = obs.agg(F.struct(*sums)).scalar()
        joined = obs.select("*", tot.alias("_tot")).select(
            *obs.columns, *[F.col("_tot")[n].alias(n) for n in names])
    c = sum((F.when(F.col(f"_ct{i}") > 0, 1).otherwise(0) for i in range(m)), F.lit(0))
    dof = (F.col("_r") - 1) * (c - 1)
    terms = []
    for i in range(m):
        e = F.col("_rt") * F.col(f"_ct{i}") / F.col("_total")
        dev = F.abs(F.col(f"_o{i}") - e)
        term = F.when(dof == 1, F.pow(F.greatest(dev - 0.5, F.lit(0.0)), 2) / e) \
            .otherwise(F.pow(dev, 2) / e)
        terms.append(F.when(F.col(f"_ct{i}") > 0, term).otherwise(F.lit(0.0)))
    cell_sum = sum(terms, F.lit(0.0))
    stat = joined.groupBy(*keys).agg(F.sum(cell_sum).alias("_chi2"), F.first(dof).alias("DoF"),
                                   F.first("_r").alias("Groups"))
    chi2 = F.when(F.col("DoF") == 0, F.lit(0.0)).otherwise(F.col("_chi2"))
    p = chi2_upper_tail(chi2, F.col("DoF"))
    return stat.select(*keys, F.col("Groups").cast("bigint"), chi2.alias("Chi2"),
                       F.col("DoF").cast("bigint"), p.alias("PValue"),
                       decision(p, alpha).alias("Decision"))


def chi_squared_test(view: DataFrame, group: str = "Province", outcome: str = "Claimed",
                     alpha: float = 0.05) -> DataFrame:
    """Independence of ``group`` and ``outcome`` over rows where both are present."""
    cells = (view.filter(F.col(group).isNotNull() & F.col(outcome).isNotNull())
             .groupBy(F.col(group).cast("string").alias("g"), F.col(outcome).alias("o"))
             .agg(F.count(F.lit(1)).alias("n")))
    return chi_squared_from_counts(cells, [], alpha).select("Chi2", "DoF", "PValue", "Decision")


def segment_chi_squared_scan(view: DataFrame, columns: list[str], outcome: str = "Claimed",
                             alpha: float = 0.05) -> DataFrame:
    """Chi-squared test of every column against ``outcome`` from one scan.

    The columns are unpivoted into (column, value, outcome) and counted in one
    aggregate; each column's table is then tested on its own.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = view.selectExpr(f"stack({len(columns)}, {pairs}) as (ColumnName, g)",
                           f"`{outcome}` as o")
    cells = (long.filter(F.col("g").isNotNull() & F.col("o").isNotNull())
             .groupBy("ColumnName", "g", "o").agg(F.count(F.lit(1)).alias("n")))
    res = chi_squared_from_counts(cells, ["ColumnName"], alpha)
    return res.select("ColumnName", "Groups", "Chi2", "DoF", "PValue",
                      F.coalesce(F.col("PValue") < alpha, F.lit(False)).alias("Reject"))


def two_group_moments(df: DataFrame, value: str, group: str, a, b, keys: list[str] | None = None) -> DataFrame:
    """Count, mean and sample variance of ``value`` in groups ``a`` and ``b``, for each of ``keys``.

    One aggregate with conditional moments; null and NaN values are skipped.
    """
    x = F.when(~F.isnan(F.col(value)), F.col(value).cast("double"))
    ga, gb = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    return df.groupBy(*(keys or [])).agg(
        F.count(F.when(ga, x)).alias("NA"), F.avg(F.when(ga, x)).alias("MeanA"),
        F.var_samp(F.when(ga, x)).alias("VarA"),
        F.count(F.when(gb, x)).alias("NB"), F.avg(F.when(gb, x)).alias("MeanB"),
        F.var_samp(F.when(gb, x)).alias("VarB"))


def welch_from_moments(m: DataFrame, alpha: float = 0.05, keys: list[str] | None = None) -> DataFrame:
    """Unequal-variance t-test (sign A minus B) from two-group moments, one for each row of ``m``."""
    ua = F.try_divide("VarA", "NA")
    ub = F.try_divide("VarB", "NB")
    ok = (F.col("NA") >= 2) & (F.col("NB") >= 2) & ((F.col("VarA") > 0) | (F.col("VarB") > 0))
    t = F.when(ok, (F.col("MeanA") - F.col("MeanB")) / F.sqrt(ua + ub))
    dof = F.when(ok, F.pow(ua + ub, 2) / (F.pow(ua, 2) / (F.col("NA") - 1)
                                         + F.pow(ub, 2) / (F.col("NB") - 1)))
    return _t_result(m, t, dof, alpha, keys)


def student_from_moments(m: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test (sign A minus B) from two-group moments."""
    dof = (F.col("NA") + F.col("NB") - 2).cast("double")
    # A group of one value has no variance of its own and adds nothing to the pooled one.
    squares = [(F.col(n) - 1) * F.when(F.col(n) > 1, F.col(var)).otherwise(0.0)
               for n, var in (("NA", "VarA"), ("NB", "VarB"))]
    sp2 = F.try_divide(squares[0] + squares[1], dof)
    ok = (dof >= 1) & (sp2 > 0) & (F.col("NA") >= 1) & (F.col("NB") >= 1)
    t = F.when(ok, (F.col("MeanA") - F.col("MeanB"))
               / F.sqrt(sp2 * (1.0 / F.col("NA") + 1.0 / F.col("NB"))))
    return _t_result(m, t, F.when(F.col("NA") + F.col("NB") >= 0, dof), alpha)


def _t_result(m: DataFrame, t: Column, dof: Column, alpha: float, keys: list[str] | None = None) -> DataFrame:
    staged = m.select("*", t.alias("TStat"), dof.cast("double").alias("DoF"))
    p = t_two_sided(F.col("TStat"), F.col("DoF"))
    return staged.select(*(keys or []), "TStat", "DoF", p.alias("PValue"), "MeanA", "MeanB",
                         F.col("NA").cast("bigint"), F.col("NB").cast("bigint"),
                         decision(p, alpha).alias("Decision"))


def group_moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, mean and sample variance of ``value`` (nulls dropped)."""
    x = F.when(~F.isnan(F.col(value)), F.col(value).cast("double"))
    return (df.select(F.col(group).cast("string").alias("GroupValue"), x.alias("_x"))
            .filter(F.col("GroupValue").isNotNull() & F.col("_x").isNotNull())
            .groupBy("GroupValue")
            .agg(F.count(F.lit(1)).alias("N"), F.avg("_x").alias("Mean"),
                 F.var_samp("_x").alias("Var")))


def anova_from_moments(g: DataFrame, min_group_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """One-way F test over groups with at least ``min_group_size`` values.

    Returns one row per group (all groups, with InTest) and the test columns
    repeated on each row.
    """
    # Totals over the groups in the test. The window sees one row a group, never their values.
    every = Window.partitionBy()
    n = F.when(F.col("N") >= min_group_size, F.col("N"))
    tot = g.withColumns({
        "InTest": n.isNotNull(), "_k": F.count(n).over(every), "_n": F.sum(n).over(every),
        "_m": F.try_divide(F.sum(n * F.col("Mean")).over(every), F.sum(n).over(every)),
        "_ssw": F.sum((n - 1) * F.coalesce("Var", F.lit(0.0))).over(every)})
    tot = tot.withColumn("_ssb", F.sum(n * F.pow(F.col("Mean") - F.col("_m"), 2)).over(every))
    d1, d2 = F.col("_k") - 1, F.col("_n") - F.col("_k")
    ok = (d1 >= 1) & (d2 >= 1) & (F.col("_ssw") > 0)
    fstat = F.when(ok, (F.col("_ssb") / d1) / (F.col("_ssw") / d2))
    staged = tot.select("GroupValue", "N", "Mean", "InTest", fstat.alias("FStat"),
                        d1.cast("bigint").alias("DF1"), d2.cast("bigint").alias("DF2"))
    p = f_upper_tail(F.col("FStat"), F.col("DF1"), F.col("DF2"))
    return staged.select("GroupValue", F.col("N").cast("bigint"), "Mean", "InTest", "FStat",
                         "DF1", "DF2", p.alias("PValue"), decision(p, alpha).alias("Decision"))


def anova_test(view: DataFrame, group: str = "Province", value: str = "ClaimAmount",
               min_group_size: int = 2, alpha: float = 0.05) -> DataFrame:
    return anova_from_moments(group_moments(view, group, value), min_group_size, alpha)


def segment_moments(view: DataFrame, segments: dict[str, Column]) -> DataFrame:
    """All that tests between segments need, from one pass over ``view`` (an analysis view).

    One row per (Dimension, Label) of ``segments`` (dimension -> label; null labels are left out):
    Rows, Claims and NoClaims by the claim flag, and count, mean and sample variance of claimants'
    ClaimAmount (N, Mean, Var) and of Margin (MarginN, MarginMean, MarginVar).
    """
    labels = F.array(*[F.struct(F.lit(d).alias("Dimension"), c.cast("string").alias("Label")) for d, c in segments.items()])
    rows = view.select(F.inline(labels), "Claimed", F.when(F.col("Claimed"), F.col("ClaimAmount")).alias("_amount"), "Margin")
    moments = lambda c, prefix="": [F.count(c).alias(f"{prefix}N"), F.avg(c).alias(f"{prefix}Mean"),
                                    F.var_samp(c).alias(f"{prefix}Var")]
    return rows.filter(F.col("Label").isNotNull()).groupBy("Dimension", "Label").agg(
        F.count(F.lit(1)).alias("Rows"), F.count_if("Claimed").alias("Claims"),
        F.count_if(~F.col("Claimed")).alias("NoClaims"), *moments("_amount"), *moments("Margin", "Margin"))


def claim_cells(segments: DataFrame, label: str = "Label") -> DataFrame:
    """(g, o, n): observed counts of label and claim flag from rows with Claims and NoClaims."""
    cells = F.array(F.struct(F.lit(True).alias("o"), F.col("Claims").alias("n")),
                    F.struct(F.lit(False).alias("o"), F.col("NoClaims").alias("n")))
    return segments.select(F.col(label).alias("g"), F.inline(cells)).filter("n > 0")


def paired_moments(segments: DataFrame, label: str, a: str, b: str, prefix: str = "") -> DataFrame:
    """The moments of two labels' rows side by side, as ``two_group_moments`` gives them."""
    pick = lambda g, c: F.max(F.when(F.col(label) == g, F.col(f"{prefix}{c}")))
    return segments.agg(*[c for g, side in ((a, "A"), (b, "B")) for c in (
        F.coalesce(pick(g, "N"), F.lit(0)).alias(f"N{side}"), pick(g, "Mean").alias(f"Mean{side}"),
        pick(g, "Var").alias(f"Var{side}"))])


def group_balance(rows: DataFrame, numbers: list[str], categories: list[str], group: str = "Grp",
                  alpha: float = 0.05) -> DataFrame:
    """Compare groups A and B of ``rows`` attribute by attribute.

    Numbers get a Welch test, categories a chi-squared test; missing values are left out of their
    own attribute only. Returns ColumnName, Test, Statistic, DoF, PValue, NA, NB, Differs.
    """
    unpivot = lambda columns, kind, value: rows.selectExpr(
        f"stack({len(columns)}, " + ", ".join(f"'{c}', CAST(`{c}` AS {kind})" for c in columns)
        + f") AS (ColumnName, {value})", group)
    moments = two_group_moments(unpivot(numbers, "DOUBLE", "x"), "x", group, "A", "B", ["ColumnName"])
    welch = welch_from_moments(moments, alpha, ["ColumnName"]).select(
        "ColumnName", F.lit("welch").alias("Test"), F.col("TStat").alias("Statistic"), "DoF", "PValue", "NA", "NB")
    counts = unpivot(categories, "STRING", "g").groupBy("ColumnName", "g").agg(
        F.count_if(F.col(group) == "A").alias("A"), F.count_if(F.col(group) == "B").alias("B"))
    present = lambda c: F.coalesce(F.sum(F.when(F.col("g").isNotNull(), F.col(c))), F.lit(0))
    sizes = counts.groupBy("ColumnName").agg(present("A").alias("NA"), present("B").alias("NB"))
    cells = counts.filter(F.col("g").isNotNull()).select("ColumnName", "g", F.inline(F.array(
        F.struct(F.lit(True).alias("o"), F.col("A").alias("n")), F.struct(F.lit(False).alias("o"), F.col("B").alias("n")))))
    tested = chi_squared_from_counts(cells.filter("n > 0"), ["ColumnName"], alpha)
    chi2 = sizes.join(tested, "ColumnName", "left").select(
        "ColumnName", F.lit("chi2").alias("Test"), F.col("Chi2").alias("Statistic"), F.col("DoF").cast("double").alias("DoF"),
        "PValue", "NA", "NB")
    return welch.unionByName(chi2).withColumn("Differs", F.coalesce(F.col("PValue") < alpha, F.lit(False)))


def within_group_scan(view: DataFrame, outer: str, inner: str) -> DataFrame:
    """Test each ``inner`` label's rows (A) against all other rows of its ``outer`` group (B).

    One aggregate reduces the analysis view to a row per pair of labels. What B holds follows
    from running totals over the other labels of the group, before and after this one, so
    nothing is subtracted and a constant B is seen as such.
    """
    pairs = view.filter(F.col(outer).isNotNull() & F.col(inner).isNotNull()).groupBy(outer, inner).agg(
        F.count(F.lit(1)).alias("Policies"), F.count_if("Claimed").alias("Claims"),
        F.count_if(~F.col("Claimed")).alias("NoClaims"), F.count("Margin").alias("NA"), F.avg("Margin").alias("MeanA"),
        F.var_samp("Margin").alias("VarA"), F.min("Margin").alias("_min"), F.max("Margin").alias("_max"))
    whole = Window.partitionBy(outer)
    centred = pairs.withColumn("_centre", F.try_divide(
        F.sum(F.col("NA") * F.col("MeanA")).over(whole), F.sum("NA").over(whole)))
    off = F.col("MeanA") - F.col("_centre")
    centred = centred.withColumns({
        "_s1": F.col("NA") * off, "_s2": F.col("NA") * off * off + F.coalesce(F.col("VarA") * (F.col("NA") - 1), F.lit(0.0))})
    sides = [whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.col(inner), F.col(inner).desc())]
    total = lambda c: sum((F.coalesce(F.sum(c).over(side), F.lit(0)) for side in sides), F.lit(0))
    both = centred.withColumns({
        "NB": total("NA"), "_t1": total("_s1"), "_t2": total("_s2"),
        "_claims": total("Claims"), "_no_claims": total("NoClaims"),
        "_low": F.least(*[F.min("_min").over(side) for side in sides]),
        "_high": F.greatest(*[F.max("_max").over(side) for side in sides])})
    mean = F.try_divide("_t1", "NB")
    spread = F.greatest(F.try_divide(F.col("_t2") - F.col("_t1") * mean, F.col("NB") - 1), F.lit(0.0))
    both = both.withColumns({
        "MeanB": F.col("_centre") + mean,
        "VarA": F.when(F.col("_min") == F.col("_max"), F.col("VarA") * 0).otherwise(F.col("VarA")),
        "VarB": F.when(F.col("_low") == F.col("_high"), 0.0).otherwise(spread)})
    keys = [outer, inner]
    margin = welch_from_moments(both, keys=keys).select(*keys, "TStat", F.col("PValue").alias("MarginPValue"))
    cell = lambda g, o, n: F.struct(F.lit(g).alias("g"), F.lit(o).alias("o"), F.col(n).alias("n"))
    cells = both.select(*keys, F.inline(F.array(cell("A", True, "Claims"), cell("A", False, "NoClaims"),
                                                cell("B", True, "_claims"), cell("B", False, "_no_claims"))))
    claims = chi_squared_from_counts(cells.filter("n > 0"), keys).select(*keys, "Chi2", F.col("PValue").alias("FreqPValue"))
    # Where no claim flag is known there is nothing to compare, as with a single group.
    return pairs.join(claims, keys, "left").join(margin, keys).select(
        *keys, "Policies", F.try_divide("Claims", F.col("Claims") + F.col("NoClaims")).alias("ClaimRate"),
        F.coalesce("Chi2", F.lit(0.0)).alias("Chi2"), F.coalesce("FreqPValue", F.lit(1.0)).alias("FreqPValue"),
        F.col("MeanA").alias("MeanMargin"), "TStat", "MarginPValue")


def format_summary(results: DataFrame) -> DataFrame:
    """Readable stacked results: statistic and p-value as text, and the decision.

    Statistic reads ``χ² = ``, ``F = `` or ``t = `` with four decimals; the
    p-value is in scientific notation with four decimals.
    """
    label = (F.when(F.col("Test") == "chi2", F.lit("χ² = "))
             .when(F.col("Test") == "anova", F.lit("F = ")).otherwise(F.lit("t = ")))
    return results.select(
        "Hypothesis", "Test",
        F.concat(label, F.format_string("%.4f", F.col("Statistic"))).alias("Statistic"),
        F.format_string("%.4e", F.col("PValue")).alias("p-value"),
        F.when(F.col("Reject"), "Reject H0").otherwise("Fail to Reject H0").alias("Decision"))


def stack_results(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
