"""Portfolio and segment reports: loss ratios, claim frequency and severity.

There are two loss ratios. The ratio of sums (claims total over premium
total) is ``LossRatio`` in portfolio and breakdown reports; the mean of
per-policy ratios is ``MeanLossRatio``. Every report is one hash aggregate
with map-side partial aggregation, so a segment holding a large share of the
rows (a busy province or zip code) is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.parsing import parse_timestamp
from riskfold.functions.values import (
    has_claim, nan_to_null, policy_loss_ratio, ratio_of_sums)
from riskfold.operators.quantiles import exact_quantiles, sketch_quantiles


def _sum0(c: Column) -> Column:
    """Sum of present values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def portfolio_loss_ratio(policies: DataFrame) -> DataFrame:
    """Total premium, total claims, their ratio and the profitability status."""
    totals = policies.agg(_sum0(nan_to_null("TotalPremium")).alias("TotalPremium"),
                          _sum0(nan_to_null("TotalClaims")).alias("TotalClaims"))
    ratio = ratio_of_sums(F.col("TotalClaims"), F.col("TotalPremium"))
    return totals.select(
        "TotalPremium", "TotalClaims", ratio.alias("LossRatio"),
        F.when(ratio < 1, "PROFITABLE").otherwise("UNPROFITABLE").alias("Status"))


def _breakdown_aggs() -> list[Column]:
    claims = nan_to_null("TotalClaims")
    return [F.count(F.lit(1)).alias("Policies"),
            _sum0(nan_to_null("TotalPremium")).alias("TotalPremium"),
            _sum0(claims).alias("TotalClaims"),
            F.avg(has_claim(claims)).cast("double").alias("ClaimFreq")]


def loss_ratio_breakdown(policies: DataFrame, by: str = "Province") -> DataFrame:
    """Per segment: policies, premium, claims, claim frequency, ratio of sums."""
    agg = (policies.filter(F.col(by).isNotNull())
           .groupBy(F.col(by).cast("string").alias("Segment")).agg(*_breakdown_aggs()))
    return agg.withColumn("LossRatio", ratio_of_sums(F.col("TotalClaims"), F.col("TotalPremium")))


def loss_ratio_all_dimensions(policies: DataFrame,
                              dimensions: tuple[str, ...] = ("Province", "VehicleType", "Gender")
                              ) -> DataFrame:
    """The breakdown for several dimensions from one scan with grouping sets.

    A row with a null value in one dimension is left out of that dimension
    only; ``grouping_id`` tells the dimension apart from a null label.
    """
    cols = [F.col(d) for d in dimensions]
    grouped = policies.select(*dimensions, "TotalPremium", "TotalClaims").groupingSets(
        [[c] for c in cols], *cols)
    agg = grouped.agg(*_breakdown_aggs(), F.grouping_id().alias("_gid"))
    n = len(dimensions)
    # grouping_id has bit (n - 1 - i) clear for the dimension i that is grouped.
    dim = reduce(lambda acc, i: acc.when(F.col("_gid") == (2 ** n - 1) - 2 ** (n - 1 - i),
                                         F.lit(dimensions[i])),
                 range(1, n), F.when(F.col("_gid") == (2 ** n - 1) - 2 ** (n - 1), F.lit(dimensions[0])))
    seg = F.coalesce(*[F.when(F.col("Dimension") == d, F.col(d).cast("string")) for d in dimensions])
    return (agg.withColumn("Dimension", dim)
            .withColumn("Segment", seg)
            .filter(F.col("Segment").isNotNull())
            .select("Dimension", "Segment", "Policies", "TotalPremium", "TotalClaims", "ClaimFreq",
                    ratio_of_sums(F.col("TotalClaims"), F.col("TotalPremium")).alias("LossRatio")))


def _segment_means(policies: DataFrame, by: str) -> DataFrame:
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    return (policies.filter(F.col(by).isNotNull())
            .groupBy(by).agg(
                F.avg(premium).alias("MeanPremium"),
                F.avg(policy_loss_ratio(claims, premium)).alias("MeanLossRatio"),
                F.avg(has_claim(claims)).cast("double").alias("ClaimFrequency"),
                F.count(F.lit(1)).alias("PolicyCount")))


def _loss_flag() -> Column:
    return F.coalesce(F.col("MeanLossRatio") > 1, F.lit(False))


def province_metrics(policies: DataFrame, by: str = "Province") -> DataFrame:
    """Mean premium, mean per-policy loss ratio, claim frequency, loss flag."""
    return _segment_means(policies, by).select(
        by, "MeanPremium", "MeanLossRatio", "ClaimFrequency", _loss_flag().alias("Loss"))


def risk_profit_matrix(policies: DataFrame, by: str = "Province") -> DataFrame:
    """Mean premium against mean loss ratio with counts and bubble sizes.

    The largest count is a window over the per-segment result, which holds
    one row per segment value, not per policy.
    """
    seg = _segment_means(policies, by)
    top = F.max("PolicyCount").over(Window.partitionBy())
    return seg.select(by, "MeanPremium", "MeanLossRatio", "PolicyCount",
                      (F.col("PolicyCount") / top * 2000 + 200).cast("double").alias("BubbleSize"),
                      _loss_flag().alias("Loss"))


def gender_risk_profile(policies: DataFrame, by: str = "Gender") -> DataFrame:
    """Per stored label: mean loss ratio, claim frequency, mean positive claim."""
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    return (policies.filter(F.col(by).isNotNull())
            .groupBy(by).agg(
                F.avg(policy_loss_ratio(claims, premium)).alias("MeanLossRatio"),
                F.avg(has_claim(claims)).cast("double").alias("ClaimFrequency"),
                F.avg(F.when(claims > 0, claims)).alias("MeanClaimAmount")))


def claim_kpis(view: DataFrame, flag: str = "Claimed", amount: str = "ClaimAmount") -> DataFrame:
    """Claimants, claim rate among rows with a flag, and mean claim severity.

    ``view`` is an analysis view (boolean flag, NaN already null).
    """
    claimants = F.count_if(F.col(flag))
    return view.agg(
        F.count(F.lit(1)).alias("Rows"),
        claimants.alias("Claimants"),
        F.try_divide(claimants, F.count(F.col(flag))).cast("double").alias("ClaimRate"),
        F.avg(F.when(F.col(flag), F.col(amount))).alias("Severity"))


def claim_frequency_by_segment(view: DataFrame, by: str = "Province",
                               flag: str = "Claimed") -> DataFrame:
    """Share of rows that claimed per segment value (as text)."""
    return (view.filter(F.col(flag).isNotNull() & F.col(by).isNotNull())
            .groupBy(F.col(by).cast("string").alias("Segment"))
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.avg(F.col(flag).cast("double")).alias("ClaimFreq")))


def loss_ratio_pivot(policies: DataFrame, row: str = "Province",
                     col: str = "VehicleType") -> DataFrame:
    """Mean per-policy loss ratio of every observed pair (long form)."""
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    return (policies.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
            .groupBy(F.col(row).cast("string").alias("RowValue"),
                     F.col(col).cast("string").alias("ColValue"))
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.avg(policy_loss_ratio(claims, premium)).alias("MeanLossRatio")))


def zero_filled_counts(df: DataFrame, a: str, b: str, count_name: str = "Count") -> DataFrame:
    """Counts of every (a, b) combination of present values, 0 for unseen ones.

    Rows are counted once. Each value of ``a`` then has its counts in a map and is spread
    over the list of ``b``'s values, which one small aggregate of the same counts gives.
    """
    counts = (df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
              .groupBy(a, b).agg(F.count(F.lit(1)).alias("_n")))
    labels = counts.agg(F.collect_set(b)).scalar()
    seen = counts.groupBy(a).agg(F.map_from_entries(F.collect_list(F.struct(b, "_n"))).alias("_seen"))
    return (seen.withColumn("_labels", labels).select(a, "_seen", F.explode("_labels").alias(b))
            .select(a, b, F.coalesce(F.try_element_at("_seen", F.col(b)), F.lit(0)).cast("bigint").alias(count_name)))


def contingency_table(view: DataFrame, group: str = "Province",
                      outcome: str = "Claimed") -> DataFrame:
    """Zero-filled counts of (group value, outcome) as the chi-squared test uses."""
    cells = zero_filled_counts(view.select(F.col(group).cast("string").alias("GroupValue"),
                                           F.col(outcome).alias("Outcome")),
                               "GroupValue", "Outcome")
    return cells.select("GroupValue", "Outcome", "Count")


def cover_type_mix(policies: DataFrame, row: str = "Province", col: str = "CoverType") -> DataFrame:
    """Each cover type's percentage of a province's policies, zero-filled."""
    cells = zero_filled_counts(policies.select(row, col), row, col, "Rows")
    totals = cells.groupBy(row).agg(F.sum("Rows").alias("_total"))
    return (cells.join(totals, row)
            .select(row, col, "Rows", (100.0 * F.col("Rows") / F.col("_total")).alias("Pct")))


def monthly_trend(policies: DataFrame, date_col: str = "TransactionDate") -> DataFrame:
    """Premium, claims, policies and ratio of sums per calendar month.

    Months are labelled by their last day. Months whose two sums are both 0
    are dropped (undefined ratio); claims over zero premium stay as Infinity.
    """
    tx = parse_timestamp(F.col(date_col))
    monthly = (policies.select(tx.alias("_tx"), "TotalPremium", "TotalClaims")
               .filter(F.col("_tx").isNotNull())
               .groupBy(F.last_day(F.col("_tx")).alias("MonthEnd"))
               .agg(_sum0(nan_to_null("TotalPremium")).alias("Premium"),
                    _sum0(nan_to_null("TotalClaims")).alias("Claims"),
                    F.count(F.lit(1)).alias("Policies")))
    return finish_monthly(monthly)


def finish_monthly(monthly: DataFrame) -> DataFrame:
    """Add the loss ratio to monthly sums and drop months with an undefined one."""
    return (monthly.withColumn("LossRatio", ratio_of_sums(F.col("Claims"), F.col("Premium")))
            .filter(F.col("LossRatio").isNotNull())
            .select("MonthEnd", "Premium", "Claims", "Policies", "LossRatio"))


def tail_concentration(policies: DataFrame, col: str = "TotalClaims", q: float = 0.99,
                       sketch_size: int | None = None) -> DataFrame:
    """Share of claim value strictly above the q-th percentile of all policies.

    The threshold is a scalar subquery (exact by default; with ``sketch_size``
    from a KLL sketch of that size, in bounded memory) used by a second
    aggregate of the rows above it.
    """
    x = nan_to_null(col)
    values = policies.select(x.alias("_x")).filter(F.col("_x").isNotNull())
    if sketch_size:
        sketch = values.agg(F.kll_sketch_agg_double(F.col("_x").cast("double"), sketch_size).alias("_sketch"))
        threshold = sketch.select(sketch_quantiles(F.col("_sketch"), (q,))[0]).scalar()
    else:
        threshold = exact_quantiles(values.select(F.lit(col).alias("ColumnName"), F.col("_x").alias("x")), (q,),
                                    one_label=True).select(F.col("_p")[0]).scalar()
    marked = values.select("_x", threshold.alias("_t"))
    above = F.col("_x") > F.col("_t")
    return (marked.agg(F.any_value("_t").alias("Threshold"),
                       F.count_if(above).alias("RowsAbove"),
                       _sum0(F.when(above, F.col("_x"))).alias("ClaimsAbove"),
                       _sum0(F.col("_x")).alias("TotalClaims"))
            .select("Threshold", "RowsAbove", "ClaimsAbove", "TotalClaims",
                    F.when(F.col("TotalClaims") != 0,
                           100.0 * F.col("ClaimsAbove") / F.col("TotalClaims")).alias("SharePct")))


def claims_development(policies: DataFrame, key: str = "CustomerID", received: str = "ReceivedAt") -> DataFrame:
    """What was known of each transaction month's premium and claims at the end of every later month.

    A version of a policy counts from the month it was received until the month before the
    next one. Versions are first summed by (transaction month, first and last month that they
    count), a table whose size depends on the calendar alone, and only that is spread over months.
    """
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    versions = policies.select(key, received, month(received).alias("_from"), month(parse_timestamp(F.col("TransactionDate"))).alias("_tx"),
                               nan_to_null("TotalPremium").alias("_premium"), nan_to_null("TotalClaims").alias("_claims"))
    # Only a month's last version of a policy is ever current at the end of a month.
    last = versions.groupBy(key, "_from").agg(F.max(F.struct(received, "_tx", "_premium", "_claims")).alias("_v"))
    end = policies.agg(month(F.max(received))).scalar()
    until = F.lead("_from").over(Window.partitionBy(key).orderBy("_from")) - 1
    spans = last.select("_v.*", "_from", until.alias("_next")).filter(F.col("_tx").isNotNull())
    sums = spans.groupBy("_tx", "_from", "_next").agg(
        F.count(F.lit(1)).alias("n"), _sum0(F.col("_premium")).alias("p"), _sum0(F.col("_claims")).alias("c"))
    sums = sums.withColumns({"_from": F.greatest("_from", "_tx"), "_next": F.coalesce("_next", end)})
    known = (sums.filter(F.col("_from") <= F.col("_next")).withColumn("_month", F.explode(F.sequence("_from", "_next")))
             .groupBy("_tx", "_month").agg(F.sum("n").alias("Policies"), F.sum("p").alias("Premium"), F.sum("c").alias("Claims")))
    return known.select(
        F.format_string("%04d-%02d", F.floor(F.col("_tx") / 12), F.col("_tx") % 12 + 1).alias("TransactionMonth"),
        (F.col("_month") - F.col("_tx")).cast("int").alias("Age"), "Policies", "Premium", "Claims",
        ratio_of_sums(F.col("Claims"), F.col("Premium")).alias("LossRatio"))
