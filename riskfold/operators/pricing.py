"""Risk-based premiums from stored claim and severity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.values import nan_to_null, ratio_of_sums
from riskfold.operators.current import latest_versions
from riskfold.operators.evaluation import current_outcomes
from riskfold.operators.profiling import grouped_histogram, numeric_summary


def pricing_table(scores: DataFrame, claim_model: str = "claim_boosted",
                  severity_model: str = "severity_boosted", expense: float = 0.10,
                  profit: float = 0.05) -> DataFrame:
    """Premium = claim probability x predicted severity x (1 + expense + profit).

    Per run and policy, each model's latest score (ties: larger ScoreID) is
    picked inside one aggregate keyed by (RunID, CustomerID), so the two
    models' scores meet without a join. Nothing is clipped.
    """
    s = scores.filter(F.col("ModelName").isin(claim_model, severity_model))
    pick = lambda name, value: F.max(F.when(F.col("ModelName") == name, F.struct(
        F.col("ScoredAt"), F.col("ScoreID"), F.col(value).alias("v"))))
    latest = s.groupBy("RunID", "CustomerID").agg(
        pick(claim_model, "ProbClaim").alias("_c"), pick(severity_model, "PredSeverity").alias("_s"))
    prob = F.when(~F.isnan("_c.v"), F.col("_c.v"))
    sev = F.when(~F.isnan("_s.v"), F.col("_s.v"))
    return latest.select("RunID", "CustomerID", prob.alias("ProbClaim"), sev.alias("PredSeverity"),
                         (prob * sev * (1.0 + expense + profit)).alias("ModelPremium"))


def pricing_summary(pricing: DataFrame) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of the pricing columns."""
    return numeric_summary(pricing, ["ProbClaim", "PredSeverity", "ModelPremium"],
                           quantiles=(0.25, 0.5, 0.75), moments=False)


def premium_gap(pricing: DataFrame, policies: DataFrame) -> DataFrame:
    """Model premium against the premium charged on the current policy version."""
    actual = current_outcomes(policies).select("CustomerID", "ActualPremium")
    diff = F.col("ModelPremium") - F.col("ActualPremium")
    return (pricing.join(actual, "CustomerID", "left")
            .select("RunID", "CustomerID", "ModelPremium", "ActualPremium", diff.alias("PremiumDiff"))
            .withColumn("Direction", F.when(F.col("PremiumDiff") > 0, "over")
                        .when(F.col("PremiumDiff") < 0, "under")
                        .when(F.col("PremiumDiff") == 0, "even")))


def premium_gap_histogram(gap: DataFrame, bins: int = 40) -> DataFrame:
    """Per run: 40-bin histogram of the premium gap and over/under counts."""
    rows = gap.filter(F.col("PremiumDiff").isNotNull())
    hist = grouped_histogram(rows, "PremiumDiff", ["RunID"], bins)
    counts = rows.groupBy("RunID").agg(F.count_if(F.col("PremiumDiff") > 0).alias("Over"),
                                       F.count_if(F.col("PremiumDiff") < 0).alias("Under"))
    return hist.join(counts, "RunID").select("RunID", "Bin", "BinLow", "BinHigh", "Rows",
                                             F.col("Over").cast("bigint"),
                                             F.col("Under").cast("bigint"))


def repricing_impact(pricing: DataFrame, policies: DataFrame, share: float = 0.5, review_above: float = 0.3) -> DataFrame:
    """Per run and province: what closing ``share`` of the gap of under-priced policies would do.

    Premiums only rise. Policies with a claim probability above ``review_above`` are counted
    for review.
    """
    now = latest_versions(policies, columns=["Province", "TotalPremium", "TotalClaims"]).select(
        "CustomerID", "Province", nan_to_null("TotalPremium").alias("_premium"), nan_to_null("TotalClaims").alias("_claims"))
    gap = F.col("ModelPremium") - F.col("_premium")
    rows = pricing.join(now, "CustomerID").withColumn("_gap", gap).filter("_gap IS NOT NULL AND Province IS NOT NULL")
    sums = rows.groupBy("RunID", "Province").agg(
        F.count(F.lit(1)).alias("Policies"), F.count_if(F.col("ProbClaim") > review_above).alias("Review"),
        F.count_if(F.col("_gap") > 0).alias("UnderPriced"), F.sum("_premium").alias("Premium"),
        F.sum(F.greatest("_gap", F.lit(0.0))).alias("_short"), F.coalesce(F.sum("_claims"), F.lit(0.0)).alias("Claims"))
    sums = sums.withColumn("NewPremium", F.col("Premium") + share * F.col("_short"))
    return sums.select("RunID", "Province", "Policies", "Review", "UnderPriced", "Premium", "NewPremium", "Claims",
                       ratio_of_sums(F.col("Claims"), F.col("Premium")).alias("LossRatio"),
                       ratio_of_sums(F.col("Claims"), F.col("NewPremium")).alias("NewLossRatio"))
