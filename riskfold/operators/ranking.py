"""Top-k reports and the choice of the two busiest zip codes.

A global ``orderBy(...).limit(n)`` is planned as TakeOrderedAndProject: each
task keeps its own top n and only those reach the final merge. Per-group
aggregates are hash aggregates with partial aggregation, so busy groups are
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.values import nan_to_null, policy_loss_ratio


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with Rank 1..n.

    The limit bounds the rows, so the final numbering runs on at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_claims(policies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest claims, ties by id then arrival."""
    rows = policies.select("CustomerID", "Province", "VehicleType", "AutoMake",
                           "TotalPremium", "TotalClaims", "RiskScore", "ReceivedAt") \
        .filter(F.col("TotalClaims").isNotNull() & ~F.isnan("TotalClaims"))
    order = [F.col("TotalClaims").desc(), F.col("CustomerID").asc(), F.col("ReceivedAt").asc()]
    return _ranked(rows, order, n).select(
        "Rank", "CustomerID", "Province", "VehicleType", "AutoMake", "TotalPremium",
        "TotalClaims", "RiskScore")


def make_claim_means(policies: DataFrame, make: str = "AutoMake", min_count: int = 5) -> DataFrame:
    """Mean positive claim and claim count per make, for makes with enough claims."""
    claims = nan_to_null("TotalClaims")
    return (policies.filter((claims > 0) & F.col(make).isNotNull())
            .groupBy(F.col(make).alias("AutoMake"))
            .agg(F.avg(claims).alias("MeanClaim"), F.count(F.lit(1)).alias("Claims"))
            .filter(F.col("Claims") >= min_count))


def top_makes(policies: DataFrame, n: int = 15, min_count: int = 5,
              make: str = "AutoMake") -> DataFrame:
    """Makes with the highest mean positive claim."""
    means = make_claim_means(policies, make, min_count)
    order = [F.col("MeanClaim").desc(), F.col("AutoMake").asc()]
    return _ranked(means, order, n).select("Rank", "AutoMake", "MeanClaim", "Claims")


def bottom_makes(policies: DataFrame, n: int = 10, min_count: int = 5,
                 make: str = "AutoMake") -> DataFrame:
    """Makes with the lowest mean positive claim."""
    means = make_claim_means(policies, make, min_count)
    order = [F.col("MeanClaim").asc(), F.col("AutoMake").asc()]
    return _ranked(means, order, n).select("Rank", "AutoMake", "MeanClaim", "Claims")


def busiest(policies: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` values of ``key`` with the most rows, ties to the smaller value."""
    counts = (policies.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("_rows")))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(n)


def top_zip_loss_ratio(policies: DataFrame, n: int = 20, key: str = "ZipCode") -> DataFrame:
    """Mean per-policy loss ratio and count for the ``n`` busiest zip codes.

    One aggregate gives counts and mean ratios for every code; the busiest
    ``n`` are then a top-k of that small result.
    """
    premium = nan_to_null("TotalPremium")
    claims = nan_to_null("TotalClaims")
    per_zip = (policies.filter(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("PolicyCount"),
                    F.avg(policy_loss_ratio(claims, premium)).alias("MeanLossRatio")))
    top = per_zip.orderBy(F.col("PolicyCount").desc(), F.col(key).asc()).limit(n)
    return top.select(key, F.col("PolicyCount").cast("bigint"), "MeanLossRatio",
                      F.coalesce(F.col("MeanLossRatio") > 1, F.lit(False)).alias("Loss"))


def ab_pair(policies: DataFrame, key: str = "ZipCode") -> DataFrame:
    """The two busiest values of ``key`` labelled A and B with their sizes.

    At most two rows, so it is safe to broadcast wherever it is joined.
    """
    top2 = busiest(policies, key, 2)
    w = Window.orderBy(F.col("_rows").desc(), F.col(key).asc())
    return top2.select(key, F.when(F.row_number().over(w) == 1, "A").otherwise("B").alias("Grp"),
                       F.col("_rows").cast("bigint").alias("GroupSize"))


def ab_zip_pair(policies: DataFrame, key: str = "ZipCode") -> DataFrame:
    """Rows of the two busiest zip codes, labelled by group, with group sizes."""
    pair = ab_pair(policies, key)
    return (policies.select("CustomerID", "ReceivedAt", key)
            .join(F.broadcast(pair), key)
            .select("CustomerID", "ReceivedAt", key, "Grp", "GroupSize"))
