"""Top-k reports and the zip-code pair used by the A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import ranking
from riskfold.sources.tables import read_policies


def top_claims(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The policy rows with the largest total claims."""
    return ranking.top_claims(read_policies(spark, tables_dir), n)


TOP_CLAIMS_SQL = """
SELECT row_number() OVER (ORDER BY TotalClaims DESC, CustomerID, ReceivedAt)::INT AS Rank,
  CustomerID, Province, VehicleType, AutoMake, TotalPremium, TotalClaims, RiskScore
FROM policies WHERE TotalClaims IS NOT NULL AND NOT isnan(TotalClaims)
ORDER BY TotalClaims DESC, CustomerID, ReceivedAt LIMIT 10
"""


def top_makes(spark: SparkSession, tables_dir: str, n: int = 15, min_count: int = 5) -> DataFrame:
    """Makes with the highest mean positive claim (at least ``min_count`` claims)."""
    return ranking.top_makes(read_policies(spark, tables_dir), n, min_count)


def bottom_makes(spark: SparkSession, tables_dir: str, n: int = 10, min_count: int = 5) -> DataFrame:
    """Makes with the lowest mean positive claim (at least ``min_count`` claims)."""
    return ranking.bottom_makes(read_policies(spark, tables_dir), n, min_count)


def _makes_sql(direction: str, n: int) -> str:
    return f"""
WITH m AS (SELECT AutoMake, avg(TotalClaims) AS MeanClaim, count(*) AS Claims FROM policies
           WHERE TotalClaims > 0 AND NOT isnan(TotalClaims) AND AutoMake IS NOT NULL
           GROUP BY AutoMake HAVING count(*) >= 5)
SELECT row_number() OVER (ORDER BY MeanClaim {direction}, AutoMake)::INT AS Rank, AutoMake, MeanClaim, Claims
FROM m ORDER BY MeanClaim {direction}, AutoMake LIMIT {n}
"""


TOP_MAKES_SQL = _makes_sql("DESC", 15)
BOTTOM_MAKES_SQL = _makes_sql("ASC", 10)


def top_zip_loss_ratio(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Mean loss ratio and policy count of the busiest zip codes."""
    return ranking.top_zip_loss_ratio(read_policies(spark, tables_dir), n)


TOP_ZIP_LOSS_RATIO_SQL = """
WITH z AS (SELECT ZipCode, count(*) AS PolicyCount,
                  avg(CASE WHEN TotalPremium > 0 AND NOT isnan(TotalPremium)
                           THEN (CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END) / TotalPremium END)
                    AS MeanLossRatio
           FROM policies WHERE ZipCode IS NOT NULL GROUP BY ZipCode
           ORDER BY PolicyCount DESC, ZipCode LIMIT 20)
SELECT ZipCode, PolicyCount, MeanLossRatio, coalesce(MeanLossRatio > 1, FALSE) AS Loss FROM z
"""


def ab_zip_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the two busiest zip codes labelled A and B with group sizes."""
    return ranking.ab_zip_pair(read_policies(spark, tables_dir))


AB_ZIP_PAIR_SQL = """
WITH z AS (SELECT ZipCode, count(*) AS GroupSize FROM policies WHERE ZipCode IS NOT NULL
           GROUP BY ZipCode ORDER BY GroupSize DESC, ZipCode LIMIT 2),
l AS (SELECT ZipCode, GroupSize,
             CASE WHEN row_number() OVER (ORDER BY GroupSize DESC, ZipCode) = 1 THEN 'A' ELSE 'B' END AS Grp
      FROM z)
SELECT p.CustomerID, p.ReceivedAt, p.ZipCode, l.Grp, l.GroupSize FROM policies p JOIN l ON p.ZipCode = l.ZipCode
"""
