"""Row-level preparation jobs: typed views, derived features, typed uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import cleaning, current
from riskfold.sources.tables import read_feed, read_policies

_DATE_SQL = """CASE
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d')
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S') END"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed date and claim flag, NaN as null, plus margin; nothing imputed."""
    return cleaning.analysis_view(read_policies(spark, tables_dir))


ANALYSIS_VIEW_SQL = f"""
SELECT CustomerID, {_nn('Age')} AS Age, Gender, Province, VehicleType,
  {_nn('AnnualIncome')} AS AnnualIncome, RiskScore, {_nn('AnnualPremium')} AS AnnualPremium,
  {_nn('Deductible')} AS Deductible, NCD, PastClaims,
  CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS Claimed,
  {_nn('ClaimAmount')} AS ClaimAmount, {_nn('TotalPremium')} AS TotalPremium,
  {_nn('TotalClaims')} AS TotalClaims, CoverType, AutoMake, VehicleModel,
  {_nn('CustomValueEstimate')} AS CustomValueEstimate, ZipCode,
  {_DATE_SQL} AS TransactionDate, SourceFile, ReceivedAt,
  {_nn('TotalPremium')} - {_nn('TotalClaims')} AS Margin
FROM policies
"""


def policy_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-policy loss ratio, margin, claim indicator, transaction year and month."""
    return cleaning.policy_features(read_policies(spark, tables_dir))


POLICY_FEATURES_SQL = f"""
WITH v AS (SELECT CustomerID, ReceivedAt, {_nn('TotalPremium')} AS prem, {_nn('TotalClaims')} AS clm,
                  {_DATE_SQL} AS tx FROM policies)
SELECT CustomerID, ReceivedAt, CASE WHEN prem > 0 THEN clm / prem END AS LossRatio,
  prem - clm AS Margin, CASE WHEN clm > 0 THEN 1 ELSE 0 END::INT AS HasClaim,
  year(tx)::INT AS TransactionYear, strftime(tx, '%Y-%m') AS TransactionMonth
FROM v
"""


def gender_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a recognised gender label, mapped to Female or Male."""
    return cleaning.gender_normalised(read_policies(spark, tables_dir))


GENDER_NORMALISED_SQL = """
SELECT CustomerID, ReceivedAt, Gender AS GenderRaw,
  CASE WHEN Gender IN ('Female', 'F', 'female') THEN 'Female' ELSE 'Male' END AS Gender
FROM policies WHERE Gender IN ('Female', 'F', 'female', 'Male', 'M', 'male')
"""


def premium_claims_log_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log premium and log claims per policy for up to twelve provinces."""
    return cleaning.premium_claims_log_points(read_policies(spark, tables_dir))


PREMIUM_CLAIMS_LOG_POINTS_SQL = """
WITH k AS (SELECT * FROM policies WHERE TotalPremium > 0 AND NOT isnan(TotalPremium)
             AND TotalClaims >= 0 AND NOT isnan(TotalClaims) AND Province IS NOT NULL),
g AS (SELECT Province FROM k GROUP BY Province ORDER BY min(CustomerID), Province LIMIT 12)
SELECT CustomerID, Province, ln(1 + TotalPremium) AS LogPremium, ln(1 + TotalClaims) AS LogClaims
FROM k WHERE Province IN (SELECT Province FROM g)
"""


def cast_feed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload rows typed by column role; unreadable values become null."""
    return cleaning.cast_feed_types(read_feed(spark, tables_dir))


_MISSING_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', '#N/A', 'null', 'None', 'nan', 'NaN', '-')"
_PLAIN_NUMBER_SQL = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _feed_num(c: str) -> str:
    return (f"CASE WHEN trim({c}) NOT IN {_MISSING_TOKENS_SQL} AND regexp_matches(trim({c}), "
            f"{_PLAIN_NUMBER_SQL}) THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}")


def _feed_text(c: str) -> str:
    return f"CASE WHEN trim({c}) NOT IN {_MISSING_TOKENS_SQL} THEN {c} END AS {c}"


_FEED_DATE = """CASE
    WHEN regexp_matches(trim(TransactionDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(trim(TransactionDate), '%Y-%m-%d')
    WHEN regexp_matches(trim(TransactionDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN try_strptime(replace(trim(TransactionDate), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""

CAST_FEED_TYPES_SQL = f"""
SELECT SourceFile, LineNo, {_feed_text('CustomerID')}, {_feed_num('Age')}, {_feed_text('Gender')},
  {_feed_text('Province')}, {_feed_text('VehicleType')}, {_feed_num('AnnualIncome')},
  {_feed_num('RiskScore')}, {_feed_num('AnnualPremium')}, {_feed_num('Deductible')},
  {_feed_num('NCD')}, {_feed_num('PastClaims')},
  CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS Claimed,
  {_feed_num('ClaimAmount')}, {_feed_num('TotalPremium')}, {_feed_num('TotalClaims')},
  {_feed_text('CoverType')}, {_feed_text('AutoMake')}, {_feed_text('VehicleModel')},
  {_feed_num('CustomValueEstimate')}, {_feed_num('ZipCode')}, {_FEED_DATE} AS TransactionDate
FROM policy_feed
"""


def current_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-policy table: the latest received version of each policy."""
    return current.latest_versions(read_policies(spark, tables_dir))


CURRENT_POLICIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ReceivedAt DESC) AS rn FROM policies)
WHERE rn = 1
"""
