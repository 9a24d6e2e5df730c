"""Portfolio, segment and monthly reports over the ``policies`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import cleaning, portfolio
from riskfold.sources.tables import read_policies

# Shared SQL pieces: NaN-free amounts, per-policy loss ratio and parsed fields.
_AMOUNTS = """
  CASE WHEN isnan(TotalPremium) THEN NULL ELSE TotalPremium END AS prem,
  CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END AS clm"""
_PARSED_FLAG = """CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"""
_PARSED_DATE = """CASE
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d')
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S') END"""


def loss_ratio_breakdown(spark: SparkSession, tables_dir: str, by: str = "Province") -> DataFrame:
    """Loss ratio report per segment (default province)."""
    return portfolio.loss_ratio_breakdown(read_policies(spark, tables_dir), by)


LOSS_RATIO_BREAKDOWN_SQL = f"""
WITH p AS (SELECT Province, {_AMOUNTS} FROM policies WHERE Province IS NOT NULL)
SELECT Province AS Segment, count(*) AS Policies,
       coalesce(sum(prem), 0) AS TotalPremium, coalesce(sum(clm), 0) AS TotalClaims,
       avg(CASE WHEN clm > 0 THEN 1 ELSE 0 END) AS ClaimFreq,
       CASE WHEN coalesce(sum(prem), 0) <> 0 THEN coalesce(sum(clm), 0) / sum(prem)
            WHEN coalesce(sum(clm), 0) > 0 THEN 'Infinity'::DOUBLE
            WHEN coalesce(sum(clm), 0) < 0 THEN '-Infinity'::DOUBLE END AS LossRatio
FROM p GROUP BY Province
"""


def loss_ratio_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakdowns by province, vehicle type and gender from one scan."""
    return portfolio.loss_ratio_all_dimensions(read_policies(spark, tables_dir))


LOSS_RATIO_ALL_DIMENSIONS_SQL = f"""
WITH p AS (SELECT Province, VehicleType, Gender, {_AMOUNTS} FROM policies),
d AS (
  SELECT 'Province' AS Dimension, Province AS Segment, prem, clm FROM p WHERE Province IS NOT NULL
  UNION ALL SELECT 'VehicleType', VehicleType, prem, clm FROM p WHERE VehicleType IS NOT NULL
  UNION ALL SELECT 'Gender', Gender, prem, clm FROM p WHERE Gender IS NOT NULL)
SELECT Dimension, Segment, count(*) AS Policies,
       coalesce(sum(prem), 0) AS TotalPremium, coalesce(sum(clm), 0) AS TotalClaims,
       avg(CASE WHEN clm > 0 THEN 1 ELSE 0 END) AS ClaimFreq,
       CASE WHEN coalesce(sum(prem), 0) <> 0 THEN coalesce(sum(clm), 0) / sum(prem)
            WHEN coalesce(sum(clm), 0) > 0 THEN 'Infinity'::DOUBLE
            WHEN coalesce(sum(clm), 0) < 0 THEN '-Infinity'::DOUBLE END AS LossRatio
FROM d GROUP BY Dimension, Segment
"""


def portfolio_loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-book premium, claims, loss ratio and profitability."""
    return portfolio.portfolio_loss_ratio(read_policies(spark, tables_dir))


PORTFOLIO_LOSS_RATIO_SQL = f"""
WITH t AS (SELECT coalesce(sum(prem), 0) AS TotalPremium, coalesce(sum(clm), 0) AS TotalClaims
           FROM (SELECT {_AMOUNTS} FROM policies)),
r AS (SELECT *, CASE WHEN TotalPremium <> 0 THEN TotalClaims / TotalPremium
                     WHEN TotalClaims > 0 THEN 'Infinity'::DOUBLE
                     WHEN TotalClaims < 0 THEN '-Infinity'::DOUBLE END AS LossRatio FROM t)
SELECT TotalPremium, TotalClaims, LossRatio,
       CASE WHEN LossRatio < 1 THEN 'PROFITABLE' ELSE 'UNPROFITABLE' END AS Status FROM r
"""


def province_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean premium, mean loss ratio, claim frequency and loss flag per province."""
    return portfolio.province_metrics(read_policies(spark, tables_dir))


_SEGMENT_MEANS = f"""
WITH p AS (SELECT Province, {_AMOUNTS} FROM policies WHERE Province IS NOT NULL),
s AS (SELECT Province, avg(prem) AS MeanPremium,
             avg(CASE WHEN prem > 0 THEN clm / prem END) AS MeanLossRatio,
             avg(CASE WHEN clm > 0 THEN 1 ELSE 0 END)::DOUBLE AS ClaimFrequency,
             count(*) AS PolicyCount
      FROM p GROUP BY Province)"""

PROVINCE_METRICS_SQL = _SEGMENT_MEANS + """
SELECT Province, MeanPremium, MeanLossRatio, ClaimFrequency,
       coalesce(MeanLossRatio > 1, FALSE) AS Loss FROM s
"""


def risk_profit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province mean premium vs mean loss ratio with bubble sizes."""
    return portfolio.risk_profit_matrix(read_policies(spark, tables_dir))


RISK_PROFIT_MATRIX_SQL = _SEGMENT_MEANS + """
SELECT Province, MeanPremium, MeanLossRatio, PolicyCount,
       PolicyCount / (SELECT max(PolicyCount) FROM s) * 2000 + 200 AS BubbleSize,
       coalesce(MeanLossRatio > 1, FALSE) AS Loss FROM s
"""


def gender_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored gender label: mean loss ratio, frequency, mean positive claim."""
    return portfolio.gender_risk_profile(read_policies(spark, tables_dir))


GENDER_RISK_PROFILE_SQL = f"""
WITH p AS (SELECT Gender, {_AMOUNTS} FROM policies WHERE Gender IS NOT NULL)
SELECT Gender, avg(CASE WHEN prem > 0 THEN clm / prem END) AS MeanLossRatio,
       avg(CASE WHEN clm > 0 THEN 1 ELSE 0 END)::DOUBLE AS ClaimFrequency,
       avg(CASE WHEN clm > 0 THEN clm END) AS MeanClaimAmount
FROM p GROUP BY Gender
"""


def claim_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claimants, claim rate and mean severity over parsed claim flags."""
    return portfolio.claim_kpis(cleaning.analysis_view(read_policies(spark, tables_dir)))


CLAIM_KPIS_SQL = f"""
WITH v AS (SELECT {_PARSED_FLAG} AS c,
                  CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END AS amt FROM policies)
SELECT count(*) AS Rows, count(*) FILTER (WHERE c) AS Claimants,
       (count(*) FILTER (WHERE c))::DOUBLE / count(c) AS ClaimRate,
       avg(amt) FILTER (WHERE c) AS Severity
FROM v
"""


def claim_frequency_by_segment(spark: SparkSession, tables_dir: str,
                               by: str = "Province") -> DataFrame:
    """Share of policies that claimed per segment value."""
    return portfolio.claim_frequency_by_segment(
        cleaning.analysis_view(read_policies(spark, tables_dir)), by)


CLAIM_FREQUENCY_BY_SEGMENT_SQL = f"""
WITH v AS (SELECT Province AS Segment, {_PARSED_FLAG} AS c FROM policies)
SELECT Segment, count(*) AS Rows, avg(c::INT)::DOUBLE AS ClaimFreq
FROM v WHERE c IS NOT NULL AND Segment IS NOT NULL GROUP BY Segment
"""


def loss_ratio_pivot(spark: SparkSession, tables_dir: str, row: str = "Province",
                     col: str = "VehicleType") -> DataFrame:
    """Mean per-policy loss ratio for each observed (row, col) pair."""
    return portfolio.loss_ratio_pivot(read_policies(spark, tables_dir), row, col)


LOSS_RATIO_PIVOT_SQL = f"""
WITH p AS (SELECT Province, VehicleType, {_AMOUNTS} FROM policies
           WHERE Province IS NOT NULL AND VehicleType IS NOT NULL)
SELECT Province AS RowValue, VehicleType AS ColValue, count(*) AS Rows,
       avg(CASE WHEN prem > 0 THEN clm / prem END) AS MeanLossRatio
FROM p GROUP BY Province, VehicleType
"""


def contingency_table(spark: SparkSession, tables_dir: str, group: str = "Province") -> DataFrame:
    """Zero-filled counts of segment value by parsed claim flag."""
    return portfolio.contingency_table(
        cleaning.analysis_view(read_policies(spark, tables_dir)), group)


CONTINGENCY_TABLE_SQL = f"""
WITH v AS (SELECT Province AS g, {_PARSED_FLAG} AS o FROM policies),
k AS (SELECT * FROM v WHERE g IS NOT NULL AND o IS NOT NULL),
c AS (SELECT g, o, count(*) AS n FROM k GROUP BY g, o)
SELECT gs.g AS GroupValue, os.o AS Outcome, coalesce(c.n, 0) AS Count
FROM (SELECT DISTINCT g FROM k) gs CROSS JOIN (SELECT DISTINCT o FROM k) os
LEFT JOIN c ON c.g = gs.g AND c.o = os.o
"""


def cover_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover type percentages within each province, zero-filled."""
    return portfolio.cover_type_mix(read_policies(spark, tables_dir))


COVER_TYPE_MIX_SQL = """
WITH k AS (SELECT Province, CoverType FROM policies
           WHERE Province IS NOT NULL AND CoverType IS NOT NULL),
c AS (SELECT Province, CoverType, count(*) AS n FROM k GROUP BY ALL),
g AS (SELECT a.Province, b.CoverType, coalesce(c.n, 0) AS Rows
      FROM (SELECT DISTINCT Province FROM k) a CROSS JOIN (SELECT DISTINCT CoverType FROM k) b
      LEFT JOIN c ON c.Province = a.Province AND c.CoverType = b.CoverType)
SELECT Province, CoverType, Rows, 100.0 * Rows / sum(Rows) OVER (PARTITION BY Province) AS Pct
FROM g
"""


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium, claims, policies and loss ratio per transaction month."""
    return portfolio.monthly_trend(read_policies(spark, tables_dir))


MONTHLY_TREND_SQL = f"""
WITH v AS (SELECT ({_PARSED_DATE}) AS tx, {_AMOUNTS} FROM policies),
m AS (SELECT last_day(tx)::DATE AS MonthEnd, coalesce(sum(prem), 0) AS Premium,
             coalesce(sum(clm), 0) AS Claims, count(*) AS Policies
      FROM v WHERE tx IS NOT NULL GROUP BY 1),
r AS (SELECT *, CASE WHEN Premium <> 0 THEN Claims / Premium
                     WHEN Claims > 0 THEN 'Infinity'::DOUBLE
                     WHEN Claims < 0 THEN '-Infinity'::DOUBLE END AS LossRatio FROM m)
SELECT * FROM r WHERE LossRatio IS NOT NULL
"""


def claims_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the known claims of each transaction month grew as records were delivered and corrected."""
    return portfolio.claims_development(read_policies(spark, tables_dir))


CLAIMS_DEVELOPMENT_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', r)::DATE AS V FROM (
       SELECT unnest(generate_series(min(ReceivedAt)::DATE, (max(ReceivedAt) + INTERVAL 31 DAY)::DATE, INTERVAL 1 DAY)) AS r
       FROM policies) WHERE r <= (SELECT last_day(max(ReceivedAt)::DATE) FROM policies)),
k AS (SELECT V, p.*, row_number() OVER (PARTITION BY V, CustomerID ORDER BY ReceivedAt DESC) AS rn
      FROM m JOIN policies p ON date_trunc('month', ReceivedAt) <= V),
t AS (SELECT V, CASE WHEN isnan(TotalPremium) THEN NULL ELSE TotalPremium END AS p,
        CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END AS c, date_trunc('month', CASE
          WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(TransactionDate, '%Y-%m-%d')
          WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S') END)::DATE AS M FROM k WHERE rn = 1),
s AS (SELECT strftime(M, '%Y-%m') AS TransactionMonth, date_diff('month', M, V)::INT AS Age, count(*) AS Policies,
        coalesce(sum(p), 0) AS Premium, coalesce(sum(c), 0) AS Claims FROM t WHERE M <= V GROUP BY M, V)
SELECT *, CASE WHEN Premium <> 0 THEN Claims / Premium WHEN Claims > 0 THEN 'inf'::DOUBLE END AS LossRatio FROM s
"""


def tail_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of claim value above the 99th percentile of claims (exact)."""
    return portfolio.tail_concentration(read_policies(spark, tables_dir))


def approx_tail_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tail share with a bounded-memory percentile (rank error under 0.05%)."""
    return portfolio.tail_concentration(read_policies(spark, tables_dir), sketch_size=40000)


TAIL_CONCENTRATION_SQL = """
WITH v AS (SELECT TotalClaims AS x FROM policies WHERE TotalClaims IS NOT NULL AND NOT isnan(TotalClaims)),
t AS (SELECT quantile_cont(x, 0.99) AS thr FROM v)
SELECT thr AS Threshold, count(*) FILTER (WHERE x > thr) AS RowsAbove,
       coalesce(sum(x) FILTER (WHERE x > thr), 0) AS ClaimsAbove,
       coalesce(sum(x), 0) AS TotalClaims,
       CASE WHEN coalesce(sum(x), 0) <> 0
            THEN 100.0 * coalesce(sum(x) FILTER (WHERE x > thr), 0) / sum(x) END AS SharePct
FROM v, t GROUP BY thr
"""
