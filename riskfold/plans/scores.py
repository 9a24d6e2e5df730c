"""Evaluation and pricing jobs over stored model outputs (``policy_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import evaluation, pricing
from riskfold.session import run_folder
from riskfold.sources.tables import read_policies, read_scores
from riskfold.sources.uploads import written_csv


def _severity(spark, tables_dir):
    return evaluation.matched_severity(read_scores(spark, tables_dir), read_policies(spark, tables_dir))


def _claims(spark, tables_dir):
    return evaluation.matched_claims(read_scores(spark, tables_dir), read_policies(spark, tables_dir))


def evaluate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R squared of each stored severity model per run."""
    return evaluation.evaluate_regression(_severity(spark, tables_dir))


def evaluate_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each stored claim model per run."""
    return evaluation.evaluate_classification(_claims(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class metrics with macro and weighted averages per stored claim model."""
    return evaluation.classification_report(_claims(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled actual x predicted counts per stored claim model."""
    return evaluation.confusion_matrix(_claims(spark, tables_dir))


def residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty-bin residual histograms per stored severity model and run."""
    return evaluation.residual_diagnostics(_severity(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored models ranked by RMSE (severity) and F1 (claim) within each run."""
    return evaluation.model_leaderboard(evaluate_regression(spark, tables_dir),
                                        evaluate_classification(spark, tables_dir))


def pricing_table(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  claim_model: str = "claim_boosted", severity_model: str = "severity_boosted",
                  expense: float = 0.10, profit: float = 0.05) -> DataFrame:
    """Write the model premium per run and policy as headed CSV and return what was written.

    Without ``out_path`` the CSV goes to a new folder under the shared one.
    """
    table = pricing.pricing_table(read_scores(spark, tables_dir), claim_model, severity_model, expense, profit)
    return written_csv(table, out_path or run_folder(spark, "pricing_table"))


def pricing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary of the pricing columns over all runs."""
    return pricing.pricing_summary(pricing.pricing_table(read_scores(spark, tables_dir)))


def premium_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model premium against the premium charged, per run and policy."""
    return pricing.premium_gap(pricing.pricing_table(read_scores(spark, tables_dir)),
                               read_policies(spark, tables_dir))


def premium_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over/under-priced counts and a forty-bin gap histogram per run."""
    return pricing.premium_gap_histogram(premium_gap(spark, tables_dir))


def repricing_impact(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """What closing part of the gap between charged and modelled premiums would do, per run and province."""
    return pricing.repricing_impact(pricing.pricing_table(read_scores(spark, tables_dir)),
                                    read_policies(spark, tables_dir), share)


# ---- SQL statements of the same results, for DuckDB ------------------------

_CURRENT = """cur AS (SELECT CustomerID,
    CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS ac,
    CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END AS clm,
    CASE WHEN isnan(TotalPremium) THEN NULL ELSE TotalPremium END AS prem
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ReceivedAt DESC) AS rn FROM policies)
  WHERE rn = 1)"""

_SEV = _CURRENT + """,
ms AS (SELECT s.RunID, s.ModelName, s.CustomerID, c.clm AS Actual, s.PredSeverity
  FROM policy_scores s JOIN cur c ON s.CustomerID = c.CustomerID
  WHERE s.ModelName IN ('severity_linear', 'severity_forest', 'severity_boosted')
    AND s.PredSeverity IS NOT NULL AND NOT isnan(s.PredSeverity) AND c.ac AND c.clm IS NOT NULL)"""

_CLM = _CURRENT + """,
mc AS (SELECT s.RunID, s.ModelName, c.ac::INT AS a, s.PredClaimed::INT AS p
  FROM policy_scores s JOIN cur c ON s.CustomerID = c.CustomerID
  WHERE s.ModelName IN ('claim_logistic', 'claim_forest', 'claim_boosted')
    AND s.PredClaimed IS NOT NULL AND c.ac IS NOT NULL),
cf AS (SELECT RunID, ModelName, count(*) FILTER (WHERE a = 1 AND p = 1) AS tp,
    count(*) FILTER (WHERE a = 0 AND p = 1) AS fp, count(*) FILTER (WHERE a = 1 AND p = 0) AS fn,
    count(*) FILTER (WHERE a = 0 AND p = 0) AS tn FROM mc GROUP BY RunID, ModelName)"""


def _div0(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b}) ELSE 0.0 END)"


def _f1(p: str, r: str) -> str:
    return _div0(f"2 * {p} * {r}", f"{p} + {r}")


EVALUATE_REGRESSION_SQL = "WITH " + _SEV + """
SELECT RunID, ModelName, count(*) AS N, sqrt(avg(pow(Actual - PredSeverity, 2))) AS RMSE,
  CASE WHEN var_pop(Actual) > 0 THEN 1 - avg(pow(Actual - PredSeverity, 2)) / var_pop(Actual)
       WHEN avg(pow(Actual - PredSeverity, 2)) = 0 THEN 1.0 ELSE 0.0 END AS R2
FROM ms GROUP BY RunID, ModelName
"""

_CLASS_METRICS = f"""cm AS (SELECT RunID, ModelName, tp + fp + fn + tn AS N,
    {_div0('tp + tn', 'tp + fp + fn + tn')} AS Accuracy,
    {_div0('tp', 'tp + fp')} AS Precision, {_div0('tp', 'tp + fn')} AS Recall FROM cf)"""

EVALUATE_CLASSIFICATION_SQL = "WITH " + _CLM + ",\n" + _CLASS_METRICS + f"""
SELECT RunID, ModelName, N, Accuracy, Precision, Recall, {_f1('Precision', 'Recall')} AS F1 FROM cm
"""

CLASSIFICATION_REPORT_SQL = "WITH " + _CLM + f""",
b AS (SELECT RunID, ModelName, {_div0('tn', 'tn + fn')} AS p0, {_div0('tn', 'tn + fp')} AS r0,
    {_div0('tp', 'tp + fp')} AS p1, {_div0('tp', 'tp + fn')} AS r1, tn + fp AS s0, tp + fn AS s1,
    tp + fp + fn + tn AS n, {_div0('tp + tn', 'tp + fp + fn + tn')} AS Accuracy FROM cf),
f AS (SELECT *, {_f1('p0', 'r0')} AS f0, {_f1('p1', 'r1')} AS f1 FROM b)
SELECT RunID, ModelName, '0' AS Label, p0 AS Precision, r0 AS Recall, f0 AS F1, s0 AS Support, Accuracy FROM f
UNION ALL SELECT RunID, ModelName, '1', p1, r1, f1, s1, Accuracy FROM f
UNION ALL SELECT RunID, ModelName, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, Accuracy FROM f
UNION ALL SELECT RunID, ModelName, 'weighted avg', {_div0('p0 * s0 + p1 * s1', 'n')},
  {_div0('r0 * s0 + r1 * s1', 'n')}, {_div0('f0 * s0 + f1 * s1', 'n')}, n, Accuracy FROM f
"""

CONFUSION_MATRIX_SQL = "WITH " + _CLM + """
SELECT RunID, ModelName, 0 AS Actual, 0 AS Predicted, tn AS Count FROM cf
UNION ALL SELECT RunID, ModelName, 0, 1, fp FROM cf
UNION ALL SELECT RunID, ModelName, 1, 0, fn FROM cf
UNION ALL SELECT RunID, ModelName, 1, 1, tp FROM cf
"""


def _grouped_hist_sql(source: str, keys: list[str], value: str, bins: int) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} = r.{c}" for c in keys)
    rk = ", ".join(f"r.{c}" for c in keys)
    return f"""rr AS (SELECT {k}, CASE WHEN min({value}) = max({value}) THEN min({value}) - 0.5 ELSE min({value}) END AS lo,
    CASE WHEN min({value}) = max({value}) THEN max({value}) + 0.5 ELSE max({value}) END AS hi
  FROM {source} GROUP BY {k})
SELECT {rk}, b.Bin, r.lo + (b.Bin - 1) * (r.hi - r.lo) / {bins} AS BinLow,
  r.lo + b.Bin * (r.hi - r.lo) / {bins} AS BinHigh, count(v.{value}) AS Rows
FROM rr r CROSS JOIN (SELECT range::INT AS Bin FROM range(1, {bins + 1})) b
LEFT JOIN {source} v ON {on.replace('r.', 'r.')}
  AND least(greatest(floor((v.{value} - r.lo) / ((r.hi - r.lo) / {bins}))::INT + 1, 1), {bins}) = b.Bin
GROUP BY ALL"""


RESIDUAL_DIAGNOSTICS_SQL = ("WITH " + _SEV + """,
res AS (SELECT RunID, ModelName, Actual - PredSeverity AS x FROM ms),
""" + _grouped_hist_sql("res", ["RunID", "ModelName"], "x", 40))

MODEL_LEADERBOARD_SQL = ("WITH " + _SEV + ",\n" + _CLM.replace(_CURRENT + ",\n", "") + ",\n"
                         + _CLASS_METRICS + f""",
reg AS (SELECT RunID, ModelName, sqrt(avg(pow(Actual - PredSeverity, 2))) AS v FROM ms GROUP BY ALL),
cla AS (SELECT RunID, ModelName, {_f1('Precision', 'Recall')} AS v FROM cm),
al AS (SELECT RunID, ModelName, 'severity' AS Kind, 'RMSE' AS Metric, v AS Value, v AS k FROM reg
       UNION ALL SELECT RunID, ModelName, 'claim', 'F1', v, -v FROM cla),
r AS (SELECT *, row_number() OVER (PARTITION BY RunID, Kind ORDER BY k,
        list_position(['severity_linear', 'severity_forest', 'severity_boosted',
                       'claim_logistic', 'claim_forest', 'claim_boosted'], ModelName))::INT AS Rank FROM al)
SELECT RunID, ModelName, Kind, Metric, Value, Rank, Rank = 1 AS Best FROM r
""")

_PRICING = """pt AS (
  SELECT RunID, CustomerID,
    arg_max(CASE WHEN isnan(ProbClaim) THEN NULL ELSE ProbClaim END, (ScoredAt, ScoreID))
      FILTER (WHERE ModelName = 'claim_boosted') AS ProbClaim,
    arg_max(CASE WHEN isnan(PredSeverity) THEN NULL ELSE PredSeverity END, (ScoredAt, ScoreID))
      FILTER (WHERE ModelName = 'severity_boosted') AS PredSeverity
  FROM policy_scores WHERE ModelName IN ('claim_boosted', 'severity_boosted')
  GROUP BY RunID, CustomerID),
pr AS (SELECT RunID, CustomerID, ProbClaim, PredSeverity, ProbClaim * PredSeverity * 1.15 AS ModelPremium
       FROM pt)"""

PRICING_TABLE_SQL = "WITH " + _PRICING + "\nSELECT * FROM pr"

PRICING_SUMMARY_SQL = "WITH " + _PRICING + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS ColumnName, count({c}) AS Count, avg({c}) AS Mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS Std, min({c}) AS Min,
  quantile_cont({c}, 0.25) AS P25, quantile_cont({c}, 0.5) AS P50, quantile_cont({c}, 0.75) AS P75,
  max({c}) AS Max FROM pr""" for c in ("ProbClaim", "PredSeverity", "ModelPremium"))

_GAP = "WITH " + _PRICING + ",\n" + _CURRENT + """,
gap AS (SELECT pr.RunID, pr.CustomerID, pr.ModelPremium, cur.prem AS ActualPremium,
    pr.ModelPremium - cur.prem AS PremiumDiff
  FROM pr LEFT JOIN cur ON pr.CustomerID = cur.CustomerID)"""

PREMIUM_GAP_SQL = _GAP + """
SELECT *, CASE WHEN PremiumDiff > 0 THEN 'over' WHEN PremiumDiff < 0 THEN 'under'
               WHEN PremiumDiff = 0 THEN 'even' END AS Direction FROM gap
"""

PREMIUM_GAP_HISTOGRAM_SQL = _GAP + """,
g2 AS (SELECT RunID, PremiumDiff AS x FROM gap WHERE PremiumDiff IS NOT NULL),
h AS (""" + _grouped_hist_sql("g2", ["RunID"], "x", 40).replace("rr AS (", "WITH rr AS (", 1) + """),
c AS (SELECT RunID, count(*) FILTER (WHERE x > 0) AS Over, count(*) FILTER (WHERE x < 0) AS Under
      FROM g2 GROUP BY RunID)
SELECT h.RunID, Bin, BinLow, BinHigh, Rows, Over, Under FROM h JOIN c ON h.RunID = c.RunID
"""

REPRICING_IMPACT_SQL = "WITH " + _PRICING + """,
cur AS (SELECT CustomerID, Province, CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END AS clm,
    CASE WHEN isnan(TotalPremium) THEN NULL ELSE TotalPremium END AS prem
  FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY ReceivedAt DESC) AS rn FROM policies) WHERE rn = 1),
s AS (SELECT RunID, Province, count(*) AS Policies, count(*) FILTER (WHERE ProbClaim > 0.3) AS Review,
    count(*) FILTER (WHERE ModelPremium > prem) AS UnderPriced, sum(prem) AS Premium,
    sum(prem) + 0.5 * sum(greatest(ModelPremium - prem, 0)) AS NewPremium, coalesce(sum(clm), 0) AS Claims
  FROM pr JOIN cur USING (CustomerID) WHERE ModelPremium - prem IS NOT NULL AND Province IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN Premium <> 0 THEN Claims / Premium WHEN Claims > 0 THEN 'inf'::DOUBLE END AS LossRatio,
  CASE WHEN NewPremium <> 0 THEN Claims / NewPremium WHEN Claims > 0 THEN 'inf'::DOUBLE END AS NewLossRatio FROM s
"""
