"""Significance tests of claim risk across segments of the ``policies`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.operators import cleaning, hypothesis, ranking
from riskfold.schema import SEGMENT_COLUMNS
from riskfold.session import run_folder, shared_root
from riskfold.sources.tables import read_policies
from riskfold.sources.uploads import written_csv


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.analysis_view(read_policies(spark, tables_dir))


def _zip_pair_rows(view: DataFrame) -> DataFrame:
    """Analysis rows of the two busiest zip codes with their group label."""
    pair = ranking.ab_pair(view, "ZipCode").select("ZipCode", "Grp")
    return view.join(F.broadcast(pair), "ZipCode")


def _two_group_moments(spark: SparkSession, tables_dir: str, value: str, group: str, a, b) -> DataFrame:
    """Moments of claimants' ``value`` in two groups, the two busiest zip codes unless others are named."""
    view = _view(spark, tables_dir)
    if a is None or b is None:
        pair = ranking.ab_pair(view, group).select(group, "Grp")
        rows, group, a, b = view.join(F.broadcast(pair), group), "Grp", "A", "B"
    else:
        rows = view.filter(F.col(group).isin(a, b))
    return hypothesis.two_group_moments(rows.filter("Claimed"), value, group, a, b)


def chi_squared_test(spark: SparkSession, tables_dir: str, group: str = "Province",
                     alpha: float = 0.05) -> DataFrame:
    """Chi-squared test of a segment column against the claim flag."""
    return hypothesis.chi_squared_test(_view(spark, tables_dir), group, "Claimed", alpha)


def welch_t_test(spark: SparkSession, tables_dir: str, value: str = "ClaimAmount", group: str = "ZipCode",
                 a=None, b=None, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of claimants' claim amounts between two groups, by default the two busiest zip codes."""
    return hypothesis.welch_from_moments(_two_group_moments(spark, tables_dir, value, group, a, b), alpha)


def student_t_test(spark: SparkSession, tables_dir: str, value: str = "ClaimAmount", group: str = "ZipCode",
                   a=None, b=None, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test of claimants' claim amounts between two groups, as ``welch_t_test`` takes them."""
    return hypothesis.student_from_moments(_two_group_moments(spark, tables_dir, value, group, a, b), alpha)


def anova_test(spark: SparkSession, tables_dir: str, group: str = "Province",
               min_group_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA of claimants' claim amounts across provinces."""
    rows = _view(spark, tables_dir).filter(F.col("Claimed"))
    return hypothesis.anova_test(rows, group, "ClaimAmount", min_group_size, alpha)


def segment_chi_squared_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared screen of every segment column against the claim flag."""
    return hypothesis.segment_chi_squared_scan(_view(spark, tables_dir), SEGMENT_COLUMNS)


def risk_hypothesis_suite(spark: SparkSession, tables_dir: str, alpha: float = 0.05,
                          report_path: str | None = None) -> DataFrame:
    """The seven tests of claim risk, written as a one-file CSV report and read back from it.

    Without ``report_path`` the report goes to a new folder under the shared one.
    """
    return written_csv(seven_tests(_view(spark, tables_dir), alpha),
                       report_path or run_folder(spark, "risk_hypotheses"), single_file=True)


def seven_tests(view: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The seven tests of claim risk by province, zip-code pair and gender.

    One pass over the analysis view gives counts and moments per label. They are checkpointed,
    a row a label, and each test is a small step from there. Returns Hypothesis, Test,
    Statistic, DF1, DF2, PValue, Reject.
    """
    shared_root(view.sparkSession)
    genders = F.create_map(*[F.lit(x) for pair in cleaning.GENDER_LABELS.items() for x in pair])
    moments = hypothesis.segment_moments(view, {
        "Province": F.col("Province"), "ZipCode": F.col("ZipCode"),
        "Gender": F.try_element_at(genders, F.col("Gender"))}).checkpoint()
    province, zips, gender = (moments.filter(F.col("Dimension") == d) for d in ("Province", "ZipCode", "Gender"))
    # The two busiest zip codes, ties to the smaller one.
    busiest = [F.col("Rows").desc(), F.col("Label").cast(view.schema["ZipCode"].dataType)]
    pair = zips.orderBy(*busiest).limit(2).withColumn(
        "Grp", F.when(F.row_number().over(Window.orderBy(*busiest)) == 1, "A").otherwise("B"))

    def chi(name, cells):
        return hypothesis.chi_squared_from_counts(cells, [], alpha).select(
            F.lit(name).alias("Hypothesis"), F.lit("chi2").alias("Test"), F.col("Chi2").alias("Statistic"),
            F.col("DoF").cast("double").alias("DF1"), F.lit(None).cast("double").alias("DF2"), "PValue")

    def welch(name, paired):
        return hypothesis.welch_from_moments(paired, alpha).select(
            F.lit(name).alias("Hypothesis"), F.lit("welch").alias("Test"), F.col("TStat").alias("Statistic"),
            F.col("DoF").alias("DF1"), F.lit(None).cast("double").alias("DF2"), "PValue")

    groups = province.filter("N > 0").select(F.col("Label").alias("GroupValue"), "N", "Mean", "Var")
    # The test's figures stand on every group's row; without any group they are null.
    anova = hypothesis.anova_from_moments(groups, 1, alpha).agg(
        *[F.any_value(c).cast("double").alias(c) for c in ("FStat", "DF1", "DF2", "PValue")]).select(
        F.lit("province_severity").alias("Hypothesis"), F.lit("anova").alias("Test"),
        F.col("FStat").alias("Statistic"), "DF1", "DF2", "PValue")
    parts = [
        chi("province_frequency", hypothesis.claim_cells(province)),
        anova,
        chi("zip_frequency", hypothesis.claim_cells(pair, "Grp")),
        welch("zip_severity", hypothesis.paired_moments(pair, "Grp", "A", "B")),
        welch("zip_margin", hypothesis.paired_moments(pair, "Grp", "A", "B", "Margin")),
        chi("gender_frequency", hypothesis.claim_cells(gender)),
        welch("gender_severity", hypothesis.paired_moments(gender, "Label", "Female", "Male")),
    ]
    return hypothesis.stack_results(parts).withColumn(
        "Reject", F.coalesce(F.col("PValue") < alpha, F.lit(False)))


#: Attributes that tell whether two test groups are alike.
BALANCE_NUMBERS = ["Age", "AnnualIncome", "RiskScore", "NCD", "PastClaims", "CustomValueEstimate", "Deductible",
                   "AnnualPremium"]
BALANCE_CATEGORIES = ["Gender", "VehicleType", "AutoMake", "CoverType"]


def ab_group_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the two busiest zip codes, used as test groups, differ in who and what they insure."""
    return hypothesis.group_balance(_zip_pair_rows(_view(spark, tables_dir)), BALANCE_NUMBERS, BALANCE_CATEGORIES)


def zip_within_province_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zip code against the rest of its province, in claim frequency and margin.

    It shows where prices by zip code add to prices by province.
    """
    return hypothesis.within_group_scan(_view(spark, tables_dir), "Province", "ZipCode")


def hypothesis_summary(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """The seven tests as a readable report: statistic and p-value as text."""
    return hypothesis.format_summary(seven_tests(_view(spark, tables_dir), alpha))


# ---- SQL statements of the same results, for DuckDB ------------------------

def _gamma_q_sql(a: str, x: str) -> str:
    """Upper regularised gamma Q(a, x) by its lower series (5000 terms)."""
    return (f"(CASE WHEN {x} <= 0 THEN 1.0 ELSE greatest(0.0, 1 - (SELECT sum(exp(({a} + r.range) * ln({x}) "
            f"- {x} - lgamma({a} + r.range + 1))) FROM range(0, 5000) r)) END)")


def _beta_i_sql(x: str, a: str, b: str) -> str:
    """Regularised incomplete beta I_x(a, b) by a series in (1 - x) (5000 terms)."""
    return (f"(CASE WHEN {x} >= 1 THEN 1.0 ELSE greatest(0.0, 1 - (SELECT sum(exp({a} * ln({x}) "
            f"+ ({b} + r.range) * ln(1 - {x}) + lgamma({a} + {b} + r.range) - lgamma({a}) "
            f"- lgamma({b} + r.range + 1))) FROM range(0, 5000) r)) END)")


_VIEW_SQL = """v AS (SELECT Province, ZipCode, Gender,
    CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS c,
    CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END AS amt,
    CASE WHEN isnan(TotalPremium) OR isnan(TotalClaims) THEN NULL ELSE TotalPremium - TotalClaims END AS mg
  FROM policies)"""

_PAIR_SQL = """z AS (SELECT ZipCode, CASE WHEN row_number() OVER (ORDER BY count(*) DESC, ZipCode) = 1
                            THEN 'A' ELSE 'B' END AS grp
      FROM policies WHERE ZipCode IS NOT NULL GROUP BY ZipCode ORDER BY count(*) DESC, ZipCode LIMIT 2)"""


def _chi_sql(name: str, source: str, g: str) -> str:
    """Chi-squared statistic and p-value of (g, c) over the rows of ``source``."""
    return f"""{name}_k AS (SELECT {g} AS g, c AS o FROM {source} WHERE {g} IS NOT NULL AND c IS NOT NULL),
{name}_o AS (SELECT g, o, count(*) AS n FROM {name}_k GROUP BY g, o),
{name}_f AS (SELECT a.g, b.o, coalesce(x.n, 0)::DOUBLE AS n
  FROM (SELECT DISTINCT g FROM {name}_k) a CROSS JOIN (SELECT DISTINCT o FROM {name}_k) b
  LEFT JOIN {name}_o x ON x.g = a.g AND x.o = b.o),
{name}_e AS (SELECT n, sum(n) OVER (PARTITION BY g) * sum(n) OVER (PARTITION BY o) / sum(n) OVER () AS e,
  (count(DISTINCT g) OVER () - 1) * (count(DISTINCT o) OVER () - 1) AS dof,
  count(DISTINCT g) OVER () AS groups FROM {name}_f),
{name}_s AS (SELECT any_value(dof)::BIGINT AS DoF, any_value(groups)::BIGINT AS Groups,
  CASE WHEN any_value(dof) = 0 THEN 0.0
       WHEN any_value(dof) = 1 THEN sum(pow(greatest(abs(n - e) - 0.5, 0), 2) / e)
       ELSE sum(pow(n - e, 2) / e) END AS Chi2 FROM {name}_e),
{name} AS (SELECT Groups, Chi2, DoF, CASE WHEN DoF = 0 THEN 1.0 ELSE {_gamma_q_sql('DoF / 2.0', 'Chi2 / 2.0')} END
  AS PValue FROM {name}_s)"""


def _welch_sql(name: str, source: str, val: str, grp: str, a: str, b: str) -> str:
    return f"""{name}_m AS (SELECT
    count({val}) FILTER (WHERE {grp} = '{a}') AS na, avg({val}) FILTER (WHERE {grp} = '{a}') AS ma,
    var_samp({val}) FILTER (WHERE {grp} = '{a}') AS va,
    count({val}) FILTER (WHERE {grp} = '{b}') AS nb, avg({val}) FILTER (WHERE {grp} = '{b}') AS mb,
    var_samp({val}) FILTER (WHERE {grp} = '{b}') AS vb FROM {source}),
{name}_t AS (SELECT *, CASE WHEN na >= 2 AND nb >= 2 AND (va > 0 OR vb > 0)
      THEN (ma - mb) / sqrt(va / na + vb / nb) END AS t,
    CASE WHEN na >= 2 AND nb >= 2 AND (va > 0 OR vb > 0)
      THEN pow(va / na + vb / nb, 2) / (pow(va / na, 2) / (na - 1) + pow(vb / nb, 2) / (nb - 1)) END AS df
  FROM {name}_m),
{name} AS (SELECT t AS TStat, df AS DoF,
    CASE WHEN t IS NOT NULL THEN {_beta_i_sql('df / (df + t * t)', 'df / 2.0', '0.5')} END AS PValue,
    ma AS MeanA, mb AS MeanB, na AS NA, nb AS NB FROM {name}_t)"""


def _decision(p: str) -> str:
    return f"CASE WHEN {p} < 0.05 THEN 'Reject H0' ELSE 'Fail to Reject H0' END"


CHI_SQUARED_TEST_SQL = ("WITH " + _VIEW_SQL + ",\n" + _chi_sql("pc", "v", "Province")
                        + f"\nSELECT Chi2, DoF, PValue, {_decision('PValue')} AS Decision FROM pc")

_PAIR_CLAIMANTS = "pr AS (SELECT v.*, z.grp FROM v JOIN z ON v.ZipCode = z.ZipCode WHERE v.c)"

WELCH_T_TEST_SQL = ("WITH " + _VIEW_SQL + ",\n" + _PAIR_SQL + ",\n" + _PAIR_CLAIMANTS + ",\n"
                    + _welch_sql("w", "pr", "amt", "grp", "A", "B")
                    + f"\nSELECT TStat, DoF, PValue, MeanA, MeanB, NA, NB, {_decision('PValue')} "
                      "AS Decision FROM w")

STUDENT_T_TEST_SQL = ("WITH " + _VIEW_SQL + ",\n" + _PAIR_SQL + ",\n" + _PAIR_CLAIMANTS + """,
m AS (SELECT count(amt) FILTER (WHERE grp = 'A') AS na, avg(amt) FILTER (WHERE grp = 'A') AS ma,
    var_samp(amt) FILTER (WHERE grp = 'A') AS va, count(amt) FILTER (WHERE grp = 'B') AS nb,
    avg(amt) FILTER (WHERE grp = 'B') AS mb, var_samp(amt) FILTER (WHERE grp = 'B') AS vb FROM pr),
s AS (SELECT *, (na + nb - 2)::DOUBLE AS df,
    ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) AS sp2 FROM m),
t AS (SELECT *, CASE WHEN df >= 1 AND sp2 > 0 THEN (ma - mb) / sqrt(sp2 * (1.0 / na + 1.0 / nb)) END AS t
      FROM s)
SELECT t AS TStat, df AS DoF,
  CASE WHEN t IS NOT NULL THEN """ + _beta_i_sql("df / (df + t * t)", "df / 2.0", "0.5") + """ END AS PValue,
  ma AS MeanA, mb AS MeanB, na AS NA, nb AS NB,
  CASE WHEN t IS NOT NULL AND """ + _beta_i_sql("df / (df + t * t)", "df / 2.0", "0.5") + """ < 0.05
       THEN 'Reject H0' ELSE 'Fail to Reject H0' END AS Decision
FROM t""")


def _anova_sql(min_size: int) -> str:
    return """g AS (SELECT Province::VARCHAR AS GroupValue, count(*) AS N, avg(amt) AS Mean,
                    var_samp(amt) AS Var FROM v WHERE c AND Province IS NOT NULL AND amt IS NOT NULL
                    GROUP BY Province),
tt AS (SELECT count(*) AS k, sum(N) AS nt, sum(N * Mean) / sum(N) AS m FROM g WHERE N >= """ + str(min_size) + """),
pp AS (SELECT sum(N * pow(Mean - m, 2)) AS ssb, sum((N - 1) * coalesce(Var, 0)) AS ssw,
              any_value(k) AS k, any_value(nt) AS nt FROM g, tt WHERE N >= """ + str(min_size) + """),
ft AS (SELECT CASE WHEN k - 1 >= 1 AND nt - k >= 1 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nt - k)) END AS FStat,
              (k - 1)::BIGINT AS DF1, (nt - k)::BIGINT AS DF2 FROM pp),
fp AS (SELECT *, CASE WHEN FStat IS NOT NULL THEN """ + _beta_i_sql(
        "DF2 / (DF2 + DF1 * FStat)", "DF2 / 2.0", "DF1 / 2.0") + """ END AS PValue FROM ft)"""


ANOVA_TEST_SQL = ("WITH " + _VIEW_SQL + ",\n" + _anova_sql(2) + """
SELECT GroupValue, N, Mean, N >= 2 AS InTest, FStat, DF1, DF2, PValue,
  CASE WHEN PValue < 0.05 THEN 'Reject H0' ELSE 'Fail to Reject H0' END AS Decision FROM g, fp""")


SEGMENT_CHI_SQUARED_SCAN_SQL = ("WITH " + _VIEW_SQL.replace(
    "SELECT Province, ZipCode, Gender,",
    "SELECT Province, ZipCode, Gender, VehicleType, CoverType, AutoMake,") + ",\n"
    + ",\n".join(_chi_sql(f"c{i}", "v", c) for i, c in enumerate(SEGMENT_COLUMNS)) + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS ColumnName, Groups, Chi2, DoF, PValue, coalesce(PValue < 0.05, FALSE) AS Reject "
        f"FROM c{i}" for i, c in enumerate(SEGMENT_COLUMNS)))


RISK_HYPOTHESIS_SUITE_SQL = ("WITH " + _VIEW_SQL + ",\n" + _PAIR_SQL + """,
pa AS (SELECT v.*, z.grp FROM v JOIN z ON v.ZipCode = z.ZipCode),
pcl AS (SELECT * FROM pa WHERE c),
gv AS (SELECT *, CASE WHEN Gender IN ('Female', 'F', 'female') THEN 'Female' ELSE 'Male' END AS gn
       FROM v WHERE Gender IN ('Female', 'F', 'female', 'Male', 'M', 'male')),
gcl AS (SELECT * FROM gv WHERE c),
""" + _chi_sql("h1", "v", "Province") + ",\n" + _anova_sql(1) + ",\n"
    + _chi_sql("h3", "pa", "grp") + ",\n" + _welch_sql("h4", "pcl", "amt", "grp", "A", "B") + ",\n"
    + _welch_sql("h5", "pa", "mg", "grp", "A", "B") + ",\n" + _chi_sql("h6", "gv", "gn") + ",\n"
    + _welch_sql("h7", "gcl", "amt", "gn", "Female", "Male") + """,
res AS (
  SELECT 'province_frequency' AS Hypothesis, 'chi2' AS Test, Chi2 AS Statistic, DoF::DOUBLE AS DF1,
         NULL::DOUBLE AS DF2, PValue FROM h1
  UNION ALL SELECT 'province_severity', 'anova', FStat, DF1::DOUBLE, DF2::DOUBLE, PValue FROM fp
  UNION ALL SELECT 'zip_frequency', 'chi2', Chi2, DoF::DOUBLE, NULL, PValue FROM h3
  UNION ALL SELECT 'zip_severity', 'welch', TStat, DoF, NULL, PValue FROM h4
  UNION ALL SELECT 'zip_margin', 'welch', TStat, DoF, NULL, PValue FROM h5
  UNION ALL SELECT 'gender_frequency', 'chi2', Chi2, DoF::DOUBLE, NULL, PValue FROM h6
  UNION ALL SELECT 'gender_severity', 'welch', TStat, DoF, NULL, PValue FROM h7)
SELECT *, coalesce(PValue < 0.05, FALSE) AS Reject FROM res""")
