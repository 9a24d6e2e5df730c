"""Profiling reports over the ``policies`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import cleaning, missing, profiling, ranking
from riskfold.schema import OUTLIER_COLUMNS, PROFILED_NUMERIC, SEGMENT_COLUMNS
from riskfold.sources.tables import read_policies

# Columns of the correlation report, in report order.
CORRELATION_COLUMNS = PROFILED_NUMERIC[:7] + [
    "TotalPremium", "TotalClaims", "CustomValueEstimate", "LossRatio", "Margin"]

# Policy columns in stored order with their SQL types, for the SQL statements.
_POLICY_TYPES = [
    ("CustomerID", "string"), ("Age", "double"), ("Gender", "string"), ("Province", "string"),
    ("VehicleType", "string"), ("AnnualIncome", "double"), ("RiskScore", "bigint"),
    ("AnnualPremium", "double"), ("Deductible", "double"), ("NCD", "bigint"),
    ("PastClaims", "bigint"), ("Claimed", "string"), ("ClaimAmount", "double"),
    ("TotalPremium", "double"), ("TotalClaims", "double"), ("CoverType", "string"),
    ("AutoMake", "string"), ("VehicleModel", "string"), ("CustomValueEstimate", "double"),
    ("ZipCode", "bigint"), ("TransactionDate", "string"), ("SourceFile", "string"),
    ("ReceivedAt", "timestamp"),
]


def _present_sql(c: str, t: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if t == "double" else f"({c} IS NOT NULL)"


def _num_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count, and per column its type and present values."""
    return profiling.table_overview(read_policies(spark, tables_dir))


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, {i + 1}::INT AS Position, '{t}' AS DataType, "
    f"count(*) FILTER (WHERE {_present_sql(c, t)}) AS NonNull, count(*) AS RowCount, "
    f"{len(_POLICY_TYPES)}::INT AS ColumnCount FROM policies"
    for i, (c, t) in enumerate(_POLICY_TYPES))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first policy rows by id and arrival, all columns as stored."""
    return profiling.preview(read_policies(spark, tables_dir), n)


TABLE_PREVIEW_SQL = "SELECT * FROM policies ORDER BY CustomerID, ReceivedAt LIMIT 5"


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, exact distinct present values and the first value."""
    return profiling.column_profile(read_policies(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile with sketched distinct counts (about 1% error, exact up to 16,384)."""
    return profiling.column_profile(read_policies(spark, tables_dir), sketch_size=14)


def _text_sql(c: str, t: str) -> str:
    if t == "double":
        return (f"CASE WHEN abs({c}) < 1e15 AND {c} = floor({c}) "
                f"THEN printf('%.1f', {c}) ELSE {c}::VARCHAR END")
    if t == "timestamp":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
    return f"{c}::VARCHAR"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, '{t}' AS DataType, "
    f"count(DISTINCT {c}) FILTER (WHERE {_present_sql(c, t)}) AS DistinctCount, "
    f"coalesce(arg_min({_text_sql(c, t)}, {{'a': CustomerID, 'b': ReceivedAt}}) "
    f"FILTER (WHERE {_present_sql(c, t)}), 'NaN') AS FirstValue FROM policies"
    for c, t in _POLICY_TYPES)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of the numeric columns with exact percentiles."""
    return profiling.numeric_summary(read_policies(spark, tables_dir), PROFILED_NUMERIC)


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics with bounded-memory percentiles (rank error < 0.1%)."""
    return profiling.numeric_summary(read_policies(spark, tables_dir), PROFILED_NUMERIC,
                                     sketch_size=20000)


def _summary_sql(c: str) -> str:
    return f"""SELECT '{c}' AS ColumnName, n AS Count, mu AS Mean,
  CASE WHEN n >= 2 THEN sd END AS Std, mn AS Min, p25 AS P25, p50 AS P50, p75 AS P75,
  p95 AS P95, mx AS Max,
  CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0
       ELSE (m3 / pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS Skewness,
  CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0
       ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS Kurtosis
FROM (SELECT count(x) AS n, avg(x) AS mu, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
             quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95
      FROM (SELECT {_num_sql(c)} AS x FROM policies)) s,
     (SELECT avg(pow(x - mu2, 2)) AS m2, avg(pow(x - mu2, 3)) AS m3, avg(pow(x - mu2, 4)) AS m4
      FROM (SELECT {_num_sql(c)} AS x FROM policies),
           (SELECT avg({_num_sql(c)}) AS mu2 FROM policies) WHERE x IS NOT NULL) m"""


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_sql(c) for c in PROFILED_NUMERIC)


def categorical_top_values(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most frequent values per segment column, null counted as a value."""
    return profiling.categorical_top_values(read_policies(spark, tables_dir), SEGMENT_COLUMNS, n)


CATEGORICAL_TOP_VALUES_SQL = """
WITH c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, {c} AS Value, count(*) AS Rows FROM policies GROUP BY {c}"
    for c in SEGMENT_COLUMNS) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY ColumnName
                                   ORDER BY Rows DESC, Value ASC NULLS LAST)::INT AS Rank FROM c)
SELECT ColumnName, Value, Rows, Rank FROM r WHERE Rank <= 10
"""


def numeric_histograms(spark: SparkSession, tables_dir: str, log_scale: bool = False) -> DataFrame:
    """Forty-bin histograms of the numeric columns."""
    return profiling.numeric_histograms(read_policies(spark, tables_dir), PROFILED_NUMERIC,
                                        40, log_scale)


def _hist_sql(value_sql: str, label: str, bins: int) -> str:
    return f"""SELECT '{label}' AS ColumnName, b.Bin, r.lo + (b.Bin - 1) * (r.hi - r.lo) / {bins} AS BinLow,
  r.lo + b.Bin * (r.hi - r.lo) / {bins} AS BinHigh, count(v.x) AS Rows
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM (SELECT {value_sql} AS x FROM policies) WHERE x IS NOT NULL HAVING count(x) > 0) r
CROSS JOIN (SELECT range::INT AS Bin FROM range(1, {bins + 1})) b
LEFT JOIN (SELECT {value_sql} AS x FROM policies) v
  ON v.x IS NOT NULL AND least(greatest(floor((v.x - r.lo) / ((r.hi - r.lo) / {bins}))::INT + 1, 1), {bins}) = b.Bin
GROUP BY ALL"""


NUMERIC_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    _hist_sql(_num_sql(c), c, 40) for c in PROFILED_NUMERIC)


def margin_histogram_zip_pair(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin margin histograms of the two busiest zip codes, each on its own range."""
    policies = read_policies(spark, tables_dir)
    pair = ranking.ab_pair(policies, "ZipCode").select("ZipCode")
    rows = (policies.join(F.broadcast(pair), "ZipCode", "left_semi")
            .select("ZipCode", cleaning.margin_no_nan().alias("Margin")))
    return profiling.grouped_histogram(rows, "Margin", ["ZipCode"], bins)


MARGIN_HISTOGRAM_ZIP_PAIR_SQL = """
WITH z AS (SELECT ZipCode FROM policies WHERE ZipCode IS NOT NULL GROUP BY ZipCode
           ORDER BY count(*) DESC, ZipCode LIMIT 2),
v AS (SELECT p.ZipCode, CASE WHEN isnan(TotalPremium) OR isnan(TotalClaims) THEN NULL
                             ELSE TotalPremium - TotalClaims END AS x
      FROM policies p JOIN z ON p.ZipCode = z.ZipCode),
r AS (SELECT ZipCode, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v WHERE x IS NOT NULL GROUP BY ZipCode)
SELECT r.ZipCode, b.Bin, r.lo + (b.Bin - 1) * (r.hi - r.lo) / 50 AS BinLow,
       r.lo + b.Bin * (r.hi - r.lo) / 50 AS BinHigh, count(v.x) AS Rows
FROM r CROSS JOIN (SELECT range::INT AS Bin FROM range(1, 51)) b
LEFT JOIN v ON v.ZipCode = r.ZipCode AND v.x IS NOT NULL
  AND least(greatest(floor((v.x - r.lo) / ((r.hi - r.lo) / 50))::INT + 1, 1), 50) = b.Bin
GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric and derived loss columns."""
    policies = read_policies(spark, tables_dir)
    return profiling.correlation_matrix(cleaning.with_loss_features(policies).withColumn(
        "Margin", cleaning.margin_no_nan()), CORRELATION_COLUMNS)


def _corr_source_sql() -> str:
    cols = ", ".join(f"{_num_sql(c)} AS {c}" for c in CORRELATION_COLUMNS[:10])
    return f"""(SELECT *, CASE WHEN TotalPremium > 0 THEN TotalClaims / TotalPremium END AS LossRatio,
        TotalPremium - TotalClaims AS Margin FROM (SELECT {cols} FROM policies))"""


CORRELATION_MATRIX_SQL = "WITH v AS " + _corr_source_sql() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS ColumnA, '{b}' AS ColumnB, regr_count({b}, {a}) AS Rows, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS R FROM v"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])


def box_stats(spark: SparkSession, tables_dir: str, log_scale: bool = True) -> DataFrame:
    """Box-plot figures of the heavy-tailed columns, log-scaled where possible."""
    return profiling.box_stats(read_policies(spark, tables_dir), OUTLIER_COLUMNS, log_scale)


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS ColumnName, lg AS Logged, q1 AS Q1, md AS Median, q3 AS Q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS LowWhisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS HighWhisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS Outliers
FROM (SELECT CASE WHEN lg THEN ln(1 + r) ELSE r END AS x, lg FROM
        (SELECT {_num_sql(c)} AS r FROM policies),
        (SELECT min({_num_sql(c)}) >= 0 AS lg FROM policies) WHERE r IS NOT NULL) v,
     (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS md, quantile_cont(x, 0.75) AS q3
      FROM (SELECT CASE WHEN lg THEN ln(1 + r) ELSE r END AS x FROM
        (SELECT {_num_sql(c)} AS r FROM policies),
        (SELECT min({_num_sql(c)}) >= 0 AS lg FROM policies) WHERE r IS NOT NULL)) q
GROUP BY lg, q1, md, q3"""


BOX_STATS_SQL = "\nUNION ALL\n".join(_box_sql(c) for c in OUTLIER_COLUMNS)


def claim_box_stats_by_segment(spark: SparkSession, tables_dir: str,
                               by: str = "Province") -> DataFrame:
    """Box-plot figures of claimants' claim amounts per segment value."""
    view = cleaning.analysis_view(read_policies(spark, tables_dir))
    rows = (view.filter(F.col("Claimed") & F.col("ClaimAmount").isNotNull() & F.col(by).isNotNull())
            .select(F.col(by).cast("string").alias("Segment"), "ClaimAmount"))
    return profiling.grouped_box_stats(rows, "Segment", "ClaimAmount")


CLAIM_BOX_STATS_BY_SEGMENT_SQL = """
WITH v AS (SELECT Province AS Segment, CASE WHEN isnan(ClaimAmount) THEN NULL ELSE ClaimAmount END AS x
           FROM policies WHERE lower(trim(Claimed)) = 'true' AND Province IS NOT NULL),
k AS (SELECT * FROM v WHERE x IS NOT NULL),
q AS (SELECT Segment, count(*) AS N, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS md,
             quantile_cont(x, 0.75) AS q3 FROM k GROUP BY Segment)
SELECT q.Segment, N, q1 AS Q1, md AS Median, q3 AS Q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS LowWhisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS HighWhisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS Outliers
FROM k JOIN q ON k.Segment = q.Segment GROUP BY q.Segment, N, q1, md, q3
"""


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR fences and outlier counts of the heavy-tailed columns."""
    return profiling.iqr_outliers(read_policies(spark, tables_dir), OUTLIER_COLUMNS)


def _iqr_sql(c: str) -> str:
    return f"""SELECT '{c}' AS ColumnName, q1 AS Q1, q3 AS Q3, q1 - 1.5 * (q3 - q1) AS LowerFence,
  q3 + 1.5 * (q3 - q1) AS UpperFence,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS Outliers,
  round_even(100.0 * count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))
             / count(*), 2) AS OutlierPct
FROM (SELECT {_num_sql(c)} AS x FROM policies),
     (SELECT quantile_cont({_num_sql(c)}, 0.25) AS q1, quantile_cont({_num_sql(c)}, 0.75) AS q3
      FROM policies)
GROUP BY q1, q3"""


IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(_iqr_sql(c) for c in OUTLIER_COLUMNS)


def missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and share per column with gaps."""
    return missing.missing_summary(read_policies(spark, tables_dir))


MISSING_SUMMARY_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, count(*) FILTER (WHERE NOT {_present_sql(c, t)}) AS MissingCount, "
    f"round_even(100.0 * count(*) FILTER (WHERE NOT {_present_sql(c, t)}) / count(*), 2) AS MissingPct "
    f"FROM policies" for c, t in _POLICY_TYPES) + ") WHERE MissingCount > 0"


def missing_profile(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Columns whose missing share exceeds a threshold, flagged above 50%."""
    return missing.missing_profile(read_policies(spark, tables_dir), threshold)


MISSING_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ColumnName, 100.0 * count(*) FILTER (WHERE NOT {_present_sql(c, t)}) / count(*) "
    f"AS MissingPct, 100.0 * count(*) FILTER (WHERE NOT {_present_sql(c, t)}) / count(*) > 50 AS Over50 "
    f"FROM policies" for c, t in _POLICY_TYPES) + ") WHERE MissingPct > 0"


def missing_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-or-fill decision and fill value per column with gaps (exact medians)."""
    return missing.fill_values(read_policies(spark, tables_dir))


def approx_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-or-fill decisions with bounded-memory medians (rank error < 0.1%)."""
    return missing.fill_values(read_policies(spark, tables_dir), sketch_size=20000)


def _fill_sql(c: str, t: str) -> str:
    pct = f"round_even(100.0 * count(*) FILTER (WHERE NOT {_present_sql(c, t)}) / count(*), 2)"
    if t in ("double", "bigint"):
        num = f"quantile_cont({_num_sql(c)}, 0.5)"
        txt = "NULL::VARCHAR"
    else:
        num = "NULL::DOUBLE"
        txt = (f"(SELECT {c}::VARCHAR FROM policies WHERE {c} IS NOT NULL GROUP BY {c} "
               f"ORDER BY count(*) DESC, {c}::VARCHAR LIMIT 1)")
    return (f"SELECT '{c}' AS ColumnName, {pct} AS MissingPct, "
            f"CASE WHEN {pct} > 50 THEN 'drop' ELSE 'fill' END AS Action, "
            f"CASE WHEN {pct} > 50 THEN NULL ELSE {num} END AS FillNumber, "
            f"CASE WHEN {pct} > 50 THEN NULL ELSE {txt} END AS FillText, "
            f"count(*) FILTER (WHERE NOT {_present_sql(c, t)}) AS _m FROM policies")


MISSING_FILL_VALUES_SQL = ("SELECT ColumnName, MissingPct, Action, FillNumber, FillText FROM ("
                           + "\nUNION ALL\n".join(_fill_sql(c, t) for c, t in _POLICY_TYPES)
                           + ") WHERE _m > 0")
