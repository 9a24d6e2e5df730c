"""Small hand-built inputs with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators import (
    cleaning, hypothesis, missing, portfolio, pricing, profiling, ranking)

T0 = dt.datetime(2025, 1, 1, 6, 0, 0)


def test_student_t_with_a_group_of_one(spark):
    rows = spark.createDataFrame([("A", 5.0), ("B", 1.0), ("B", 2.0), ("B", 3.0)], "g string, x double")
    got = hypothesis.student_from_moments(hypothesis.two_group_moments(rows, "x", "g", "A", "B")).first()
    # Pooled variance (2 x 1) / 2 = 1, so t = (5 - 2) / sqrt(1 + 1/3).
    assert (got["TStat"], got["DoF"]) == (pytest.approx(3 / math.sqrt(4 / 3)), 2.0)
    alone = rows.where("g = 'B'")
    assert hypothesis.student_from_moments(hypothesis.two_group_moments(alone, "x", "g", "A", "B")).first()["TStat"] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Africa/Cairo"])
def test_timestamps_do_not_depend_on_the_time_zone(spark, zone):
    from riskfold.functions.parsing import parse_timestamp
    # Times that clocks skip in New York and Cairo.
    texts = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-04-26",), ("2024-02-30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in texts.select(parse_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 4, 26), None]


def test_zero_filled_counts_have_no_label_limit(spark):
    rows = spark.range(12_000).selectExpr("IF(id < 3, 'x', 'y') AS a", "CAST(id AS STRING) AS b")
    got = portfolio.zero_filled_counts(rows, "a", "b")
    assert got.count() == 24_000 and got.where("Count = 1").count() == 12_000


def test_feed_typing_rejects_separators_suffixes_and_impossible_dates(spark):
    # Made-up upload text fields.
    texts = ["12", "NA", "NaN", "1,000", "1d", " 7 ", "3.500e+01", "", "unknown"]
    df = spark.createDataFrame([(t,) for t in texts], "Age string")
    from riskfold.functions.parsing import null_if_missing, parse_number, parse_timestamp, parse_bool
    got = [r[0] for r in df.select(parse_number(null_if_missing(F.col("Age")))).collect()]
    assert got == [12.0, None, None, None, None, 7.0, 35.0, None, None]
    dates = spark.createDataFrame([("2024-13-01",), ("2024-04-31",), ("2024-02-29",),
                                   ("2024-02-03T09:30:00",), ("21/10/2024",)], "d string")
    parsed = [r[0] for r in dates.select(parse_timestamp(F.col("d"), allow_t=True)).collect()]
    assert parsed == [None, None, dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 3, 9, 30), None]
    flags = spark.createDataFrame([(" TRUE",), ("false",), ("1",), ("Y",), (None,)], "c string")
    assert [r[0] for r in flags.select(parse_bool(F.col("c"))).collect()] == [True, False, None, None, None]


def test_fill_values_median_interpolates_and_mode_prefers_smallest(spark):
    df = spark.createDataFrame([(1.0, "b", None, None), (2.0, "a", 1.0, None), (3.0, "b", None, None),
                                (10.0, "a", 2.0, None), (None, None, None, 5.0)],
                               "x double, s string, half double, sparse double")
    plan = {r["ColumnName"]: r for r in missing.fill_values(df).collect()}
    assert plan["x"]["FillNumber"] == 2.5
    assert plan["s"]["FillText"] == "a"
    assert plan["sparse"]["Action"] == "drop"
    filled = missing.handle_missing(df)
    assert "sparse" not in filled.columns


def test_fill_keeps_a_half_empty_column(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "h double")
    plan = missing.fill_values(df).first()
    assert plan["MissingPct"] == 50.0 and plan["Action"] == "fill" and plan["FillNumber"] == 1.0


def test_chi_squared_uses_yates_for_one_degree_of_freedom(spark):
    cells = spark.createDataFrame([("g1", False, 10), ("g1", True, 20), ("g2", False, 30), ("g2", True, 25)],
                                  "g string, o boolean, n long")
    r = hypothesis.chi_squared_from_counts(cells).first()
    assert r["DoF"] == 1
    assert r["Chi2"] == pytest.approx(2.706155, abs=1e-6)
    assert r["PValue"] == pytest.approx(0.099962, abs=1e-6)


def test_one_value_group_is_left_out_of_f_but_kept_in_means(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", 7.0), ("c", 100.0)],
                               "g string, v double")
    rows = {r["GroupValue"]: r for r in hypothesis.anova_test(df, "g", "v").collect()}
    assert rows["c"]["InTest"] is False and rows["c"]["Mean"] == 100.0
    assert rows["a"]["DF1"] == 1 and rows["a"]["DF2"] == 3
    # Two groups: F equals the square of the pooled t statistic.
    m = hypothesis.two_group_moments(df, "v", "g", "a", "b")
    t = hypothesis.student_from_moments(m).first()["TStat"]
    assert rows["a"]["FStat"] == pytest.approx(t * t)


def test_welch_matches_a_direct_computation(spark):
    a = [1.0, 2.0, 4.0, 8.0]
    b = [3.0, 3.5, 9.0]
    df = spark.createDataFrame([("A", x) for x in a] + [("B", x) for x in b], "g string, v double")
    r = hypothesis.welch_from_moments(hypothesis.two_group_moments(df, "v", "g", "A", "B")).first()
    import statistics as st
    ua, ub = st.variance(a) / len(a), st.variance(b) / len(b)
    assert r["TStat"] == pytest.approx((st.mean(a) - st.mean(b)) / math.sqrt(ua + ub))
    nu = (ua + ub) ** 2 / (ua ** 2 / 3 + ub ** 2 / 2)
    assert r["DoF"] == pytest.approx(nu)
    assert 0 < r["PValue"] <= 1


def test_premium_of_probability_and_severity(spark):
    s = spark.createDataFrame([
        (1, "run", "claim_boosted", "c1", T0, 0.2, 0, None),
        (2, "run", "severity_boosted", "c1", T0, None, None, 10000.0),
    ], "ScoreID long, RunID string, ModelName string, CustomerID string, ScoredAt timestamp_ntz, "
       "ProbClaim double, PredClaimed long, PredSeverity double")
    assert pricing.pricing_table(s).first()["ModelPremium"] == pytest.approx(2300.0)


def test_adjusted_moments_and_constant_columns(spark):
    df = spark.createDataFrame([(x, 3.0) for x in (1.0, 2.0, 4.0, 8.0, 30.0)], "x double, k double")
    rows = {r["ColumnName"]: r for r in profiling.numeric_summary(df, ["x", "k"]).collect()}
    assert rows["x"]["Skewness"] == pytest.approx(1.9759, abs=1e-4)
    assert rows["x"]["Kurtosis"] == pytest.approx(3.9860, abs=1e-4)
    assert rows["x"]["P95"] == pytest.approx(25.6)
    assert rows["k"]["Skewness"] == 0.0 and rows["k"]["Kurtosis"] == 0.0
    corr = profiling.correlation_matrix(df, ["x", "k"]).first()
    assert corr["R"] is None and corr["Rows"] == 5
    hist = profiling.numeric_histograms(df, ["k"], bins=40).orderBy("Bin").collect()
    assert hist[0]["BinLow"] == 2.5 and hist[-1]["BinHigh"] == 3.5
    assert sum(r["Rows"] for r in hist) == 5


def test_only_makes_with_enough_claims_are_ranked(spark):
    rows = [(f"P{i}", "Few", 100.0) for i in range(4)] + [(f"Q{i}", "Many", 50.0) for i in range(5)]
    df = spark.createDataFrame(rows, "CustomerID string, AutoMake string, TotalClaims double")
    top = ranking.top_makes(df).collect()
    assert [r["AutoMake"] for r in top] == ["Many"] and top[0]["Rank"] == 1


def test_empty_months_are_omitted_and_zero_premium_claims_are_infinite(spark):
    df = spark.createDataFrame([("2024-01-10", 100.0, 50.0), ("2024-03-05", 0.0, 10.0),
                                ("2024-04-01", 0.0, 0.0), ("bad", 5.0, 5.0)],
                               "TransactionDate string, TotalPremium double, TotalClaims double")
    got = {r["MonthEnd"]: r["LossRatio"] for r in portfolio.monthly_trend(df).collect()}
    assert got == {dt.date(2024, 1, 31): 0.5, dt.date(2024, 3, 31): float("inf")}


def test_null_keys_are_dropped_except_in_top_values(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), (None, 1.0, 2.0), (None, 1.0, 0.0)],
                               "Province string, TotalPremium double, TotalClaims double")
    assert [r["Segment"] for r in portfolio.loss_ratio_breakdown(df).collect()] == ["a"]
    top = profiling.categorical_top_values(df, ["Province"]).orderBy("Rank").collect()
    assert [(r["Value"], r["Rows"]) for r in top] == [(None, 2), ("a", 1)]


def test_correlation_is_null_when_constant_on_the_pairs_rows(spark):
    # y varies overall but is constant where x is present.
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (3.0, 5.0, 2.5),
                                (None, 9.0, 4.0), (None, 1.0, 5.0)], "x double, y double, z double")
    got = {(r["ColumnA"], r["ColumnB"]): (r["Rows"], r["R"])
           for r in profiling.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got[("x", "y")] == (3, None)
    assert got[("x", "z")][0] == 3 and got[("x", "z")][1] == pytest.approx(0.98198050606, abs=1e-9)
    import numpy as np
    assert got[("y", "z")][1] == pytest.approx(np.corrcoef([5, 5, 5, 9, 1], [1, 2, 2.5, 4, 5])[0, 1])


def test_align_features_adds_missing_and_drops_extra(spark):
    from riskfold.operators.features import align_features
    df = spark.createDataFrame([("A", 1.0, 7, "x")], "CustomerID string, b double, a long, extra string")
    out = align_features(df, ["a", "b", "c"])
    assert out.columns == ["CustomerID", "a", "b", "c"]
    assert tuple(out.first()) == ("A", 7.0, 1.0, 0.0)


def test_summary_formats_statistics(spark):
    res = spark.createDataFrame([("h", "chi2", 18.2576941, 4.0, None, 0.0010985, True),
                                 ("w", "welch", -0.2321, 203.9, None, 0.8166, False)],
                                "Hypothesis string, Test string, Statistic double, DF1 double, "
                                "DF2 double, PValue double, Reject boolean")
    rows = {r["Hypothesis"]: r for r in hypothesis.format_summary(res).collect()}
    assert rows["h"]["Statistic"] == "χ² = 18.2577" and rows["h"]["p-value"] == "1.0985e-03"
    assert rows["h"]["Decision"] == "Reject H0" and rows["w"]["Statistic"] == "t = -0.2321"


def test_chi_squared_with_one_outcome_has_no_degrees_of_freedom(spark):
    cells = spark.createDataFrame([("g1", False, 10), ("g2", False, 30)], "g string, o boolean, n long")
    r = hypothesis.chi_squared_from_counts(cells).first()
    assert (r["DoF"], r["Chi2"], r["PValue"], r["Decision"]) == (0, 0.0, 1.0, "Fail to Reject H0")


def test_scatter_points_keep_the_first_twelve_provinces_by_smallest_id(spark):
    # Thirteen made-up provinces; P13 has the largest smallest id and is left out.
    rows = [(f"ID{i:03d}", f"P{i:02d}", 100.0, 10.0) for i in range(1, 14)]
    rows += [("ID000", "P05", 50.0, 0.0), ("ID900", "P13", 0.0, 5.0)]
    df = spark.createDataFrame(rows, "CustomerID string, Province string, TotalPremium double, "
                                     "TotalClaims double")
    got = cleaning.premium_claims_log_points(df).collect()
    assert sorted({r["Province"] for r in got}) == [f"P{i:02d}" for i in range(1, 13)]
    assert len(got) == 13
    assert {r["CustomerID"]: r["LogPremium"] for r in got}["ID000"] == pytest.approx(math.log1p(50.0))


def test_gender_labels_are_matched_exactly(spark):
    labels = ["Female", "F", "female", "Male", "M", "male", " Female", "f", "MALE", "Not specified", None]
    df = spark.createDataFrame([(f"C{i}", T0, g) for i, g in enumerate(labels)],
                               "CustomerID string, ReceivedAt timestamp_ntz, Gender string")
    got = {r["GenderRaw"]: r["Gender"] for r in cleaning.gender_normalised(df).collect()}
    assert got == {"Female": "Female", "F": "Female", "female": "Female",
                   "Male": "Male", "M": "Male", "male": "Male"}


def test_missing_profile_threshold(spark):
    rows = [(None if i < 10 else 1.0, None if i < 3 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "ten double, three double")
    got = {r["ColumnName"]: (r["MissingPct"], r["Over50"]) for r in missing.missing_profile(df, 5.0).collect()}
    assert got == {"ten": (10.0, False)}
    assert missing.missing_profile(df, 10.0).count() == 0


def test_log_histograms_only_for_non_negative_columns(spark):
    df = spark.createDataFrame([(0.0, -1.0), (9.0, 3.0), (99.0, 5.0)], "pos double, neg double")
    rows = profiling.numeric_histograms(df, ["pos", "neg"], bins=4, log_scale=True).collect()
    pos = sorted((r["Bin"], r["BinLow"], r["Rows"]) for r in rows if r["ColumnName"] == "pos")
    neg = sorted((r["Bin"], r["BinLow"], r["Rows"]) for r in rows if r["ColumnName"] == "neg")
    assert pos[0][1] == 0.0 and pos[-1][2] == 1           # ln(1 + 99) lands in the last bin
    assert [p[2] for p in pos] == [1, 0, 1, 1]             # ln 1 = 0, ln 10 = 2.30, ln 100 = 4.61
    assert neg[0][1] == -1.0 and [n[2] for n in neg] == [1, 0, 1, 1]     # bins of width 1.5 from -1


def test_box_stats_on_raw_scale(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "v double")
    r = profiling.box_stats(df, ["v"], log_scale=False).first()
    assert (r["Logged"], r["Q1"], r["Median"], r["Q3"]) == (False, 2.0, 3.0, 4.0)
    assert (r["LowWhisker"], r["HighWhisker"], r["Outliers"]) == (1.0, 4.0, 1)
    logged = profiling.box_stats(df, ["v"]).first()
    assert logged["Logged"] is True and logged["Median"] == pytest.approx(math.log(4.0))


def test_zero_totals_give_null_ratios_and_shares(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (None, None)], "TotalPremium double, TotalClaims double")
    r = portfolio.portfolio_loss_ratio(df).first()
    assert (r["LossRatio"], r["Status"]) == (None, "UNPROFITABLE")
    t = portfolio.tail_concentration(df).first()
    assert (t["Threshold"], t["RowsAbove"], t["TotalClaims"], t["SharePct"]) == (0.0, 0, 0.0, None)
    inf = spark.createDataFrame([(0.0, 5.0)], "TotalPremium double, TotalClaims double")
    assert portfolio.portfolio_loss_ratio(inf).first()["LossRatio"] == float("inf")


def test_zip_segments_are_reported_as_digits(spark):
    df = spark.createDataFrame([(10001, True), (10001, False), (20002, None)], "ZipCode long, Claimed boolean")
    got = {r["Segment"]: (r["Rows"], r["ClaimFreq"])
           for r in portfolio.claim_frequency_by_segment(df, "ZipCode").collect()}
    assert got == {"10001": (2, 0.5)}


def test_a_null_leaves_only_its_own_dimension(spark):
    df = spark.createDataFrame([("N", None, "Male", 10.0, 5.0), ("S", "SUV", None, 10.0, 0.0)],
                               "Province string, VehicleType string, Gender string, "
                               "TotalPremium double, TotalClaims double")
    got = {(r["Dimension"], r["Segment"]): r["Policies"]
           for r in portfolio.loss_ratio_all_dimensions(df).collect()}
    assert got == {("Province", "N"): 1, ("Province", "S"): 1, ("VehicleType", "SUV"): 1,
                   ("Gender", "Male"): 1}
