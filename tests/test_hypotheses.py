import math
import random
import statistics as st

import pytest

from riskfold.operators import hypothesis
from riskfold.plans import hypotheses as H
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (H.chi_squared_test, H.CHI_SQUARED_TEST_SQL),
    (H.welch_t_test, H.WELCH_T_TEST_SQL),
    (H.student_t_test, H.STUDENT_T_TEST_SQL),
    (H.anova_test, H.ANOVA_TEST_SQL),
    (H.segment_chi_squared_scan, H.SEGMENT_CHI_SQUARED_SCAN_SQL),
    (H.risk_hypothesis_suite, H.RISK_HYPOTHESIS_SUITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql), rel=1e-7, abs_tol=1e-8)


VIEW = "Province string, ZipCode long, Gender string, Claimed boolean, ClaimAmount double, Margin double"


def test_seven_tests_of_a_hand_worked_table(spark):
    # Zip 1 has six policies, zip 2 five and zip 3 one; each province has four.
    rows = [("X", 1, "F", True, 1.0, 0.0), ("X", 1, "M", True, 3.0, 0.0), ("X", 1, "M", False, 0.0, 0.0),
            ("X", 1, "M", False, 0.0, 2.0), ("Z", 1, "M", False, 0.0, 2.0), ("Z", 1, "M", False, 0.0, 2.0),
            ("Y", 2, "Female", True, 5.0, 1.0), ("Y", 2, "male", True, 7.0, 2.0), ("Y", 2, "M", False, 0.0, 3.0),
            ("Y", 2, "M", False, 0.0, 4.0), ("Z", 2, "?", False, 0.0, 5.0), ("Z", 3, None, False, 0.0, 9.0)]
    got = {r["Hypothesis"]: (r["Statistic"], r["DF1"], r["DF2"], r["PValue"]) for r in
           H.seven_tests(spark.createDataFrame(rows, VIEW)).collect()}
    t_p = lambda t: 1 - t / math.sqrt(2 + t * t)  # two-sided, two degrees of freedom
    expected = {
        # Expected claims are 4/3 a province: 0.5 + 0.5 + 2.
        "province_frequency": (3.0, 2, None, math.exp(-1.5)),
        # Claims 1, 3 and 5, 7: (16 / 1) / (4 / 2).
        "province_severity": (8.0, 1, 2, t_p(math.sqrt(8))),
        # 2 of 6 against 2 of 5 is within half a policy of what is expected.
        "zip_frequency": (0.0, 1, None, 1.0),
        "zip_severity": (-math.sqrt(8), 2, None, t_p(math.sqrt(8))),
        # Means 1 and 3, variances 1.2 and 2.5.
        "zip_margin": (-2 / math.sqrt(0.7), 0.49 / 0.0705, None, None),
        # Women 2 of 2, men 2 of 8: 0.7 squared over 0.8, 1.2, 3.2 and 4.8.
        "gender_frequency": (0.49 * (1 / 0.8 + 1 / 1.2 + 1 / 3.2 + 1 / 4.8), 1, None, None),
        # Claims 1, 5 and 3, 7.
        "gender_severity": (-math.sqrt(0.5), 2, None, t_p(math.sqrt(0.5))),
    }
    assert set(got) == set(expected)
    for name, values in expected.items():
        for have, want in zip(got[name][:3] + got[name][3:] * (values[3] is not None), values):
            assert have == (None if want is None else pytest.approx(want, abs=1e-9)), name


def test_seven_tests_of_an_empty_table(spark):
    got = H.seven_tests(spark.createDataFrame([], VIEW)).collect()
    assert len(got) == 7 and not any(r["Reject"] for r in got)


def _welch(a, b):
    if min(len(a), len(b)) < 2 or st.variance(a) == st.variance(b) == 0:
        return None
    return (st.mean(a) - st.mean(b)) / math.sqrt(st.variance(a) / len(a) + st.variance(b) / len(b))


def _yates(a, b):
    """2 x 2 statistic of two lists of flags, 0 where a row or column is empty."""
    both, stat = a + b, 0.0
    if not a or not b or len(set(both)) < 2:
        return 0.0
    for side in (a, b):
        for flag in (True, False):
            e = len(side) * both.count(flag) / len(both)
            stat += max(abs(side.count(flag) - e) - 0.5, 0) ** 2 / e
    return stat


def test_zip_codes_are_tested_against_the_rest_of_their_province(spark):
    rng = random.Random(3)
    rows = [(rng.choice("XY"), rng.randrange(6), None, rng.choice([True, False, False, None]), None,
             rng.choice([None, 1e6 + rng.gauss(0, 3)])) for _ in range(150)]
    # Z has a single zip code; all margins of W are the same; V lacks flags and margins.
    rows += [("Z", 1, None, True, None, 1.0), ("Z", 1, None, False, None, 2.0), ("V", 1, None, None, None, None),
             ("V", 2, None, None, None, None), (None, 1, None, True, None, 1.0), ("X", None, None, True, None, 1.0)]
    rows += [("W", z, None, z > 1, None, 0.1) for z in (1, 1, 1, 2, 2, 3, 3)]
    got = {(r["Province"], r["ZipCode"]): r for r in hypothesis.within_group_scan(
        spark.createDataFrame(rows, VIEW), "Province", "ZipCode").collect()}
    known = [r for r in rows if r[0] is not None and r[1] is not None]
    assert set(got) == {r[:2] for r in known}
    for (province, code), r in got.items():
        sides = [[x for x in known if x[0] == province and (x[1] == code) == mine] for mine in (True, False)]
        flags, margins = ([[x[i] for x in side if x[i] is not None] for side in sides] for i in (3, 5))
        assert r["Policies"] == len(sides[0])
        assert r["Chi2"] == pytest.approx(_yates(*flags), abs=1e-9)
        assert r["FreqPValue"] == pytest.approx(math.erfc(math.sqrt(r["Chi2"] / 2)), abs=1e-9)
        t = _welch(*margins)
        assert r["TStat"] == (None if t is None else pytest.approx(t, rel=1e-6)), (province, code)
        assert (r["MarginPValue"] is None) == (t is None)


def test_group_balance_leaves_gaps_out_of_their_own_attribute(spark):
    rows = [("A", 1.0, "x", None), ("A", 3.0, "x", None), ("A", None, "x", None), ("A", float("nan"), None, None),
            ("B", 5.0, "y", None), ("B", 7.0, "y", None), ("B", 7.0, "y", None)]
    got = {r["ColumnName"]: r for r in hypothesis.group_balance(
        spark.createDataFrame(rows, "Grp string, n double, c string, gap string"), ["n"], ["c", "gap"]).collect()}
    assert (got["n"]["NA"], got["n"]["NB"], got["n"]["Test"]) == (2, 3, "welch")
    assert got["n"]["Statistic"] == pytest.approx(_welch([1, 3], [5, 7, 7]))
    assert (got["c"]["NA"], got["c"]["NB"], got["c"]["DoF"]) == (3, 3, 1.0)
    assert got["c"]["Statistic"] == pytest.approx(4 * 1.0 ** 2 / 1.5)
    assert (got["gap"]["NA"], got["gap"]["Statistic"], got["gap"]["Differs"]) == (0, None, False)
