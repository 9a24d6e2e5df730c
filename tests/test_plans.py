"""Plan properties of the jobs: no cross joins, no Python in the hot path, stable results."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from riskfold.operators import current, features, hypothesis, portfolio, profiling
from riskfold.plans.catalog import jobs

# Jobs that train models (slow here) are covered by their own tests.
TRAINING = {"severity_linear", "severity_forest", "severity_boosted", "claim_logistic",
            "claim_forest", "claim_boosted", "score_policies", "feature_importance",
            "two_part_pricing", "shap_summary", "shap_values", "broker_upload_pricing", "model_comparison"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(jobs()) - TRAINING))
def test_plan_has_no_cross_join_or_python(spark, data_root, name):
    plan = _plan(jobs()[name](spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def _same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            both_nan = isinstance(u, float) and isinstance(v, float) and u != u and v != v
            close = isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u))
            assert u == v or both_nan or close, (x, y)


@pytest.mark.parametrize("op", [
    lambda d: portfolio.loss_ratio_breakdown(d),
    lambda d: portfolio.monthly_trend(d),
    lambda d: profiling.numeric_summary(d, ["Age", "TotalClaims"]),
    lambda d: profiling.categorical_top_values(d, ["Province", "Gender"]),
    lambda d: hypothesis.segment_chi_squared_scan(
        d.withColumn("Claimed", F.lower(F.trim("Claimed")) == "true"), ["Province", "Gender"]),
    lambda d: current.latest_versions(d),
    lambda d: features.seeded_split(current.latest_versions(d), "CustomerID", 0.2, 42),
], ids=["breakdown", "monthly", "summary", "top_values", "chi2_scan", "latest", "split"])
def test_results_do_not_depend_on_partitioning(spark, sf001, op):
    policies = spark.read.parquet(f"{sf001}/policies.parquet")
    shuffled = policies.repartition(7, F.rand(seed=1))
    _same(op(policies), op(shuffled))
