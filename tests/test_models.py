"""Model fits against direct solutions on data built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import models

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def synthetic(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3))
    y = 3.0 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    logit = -0.5 + x @ np.array([1.5, -1.0, 0.0])
    cls = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(f"K{i:04d}", *map(float, x[i]), float(y[i]), float(cls[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "CustomerID string, a double, b double, c double, y double, k double")
    return df, x, y, cls


def test_least_squares_matches_numpy(synthetic):
    df, x, y, _ = synthetic
    frame = models.as_training_frame(df, "y", features=FEATS)
    model = models.fit("severity_linear", frame, features=FEATS)
    lr = model.stages[-1]
    design = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert lr.intercept == pytest.approx(coef[0], abs=1e-6)
    assert np.allclose(lr.coefficients.toArray(), coef[1:], atol=1e-6)


def test_logistic_matches_a_newton_solver(synthetic):
    df, x, _, cls = synthetic
    frame = models.as_training_frame(df, "k", features=FEATS)
    model = models.fit("claim_logistic", frame, features=FEATS)
    lr = model.stages[-1]
    # Minimise the summed log loss plus 0.5 |w|^2 (intercept not penalised).
    design = np.column_stack([np.ones(len(cls)), x])
    w = np.zeros(4)
    pen = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (p - cls) + pen @ w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    assert lr.intercept == pytest.approx(w[0], abs=1e-3)
    assert np.allclose(lr.coefficients.toArray(), w[1:], atol=1e-3)
    scored = models.predict_claim(model, frame).select("ProbClaim", "PredClaimed").collect()
    assert all(0 <= r["ProbClaim"] <= 1 for r in scored)
    assert all(r["PredClaimed"] == int(r["ProbClaim"] >= 0.5) for r in scored)


@pytest.mark.parametrize("name", ["severity_forest", "severity_boosted"])
def test_trees_beat_a_constant_prediction(synthetic, name):
    df, _, y, _ = synthetic
    frame = models.as_training_frame(df, "y", features=FEATS)
    small = {"numTrees": 20} if "forest" in name else {"maxIter": 20}
    model = models.fit(name, frame, features=FEATS, **small)
    pred = np.array([r[0] for r in models.predict_severity(model, frame).select("Predicted").collect()])
    truth = np.array([r[0] for r in frame.select("label").collect()])
    assert np.sqrt(np.mean((pred - truth) ** 2)) < np.std(truth)
    if "forest" in name:
        assert pred.min() >= truth.min() and pred.max() <= truth.max()


def test_missing_features_are_imputed_from_training_rows(spark):
    rows = [(f"K{i}", float(i % 7) if i % 5 else None, float(i), float(i % 3), float(i % 2))
            for i in range(60)]
    df = spark.createDataFrame(rows, "CustomerID string, a double, b double, c double, k double")
    frame = models.as_training_frame(df, "k", features=FEATS)
    model = models.fit("claim_forest", frame, features=FEATS, numTrees=5)
    assert models.predict_claim(model, frame).filter(F.col("ProbClaim").isNull()).count() == 0


def test_saved_model_is_loaded_back(spark, synthetic, scratch):
    df, *_ = synthetic
    frame = models.as_training_frame(df, "y", features=FEATS)
    path = f"{scratch}/m"
    model = models.fit_or_load(spark, "severity_linear", path, lambda: frame, features=FEATS)
    again = models.fit_or_load(spark, "severity_linear", path, lambda: pytest.fail("a saved model needs no rows"))
    a = models.predict_severity(model, frame).select("Predicted").collect()
    b = models.predict_severity(again, frame).select("Predicted").collect()
    assert a == b
