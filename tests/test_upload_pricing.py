"""Pricing of new uploads and comparison of models, on rows and models made up for these tests."""

import pytest
from pyspark.sql import functions as F

from riskfold.operators import features, models
from riskfold.plans import modelling
from riskfold.schema import FEED_SCHEMA


def upload(line, key="U-1", **fields):
    """A raw upload row in which only some fields are filled."""
    row = dict.fromkeys(FEED_SCHEMA.names, "NA") | {"SourceFile": "u.csv", "LineNo": line, "CustomerID": key} | fields
    return tuple(row[c] for c in FEED_SCHEMA.names)


@pytest.fixture(scope="module")
def fitted(spark):
    """Codes and two small models: dearer vehicles claim more, and only in the south."""
    rows = [(f"P{i}", "South" if i % 2 else "North", float(i % 50), float(i % 2), 100.0 + (i % 50) * (i % 2)) for i in range(300)]
    table = spark.createDataFrame(rows, "CustomerID string, Province string, value double, flag double, claims double")
    others = [c for c in features.MODEL_INPUT_COLUMNS if c not in ("Province", "CustomValueEstimate", "TransactionDate")]
    policies = table.select("CustomerID", "Province", F.col("value").alias("CustomValueEstimate"), "flag", "claims",
                            F.lit("2024-05-06").alias("TransactionDate"), *[F.lit("1").alias(c) for c in others])
    codes = features.label_encoding(policies)
    known = features.model_features(policies, codes).drop("Claimed", "TotalClaims").join(table.select("CustomerID", "flag", "claims"), "CustomerID")
    claim = models.fit("claim_forest", models.as_training_frame(known, "flag"), numTrees=5, maxDepth=3)
    severity = models.fit("severity_forest", models.as_training_frame(known, "claims"), numTrees=5, maxDepth=3)
    return codes, claim, severity


def test_every_upload_row_gets_a_price_of_its_own(spark, fitted):
    rows = [upload(2, Province="South", CustomValueEstimate="40", TotalPremium="10"),
            upload(2, Province="South", CustomValueEstimate="40", TotalPremium="10"),  # the file came twice
            upload(3, Province="North", CustomValueEstimate="40", TotalPremium="10"),
            upload(4, key="U-2", Province="Atlantis", TotalPremium="1,000"), upload(5, key=" "),
            upload(6, Province="South", CustomValueEstimate=" 40 ", TotalPremium="10", VehicleModel="other")]
    priced = {r["LineNo"]: r for r in modelling.price_uploads(spark.createDataFrame(rows, FEED_SCHEMA), *fitted).collect()}
    assert sorted(priced) == [2, 3, 4, 5, 6]
    assert priced[2]["ProbClaim"] > 0.5 > priced[3]["ProbClaim"] and priced[2]["ModelPremium"] == priced[6]["ModelPremium"]
    for r in priced.values():
        assert r["ModelPremium"] == pytest.approx(1.15 * r["ProbClaim"] * r["PredSeverity"])
    assert priced[2]["PremiumDiff"] == pytest.approx(priced[2]["ModelPremium"] - 10)
    assert (priced[4]["ActualPremium"], priced[4]["PremiumDiff"], priced[5]["CustomerID"]) == (None, None, None)
    alone = modelling.price_uploads(spark.createDataFrame(rows[3:4], FEED_SCHEMA), *fitted).first()
    assert alone["ModelPremium"] == priced[4]["ModelPremium"]


def test_comparison_marks_the_best_of_each_kind(spark, scratch):
    amounts = [("r", m, 10.0 * i, 10.0 * i + error) for m, error in (("severity_linear", 3.0), ("severity_forest", -1.0), ("severity_boosted", 1.0))
               for i in range(3)]
    flags = [("r", m, a, p) for m, rows in (("claim_logistic", [(1, 0), (0, 0)]), ("claim_forest", [(1, 1), (0, 1)]),
                                            ("claim_boosted", [(1, 1), (0, 0)])) for a, p in rows]
    got = modelling.compare_models(spark.createDataFrame(amounts, "RunID string, ModelName string, Actual double, PredSeverity double"),
                                   spark.createDataFrame(flags, "RunID string, ModelName string, Actual int, Predicted int"), scratch)
    rows = {r["ModelName"]: r for r in got.collect()}
    # Forest and boosted trees are equally far off; the first listed wins.
    assert {m for m, r in rows.items() if r["Best"]} == {"severity_forest", "claim_boosted"}
    # Actual amounts 0, 10 and 20 have a variance of 200 / 3.
    assert (rows["severity_linear"]["RMSE"], rows["severity_linear"]["R2"]) == (3.0, pytest.approx(1 - 9 / (200 / 3)))
    assert tuple(rows["claim_forest"])[1:9] == ("claim", 2, None, None, 0.5, 0.5, 1.0, pytest.approx(2 / 3))
    assert (rows["claim_logistic"]["F1"], rows["claim_logistic"]["N"]) == (0.0, 2)
    assert spark.read.option("header", "true").csv(f"{scratch}/severity").count() == 3
