import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators import features
from riskfold.plans import modelling as M
from tests.compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("job,sql", [(M.label_encoding, M.LABEL_ENCODING_SQL),
                                     (M.model_features, M.MODEL_FEATURES_SQL)],
                         ids=["label_encoding", "model_features"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_holdout_split_is_exact_and_stable(spark, sf001):
    split = M.holdout_split(spark, sf001)
    n = split.count()
    assert split.select("CustomerID").distinct().count() == n
    assert split.filter("IsTest").count() == math.ceil(n / 5)
    # The same split whatever the partitioning of the input.
    rows = M.claimant_rows(M.model_features(spark, sf001))
    again = features.seeded_split(rows.repartition(3, "Age"), "CustomerID", 0.2, 42)
    diff = split.join(again.withColumnRenamed("IsTest", "B"), "CustomerID") \
        .filter(F.col("IsTest") != F.col("B")).count()
    assert diff == 0
    # A different seed chooses different rows.
    other = features.seeded_split(rows, "CustomerID", 0.2, 7)
    moved = split.join(other.withColumnRenamed("IsTest", "B"), "CustomerID") \
        .filter(F.col("IsTest") != F.col("B")).count()
    assert moved > 0


def test_stratified_split_keeps_class_shares(spark, sf001):
    split = M.stratified_holdout_split(spark, sf001)
    n = split.count()
    assert split.filter("IsTest").count() == math.ceil(n / 5)
    for row in split.groupBy("Claimed").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if("IsTest").alias("t")).collect():
        assert abs(row["t"] - 0.2 * row["n"]) < 1


@pytest.mark.parametrize("n", [1, 2, 5, 7, 15, 101])
def test_split_sizes_on_small_inputs(spark, n):
    df = spark.createDataFrame([(f"K{i}", i % 3 == 0) for i in range(n)], "CustomerID string, c boolean")
    plain = features.seeded_split(df, "CustomerID", 0.2, 42)
    assert plain.filter("IsTest").count() == math.ceil(n * 2 / 10)
    strat = features.seeded_split(df, "CustomerID", 0.2, 42, stratum="c")
    assert strat.filter("IsTest").count() == math.ceil(n * 2 / 10)
    for row in strat.groupBy("c").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if("IsTest").alias("t")).collect():
        assert abs(row["t"] - 0.2 * row["n"]) < 1


def test_prepared_features_for_any_target(spark):
    # Made-up policies: a null label sorts as the text nan, and a claim flag that can't be read.
    rows = [("A", 1.0, "b", "2024-02-03", "True", 5.0), ("B", float("nan"), None, "2023-12-01", "false ", 0.0),
            ("C", 3.0, "z", "soon", "maybe", None), ("D", 4.0, "B", None, "FALSE", 1.0)]
    table = spark.createDataFrame(rows, "CustomerID string, Age double, Gender string, TransactionDate string, "
                                        "Claimed string, TotalClaims double")
    got = {r["CustomerID"]: r.asDict() for r in features.prepare_features(table, drop=("absent",)).collect()}
    assert list(got["A"]) == ["CustomerID", "Age", "Gender", "TxYear", "TxMonth", "Target", "IsTest"]
    assert [got[c]["Gender"] for c in "ABCD"] == [1, 2, 3, 0]
    assert (got["B"]["Age"], got["A"]["TxYear"], got["A"]["TxMonth"], got["C"]["TxYear"]) == (None, 2024, 2, None)
    assert [got[c]["Target"] for c in "ABCD"] == [5.0, 0.0, None, 1.0]
    assert sum(r["IsTest"] for r in got.values()) == 1
    flags = {r["CustomerID"]: r["Target"] for r in features.prepare_features(table, "Claimed", ("Age",)).collect()}
    assert flags == {"A": 1.0, "B": 0.0, "C": None, "D": 0.0}
    labels = features.prepare_features(table, "Gender")
    assert "Gender" not in labels.columns
    assert {r["CustomerID"]: r["Target"] for r in labels.collect()} == {"A": 1.0, "B": 2.0, "C": 3.0, "D": 0.0}
