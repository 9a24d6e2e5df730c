"""Columns with very many different values, and sketches of very few, against plain Python."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import features, missing, portfolio, profiling


def test_most_frequent_values_are_exact_when_most_are_ruled_out(spark):
    rows = [(f"v{i}", "tie b" if i % 1000 == 0 else "tie a" if i % 1000 == 1 else f"é{i // 2}", None) for i in range(20_000)]
    rows += [("v77", None, None)] * 3 + [("V77 ", "", None)] * 3
    df = spark.createDataFrame(rows, "one string, two string, none string")
    expected = {}
    for i, name in enumerate(df.columns[:2]):
        counts = Counter(r[i] for r in rows if r[i] is not None)
        expected[name] = min(counts, key=lambda v: (-counts[v], v))
    for many_values in (0, 10**9):
        got = missing.most_frequent(df, df.columns, many_values=many_values)
        assert {r["ColumnName"]: r["FillText"] for r in got.collect()} == expected == {"one": "v77", "two": "tie a"}


def test_only_values_of_full_slots_are_counted_exactly(spark):
    long = spark.range(30_000).select(F.lit("c").alias("ColumnName"),
                                      F.when(F.col("id") % 10 == 0, "often").otherwise(F.col("id").cast("string")).alias("Value"))
    left = missing._possible_modes(long).distinct().count()
    assert left < 30


def test_codes_of_many_labels_follow_code_points(spark):
    labels = [f"{chr(65 + i % 900)}{i}" for i in range(12_000)] + ["", "nan", "Zoë", "\U0001f697", None]
    df = spark.createDataFrame([(v, "x" if v else None) for v in labels * 2], "many string, few string")
    got = features.label_encoding(df, ["many", "few"]).collect()
    codes = {(r["ColumnName"], r["Value"]): r["Code"] for r in got}
    ordered = sorted({v if v is not None else "nan" for v in labels})
    assert len(got) == len(ordered) + 2
    assert [codes["many", v] for v in ordered] == list(range(len(ordered)))
    assert (codes["few", "nan"], codes["few", "x"]) == (0, 1)
    assert features.label_encoding(df.limit(0), ["many"]).count() == 0


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 4.0], [7.0], [5.0, 5.0, 1.0, None, float("nan")], [None]])
def test_sketched_quantiles_of_small_columns_are_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "TotalClaims double")
    present = [v for v in values if v is not None and v == v]
    row = profiling.numeric_summary(df, ["TotalClaims"], sketch_size=200).first()
    tail = portfolio.tail_concentration(df, sketch_size=200).first()
    if not present:
        assert tail["Threshold"] is None and (row is None or row["P50"] is None)
        return
    for name, q in (("P25", 25), ("P50", 50), ("P75", 75), ("P95", 95)):
        assert row[name] == pytest.approx(np.percentile(present, q))
    assert tail["Threshold"] == pytest.approx(np.percentile(present, 99))
