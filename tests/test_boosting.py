"""Boosted trees on small tables made up for these tests."""

import threading

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskfold.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 600, 1, 4).select((F.col("id") % 20).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"))
    df = df.withColumn("label", F.when(F.col("a") < 10, 0.0).otherwise(1.0))
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_independent_fits_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)
    assert sorted(models.side_by_side(spark, both.wait, both.wait)) == [0, 1]
