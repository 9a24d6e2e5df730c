"""Claim-probability and claim-severity models: Spark MLlib, and own forests and boosted trees.

Each model is a ``PipelineModel``: median imputation of missing feature
values (fitted on training rows only), a ``VectorAssembler`` and the
estimator. Training frames are hash-partitioned by policy key and sorted
within partitions first, so that seeded fits repeat whatever the input's
partitioning. Fitted models are saved and found again by path.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.boosting import BoostedTrees
from riskfold.operators.features import FEATURE_COLUMNS
from riskfold.operators.forests import Forest
from riskfold.session import shared_root

SEVERITY_MODELS = ["severity_linear", "severity_forest", "severity_boosted"]
CLAIM_MODELS = ["claim_logistic", "claim_forest", "claim_boosted"]

# Settings of each model family: 200-tree forests of depth 10; boosted trees
# of 300 rounds, depth 6, learning rate 0.05, 80% row and feature sampling.
FOREST = {"numTrees": 200, "maxDepth": 10, "seed": 42}
BOOSTED = {"maxIter": 300, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8,
           "featureSubsetStrategy": "0.8", "seed": 42}

# On heavy-tailed claim amounts a depth-6 tree isolates single extreme claims,
# which a leaf of at least 20 rows prevents.
SEVERITY_LEAF_ROWS = 20


def estimator(name: str, label: str, n_train: int | None = None, **overrides):
    """The estimator behind a model name, reading ``features``."""
    common = {"featuresCol": "features", "labelCol": label}
    if name == "severity_linear":
        return LinearRegression(regParam=0.0, solver="normal", fitIntercept=True,
                                **common, **overrides)
    if name == "severity_forest":
        return Forest(featureSubsetStrategy="all", **{**FOREST, **overrides}, **common)
    if name == "severity_boosted":
        return BoostedTrees(**{"minInstancesPerNode": SEVERITY_LEAF_ROWS, **BOOSTED, **overrides}, **common)
    if name == "claim_logistic":
        # Summed log loss + 0.5 |w|^2 equals MLlib's mean loss + (1 / n) * 0.5 |w|^2.
        reg = 1.0 / max(n_train or 1, 1)
        return LogisticRegression(maxIter=500, regParam=reg, elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True,
                                  **{**overrides}, **common)
    if name == "claim_forest":
        # On 0/1 labels the squared error falls by half of what Gini impurity does, so both choose the same splits.
        return Forest(classes=True, featureSubsetStrategy="sqrt", **{**FOREST, **overrides}, **common)
    if name == "claim_boosted":
        return BoostedTrees(logistic=True, **{**BOOSTED, **overrides}, **common)
    raise ValueError(f"unknown model {name}")


def as_training_frame(df: DataFrame, label: str, key: str = "CustomerID",
                      features: list[str] | None = None, partitions: int | None = None,
                      rows_per_partition: int = 50_000) -> DataFrame:
    """Key, double features and a double label, laid out reproducibly.

    The partition count follows the row count (not the cluster size), and
    rows are hash-partitioned by key and sorted, so a seeded fit sees the same
    layout on any cluster. The frame is checkpointed to the shared folder, so
    the iterative fit reads it back instead of replaying the feature lineage
    when an executor is lost.
    """
    features = features or FEATURE_COLUMNS
    out = df.select(key, *[F.col(c).cast("double").alias(c) for c in features],
                    F.col(label).cast("double").alias("label"))
    if partitions is None:
        partitions = max(1, -(-out.count() // rows_per_partition))
    shared_root(df.sparkSession)
    return out.repartition(partitions, key).sortWithinPartitions(key).checkpoint()


def build_pipeline(name: str, n_train: int | None = None, features: list[str] | None = None,
                   **overrides) -> Pipeline:
    features = features or FEATURE_COLUMNS
    imputed = [f"{c}__imp" for c in features]
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=features, outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        estimator(name, "label", n_train, **overrides),
    ])


def fit(name: str, train: DataFrame, features: list[str] | None = None, **overrides) -> PipelineModel:
    """Fit one named model on a training frame from ``as_training_frame``."""
    n = train.count() if name == "claim_logistic" else None
    return build_pipeline(name, n, features, **overrides).fit(train)


def side_by_side(spark: SparkSession, *fits: Callable[[], PipelineModel]) -> list[PipelineModel]:
    """Results of fits that don't depend on each other, run at the same time.

    A fit is a long row of short jobs that leave most of a cluster idle between them.
    """
    with ThreadPoolExecutor(len(fits)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]]


def fit_or_load(spark: SparkSession, name: str, path: str, train: Callable[[], DataFrame],
                **overrides) -> PipelineModel:
    """Load the model saved at ``path``, or fit it on what ``train`` returns and save it there.

    A saved model counts once the mark beside it is written, which is last. A marked model
    that can't be read is an error, not a reason to fit again.
    """
    mark = f"{path}.saved"
    try:
        spark.read.parquet(mark)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        model = fit(name, train(), **overrides)
        model.write().overwrite().save(path)
        spark.createDataFrame([(name,)], "model string").write.mode("overwrite").parquet(mark)
        return model
    return PipelineModel.load(path)


def predict_severity(model: PipelineModel, df: DataFrame, out: str = "Predicted") -> DataFrame:
    return model.transform(df).withColumn(out, F.col("prediction").cast("double"))


def predict_claim(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Claim probability (class 1) and the 0/1 prediction at 0.5."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.withColumns({
        "ProbClaim": prob,
        "PredClaimed": F.when(prob >= 0.5, 1).otherwise(0).cast("int"),
    })


def predict_both(claim: PipelineModel, severity: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ProbClaim, PredClaimed and PredSeverity, in one pass over them."""
    scored = predict_claim(claim, rows).select(*rows.columns, "ProbClaim", "PredClaimed")
    return predict_severity(severity, scored, "PredSeverity").select(*scored.columns, "PredSeverity")
