"""Model inputs, training, scoring and explanation over the ``policies`` table.

Models learn from current policies (the latest received version of each
policy). Severity models learn total claims of claimants held out by an exact
seeded split; claim models learn the claim flag of all policies with a known
flag, split so that both sides keep the claim share. Fitted models are saved
under the shared folder, keyed by the input files, and reused by scoring,
explanation and pricing.
"""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.parsing import parse_bool
from riskfold.functions.values import nan_to_null
from riskfold.operators import cleaning, current, evaluation, explain, features, models
from riskfold.schema import POLICY_COLUMNS
from riskfold.session import input_fingerprint, model_folder, run_folder, shared_root
from riskfold.sources.tables import read_feed, read_policies
from riskfold.sources.uploads import written_csv

MODEL_LAYOUT = "v5"


def current_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each policy, carrying only the columns models use.

    Free-text columns the models never read (vehicle model, file names) stay
    out of the shuffle that reduces versions.
    """
    return current.latest_versions(read_policies(spark, tables_dir),
                                   columns=features.MODEL_INPUT_COLUMNS)


def label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of segment labels over current policies, in code-point order."""
    return features.label_encoding(current_policies(spark, tables_dir))


LABEL_ENCODING_SQL = """
WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID
             ORDER BY ReceivedAt DESC) AS rn FROM policies) WHERE rn = 1),
l AS (""" + "\nUNION\n".join(
    f"SELECT '{c}' AS ColumnName, coalesce({c}, 'nan') AS Value FROM c"
    for c in features.ENCODED_COLUMNS) + """)
SELECT ColumnName, Value, (row_number() OVER (PARTITION BY ColumnName ORDER BY Value) - 1)::INT AS Code
FROM l
"""


def model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 numeric model features per current policy, with the labels.

    The code table (one row per distinct label) is checkpointed to the shared
    folder first, so the five label lookups read that small table instead of
    each repeating the reduction to current policies.
    """
    cur = current_policies(spark, tables_dir)
    shared_root(spark)
    codes = features.label_encoding(cur).checkpoint()
    return features.model_features(cur, codes)


MODEL_FEATURES_SQL = """
WITH c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID
             ORDER BY ReceivedAt DESC) AS rn FROM policies) WHERE rn = 1),
l AS (""" + "\nUNION\n".join(
    f"SELECT '{c}' AS ColumnName, coalesce({c}, 'nan') AS Value FROM c"
    for c in features.ENCODED_COLUMNS) + """),
k AS (SELECT ColumnName, Value, (row_number() OVER (PARTITION BY ColumnName ORDER BY Value) - 1)::INT AS Code
      FROM l),
v AS (SELECT *, CASE
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d')
    WHEN regexp_matches(TransactionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S') END AS tx FROM c)
SELECT CustomerID, CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
  kg.Code AS Gender, kp.Code AS Province, kv.Code AS VehicleType,
  CASE WHEN isnan(AnnualIncome) THEN NULL ELSE AnnualIncome END AS AnnualIncome,
  RiskScore::DOUBLE AS RiskScore, CASE WHEN isnan(AnnualPremium) THEN NULL ELSE AnnualPremium END AS AnnualPremium,
  CASE WHEN isnan(Deductible) THEN NULL ELSE Deductible END AS Deductible, NCD::DOUBLE AS NCD,
  PastClaims::DOUBLE AS PastClaims, CASE WHEN isnan(TotalPremium) THEN NULL ELSE TotalPremium END AS TotalPremium,
  kc.Code AS CoverType, ka.Code AS AutoMake,
  CASE WHEN isnan(CustomValueEstimate) THEN NULL ELSE CustomValueEstimate END AS CustomValueEstimate,
  ZipCode::DOUBLE AS ZipCode, year(tx)::INT AS TxYear, month(tx)::INT AS TxMonth,
  CASE WHEN NCD + 1 <> 0 THEN (CASE WHEN isnan(CustomValueEstimate) THEN NULL ELSE CustomValueEstimate END)
       / (NCD + 1) END AS ValuePerNCD,
  CASE WHEN year(tx) - 2020 + 1 > 0 THEN PastClaims / (year(tx) - 2020 + 1) END AS ClaimHistory,
  CASE lower(trim(Claimed)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS Claimed,
  CASE WHEN isnan(TotalClaims) THEN NULL ELSE TotalClaims END AS TotalClaims
FROM v
LEFT JOIN k kg ON kg.ColumnName = 'Gender' AND kg.Value = coalesce(v.Gender, 'nan')
LEFT JOIN k kp ON kp.ColumnName = 'Province' AND kp.Value = coalesce(v.Province, 'nan')
LEFT JOIN k kv ON kv.ColumnName = 'VehicleType' AND kv.Value = coalesce(v.VehicleType, 'nan')
LEFT JOIN k kc ON kc.ColumnName = 'CoverType' AND kc.Value = coalesce(v.CoverType, 'nan')
LEFT JOIN k ka ON ka.ColumnName = 'AutoMake' AND ka.Value = coalesce(v.AutoMake, 'nan')
"""


def claimant_rows(feats: DataFrame) -> DataFrame:
    """Claimant policies with a known total claim amount (severity input)."""
    return feats.filter(F.col("Claimed") & F.col("TotalClaims").isNotNull())


def flagged_rows(feats: DataFrame) -> DataFrame:
    """Policies with a known claim flag (claim-model input)."""
    return feats.filter(F.col("Claimed").isNotNull())


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CustomerID, Claimed and TotalClaims of current policies, all that a split depends on."""
    cur = current.latest_versions(read_policies(spark, tables_dir), columns=["CustomerID", "Claimed", "TotalClaims"])
    return cur.select("CustomerID", parse_bool(F.col("Claimed")).alias("Claimed"),
                      nan_to_null("TotalClaims").alias("TotalClaims"))


def holdout_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Seeded exact split of current claimants: CustomerID, IsTest."""
    return features.seeded_split(claimant_rows(_outcomes(spark, tables_dir)),
                                 "CustomerID", fraction, seed)


def stratified_holdout_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                             seed: int = 42) -> DataFrame:
    """Seeded exact split of current policies keeping the claim share per side."""
    return features.seeded_split(flagged_rows(_outcomes(spark, tables_dir)),
                                 "CustomerID", fraction, seed, stratum="Claimed")


def prepare_features(spark: SparkSession, tables_dir: str, target: str = "TotalClaims", drop: tuple[str, ...] = (),
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Current policies as a training table for ``target``: encoded, free of leaking columns and split."""
    cur = current.latest_versions(read_policies(spark, tables_dir), columns=POLICY_COLUMNS).drop("ReceivedAt")
    return features.prepare_features(cur, target, drop, test_share, seed)


class ModelData:
    """Features, splits and model storage for one policies table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir
        self.current = current_policies(spark, tables_dir)
        policies = read_policies(spark, tables_dir)
        self.fingerprint = f"{MODEL_LAYOUT}-{input_fingerprint(policies)}-{policies.count()}"
        self._splits: dict[str, tuple[DataFrame, DataFrame]] = {}

    def path(self, name: str) -> str:
        return model_folder(self.spark, name, self.fingerprint)

    @cached_property
    def codes(self) -> DataFrame:
        """The label codes that the models learned with, saved beside them.

        New rows are encoded by this table, so their codes don't depend on each other.
        """
        path = self.path("label_codes")
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        # Codes and splits reduce versions anew with their own few columns; shuffling all of them costs more.
        texts = current.latest_versions(read_policies(self.spark, self.tables_dir), columns=features.ENCODED_COLUMNS)
        features.label_encoding(texts).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def feats(self) -> DataFrame:
        """Features and labels of current policies; nothing is read where saved models suffice."""
        return features.model_features(self.current, self.codes)

    def severity_split(self) -> tuple[DataFrame, DataFrame]:
        if "severity" not in self._splits:
            rows = claimant_rows(self.feats)
            self._splits["severity"] = self._sides(rows, holdout_split(self.spark, self.tables_dir))
        return self._splits["severity"]

    def claim_split(self) -> tuple[DataFrame, DataFrame]:
        if "claim" not in self._splits:
            rows = flagged_rows(self.feats)
            split = stratified_holdout_split(self.spark, self.tables_dir).drop("Claimed")
            self._splits["claim"] = self._sides(rows, split)
        return self._splits["claim"]

    @staticmethod
    def _sides(rows: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
        marked = rows.join(split, "CustomerID")
        return marked.filter(~F.col("IsTest")).drop("IsTest"), marked.filter("IsTest").drop("IsTest")

    def severity_model(self, name: str = "severity_boosted",
                       train: DataFrame | None = None, tag: str | None = None) -> PipelineModel:
        def frame() -> DataFrame:
            rows = self.severity_split()[0] if train is None else train
            return models.as_training_frame(rows, "TotalClaims")
        return models.fit_or_load(self.spark, name, self.path(tag or name), frame)

    def claim_model(self, name: str = "claim_boosted") -> PipelineModel:
        return models.fit_or_load(self.spark, name, self.path(name), lambda: models.as_training_frame(
            self.claim_split()[0], "Claimed"))

    def default_models(self) -> tuple[PipelineModel, PipelineModel]:
        """The boosted claim and severity models."""
        self.feats  # both fits read the label codes, so these are saved first
        claim, severity = models.side_by_side(self.spark, self.claim_model, self.severity_model)
        return claim, severity


def _severity(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    data = ModelData(spark, tables_dir)
    model = data.severity_model(name)
    test = data.severity_split()[1]
    scored = models.predict_severity(model, test.select(
        "CustomerID", *features.FEATURE_COLUMNS, "TotalClaims"))
    return scored.select("CustomerID", F.col("TotalClaims").alias("Actual"), "Predicted")


def severity_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares severity model: held-out claimants' actual and predicted claims."""
    return _severity(spark, tables_dir, "severity_linear")


def severity_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest severity model: held-out claimants' actual and predicted claims."""
    return _severity(spark, tables_dir, "severity_forest")


def severity_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree severity model: held-out claimants' actual and predicted claims."""
    return _severity(spark, tables_dir, "severity_boosted")


def _claim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    data = ModelData(spark, tables_dir)
    model = data.claim_model(name)
    test = data.claim_split()[1]
    scored = models.predict_claim(model, test.select(
        "CustomerID", *features.FEATURE_COLUMNS, "Claimed"))
    return scored.select("CustomerID", F.col("Claimed").alias("Actual"), "ProbClaim", "PredClaimed")


def claim_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic claim model: held-out policies' actual flag and claim probability."""
    return _claim(spark, tables_dir, "claim_logistic")


def claim_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest claim model: held-out policies' actual flag and probability."""
    return _claim(spark, tables_dir, "claim_forest")


def claim_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree claim model: held-out policies' actual flag and probability."""
    return _claim(spark, tables_dir, "claim_boosted")


def score_policies(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every current policy with the saved default models and return the written table.

    Both models are applied in one pass over the features (row-wise, so the
    result does not depend on partitioning). Without ``out_path`` the table goes to a
    new folder under the shared one.
    """
    data = ModelData(spark, tables_dir)
    claim, severity = data.default_models()
    both = models.predict_both(claim, severity, data.feats.select("CustomerID", *features.FEATURE_COLUMNS))
    out_path = out_path or run_folder(spark, "policy_scores")
    both.select("CustomerID", "ProbClaim", "PredClaimed", "PredSeverity").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def feature_importance(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The ten largest shares of total split gain of the two default boosted models.

    Shares are computed from the saved trees' split gains and row counts.
    """
    data = ModelData(spark, tables_dir)
    data.default_models()
    parts = [explain.split_gain_importance(spark, data.path(name), features.FEATURE_COLUMNS)
             .withColumn("ModelName", F.lit(name))
             for name in ("severity_boosted", "claim_boosted")]
    imp = parts[0].unionByName(parts[1])
    w = Window.partitionBy("ModelName").orderBy(F.col("Importance").desc(), F.col("Feature"))
    return (imp.withColumn("Rank", F.row_number().over(w).cast("int"))
            .filter(F.col("Rank") <= top_n)
            .select("ModelName", "Rank", "Feature", "Importance"))


def two_part_pricing(spark: SparkSession, tables_dir: str, expense: float = 0.10,
                     profit: float = 0.05, out_path: str | None = None) -> DataFrame:
    """Price every held-out policy at claim probability x severity x loadings.

    The table is written as headed CSV, to a new folder under the shared one unless
    ``out_path`` is given, and what was written is returned.

    One stratified split of current policies: the claim model learns the flag
    on its training side, the severity model learns total claims of the
    training side's claimants, and both score the held-out side in one pass.
    """
    data = ModelData(spark, tables_dir)
    train, test = data.claim_split()
    claim, severity = models.side_by_side(spark, data.claim_model, lambda: data.severity_model(
        "severity_boosted", train=claimant_rows(train), tag="pricing_severity_boosted"))
    scored = models.predict_both(claim, severity, test.select("CustomerID", *features.FEATURE_COLUMNS))
    loading = 1.0 + expense + profit
    premium = F.col("ProbClaim") * F.col("PredSeverity") * loading
    table = scored.select(
        "CustomerID", "ProbClaim", "PredSeverity", premium.alias("ModelPremium"),
        F.col("TotalPremium").alias("ActualPremium"),
        (premium - F.col("TotalPremium")).alias("PremiumDiff"))
    return written_csv(table, out_path or run_folder(spark, "two_part_pricing"))


def price_uploads(uploads: DataFrame, codes: DataFrame, claim: PipelineModel, severity: PipelineModel,
                  loading: float = 1.15) -> DataFrame:
    """Price raw upload rows (the feed layout) with fitted models and the codes that they learned with.

    One row per file and line, also where a file was uploaded twice. Missing values and text that
    the models never met are filled as in training, so every row gets a price, and equal rows
    get equal ones whatever else was uploaded.
    """
    key = ("SourceFile", "LineNo", "CustomerID")
    typed = cleaning.cast_feed_types(uploads.dropDuplicates(["SourceFile", "LineNo"]))
    texts = {c: F.col(c).cast("string") for c in ("TransactionDate", "Claimed")}
    rows = features.model_features(typed.withColumns(texts), codes, key=key).select(*key, *features.FEATURE_COLUMNS)
    premium = F.col("ProbClaim") * F.col("PredSeverity") * loading
    return models.predict_both(claim, severity, rows).select(
        *key, "ProbClaim", "PredSeverity", premium.alias("ModelPremium"), F.col("TotalPremium").alias("ActualPremium"),
        (premium - F.col("TotalPremium")).alias("PremiumDiff"))


def broker_upload_pricing(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Price new business in broker uploads with the saved default models, next to the premium charged.

    The priced rows are written as headed CSV, to a new folder under the shared one unless
    ``out_path`` is given, and what was written is returned.
    """
    data = ModelData(spark, tables_dir)
    claim, severity = data.default_models()
    priced = price_uploads(read_feed(spark, tables_dir), data.codes, claim, severity)
    return written_csv(priced, out_path or run_folder(spark, "broker_upload_pricing"))


def model_comparison(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit all six models, judge each kind on the same held-out rows and mark the best.

    The results of each kind are written as a headed CSV folder, ``severity`` and ``claim``, under
    ``out_path`` or a new folder under the shared one.
    """
    data = ModelData(spark, tables_dir)
    shared_root(spark)
    # Three models read each held-out side, so it is computed once.
    claimants = data.severity_split()[1].select("CustomerID", *features.FEATURE_COLUMNS, "TotalClaims").checkpoint()
    flagged = data.claim_split()[1].select("CustomerID", *features.FEATURE_COLUMNS, "Claimed").checkpoint()
    names = models.SEVERITY_MODELS + models.CLAIM_MODELS
    fitted = dict(zip(names, models.side_by_side(spark, *[partial(data.severity_model if name in models.SEVERITY_MODELS else data.claim_model, name)
                                                   for name in names])))
    run = F.lit("comparison").alias("RunID")
    amounts = [models.predict_severity(fitted[name], claimants, "PredSeverity").select(
        run, F.lit(name).alias("ModelName"), F.col("TotalClaims").alias("Actual"), "PredSeverity") for name in models.SEVERITY_MODELS]
    flags = [models.predict_claim(fitted[name], flagged).select(
        run, F.lit(name).alias("ModelName"), F.col("Claimed").cast("int").alias("Actual"),
        F.col("PredClaimed").alias("Predicted")) for name in models.CLAIM_MODELS]
    return compare_models(reduce(DataFrame.union, amounts), reduce(DataFrame.union, flags), out_path or run_folder(spark, "model_comparison"))


def compare_models(amounts: DataFrame, flags: DataFrame, out_path: str) -> DataFrame:
    """Metrics of severity predictions (``amounts``) and claim predictions (``flags``), written and returned."""
    severity, claim = evaluation.evaluate_regression(amounts), evaluation.evaluate_classification(flags)
    severity = written_csv(severity.drop("RunID"), f"{out_path}/severity", single_file=True)
    claim = written_csv(claim.drop("RunID"), f"{out_path}/claim", single_file=True)
    run = F.lit("comparison").alias("RunID")
    best = evaluation.model_leaderboard(severity.select(run, "*"), claim.select(run, "*")).select("ModelName", "Kind", "Best")
    return severity.unionByName(claim, allowMissingColumns=True).join(best, "ModelName").select(
        "ModelName", "Kind", "N", "RMSE", "R2", "Accuracy", "Precision", "Recall", "F1", "Best")


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHAP value of every feature for every held-out claimant, of the boosted severity model.

    A row's values add up to its prediction minus the model's mean prediction over the rows
    it was trained on, as the trees' row counts give it.
    """
    data = ModelData(spark, tables_dir)
    model = data.severity_model("severity_boosted")
    test = data.severity_split()[1].select("CustomerID", *features.FEATURE_COLUMNS)
    gbt = model.stages[-1]
    paths = explain.leaf_paths(explain.ensemble_nodes(spark, data.path("severity_boosted")),
                               list(gbt.treeWeights), depth=gbt.getMaxDepth())
    return explain.explain_rows(explain.model_inputs(model, test, "CustomerID"), "CustomerID", "x", paths,
                                features.FEATURE_COLUMNS)


def shap_summary(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Mean absolute SHAP value per feature over all held-out claimants, largest first."""
    values = shap_values(spark, tables_dir)
    return explain.mean_abs_shap(values, top_n).select(
        F.lit("severity_boosted").alias("ModelName"), "Rank", "Feature", "MeanAbsShap")
