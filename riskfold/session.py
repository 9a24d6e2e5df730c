"""Session helpers and shared storage locations.

Intermediate tables, fitted models and streaming progress live under the
shared folder that the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session; nothing here writes to machine-local temporary storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Adaptive execution coalesces small shuffle partitions towards the advisory
# size and splits skewed join partitions, so a generous shuffle partition count
# serves both small and very large inputs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Remove checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "riskfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also points the SparkContext checkpoint directory there, so that
    ``DataFrame.checkpoint()`` and MLlib's tree checkpointing use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = root.rstrip("/")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/riskfold/runs/{purpose}/{uuid.uuid4().hex}"


def input_fingerprint(df: DataFrame) -> str:
    """A short, stable name for the files behind a DataFrame and their state.

    Path, size and time of change of every file take part, so a file rewritten in place gives
    another name. Files are listed and hashed by Spark; one number reaches the driver.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    mixed = df.select(file.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    return f"{(mixed or 0) % 2**64:016x}"


def model_folder(spark: SparkSession, name: str, fingerprint: str) -> str:
    """Where a fitted model for one input is saved and found again."""
    return f"{shared_root(spark)}/riskfold/models/{fingerprint}/{name}"
