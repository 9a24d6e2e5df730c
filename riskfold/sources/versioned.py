"""Tables kept as numbered parquet versions with a small commit log.

Each change writes a new version's folder, then one row to the ``_log`` table
naming it. A ``VersionedTable`` holds the whole table in each version, for small
ones with one writer. Readers take the highest logged version, so a job that dies
before logging leaves the previous version in place and the half-written folder
is overwritten by the next attempt. In a ``MergedTable`` a version holds only what
was delivered, and reading merges the deliveries.
Everything goes through Spark's own reader and writer, so the table may live
on any file system the cluster shares.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskfold.operators.current import latest_versions


#: Delivered rows that a task reduces to the latest ones, in tables too large for the session's number of tasks.
TASK_ROWS = 500_000


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path).select("version", "batch_id")
        except AnalysisException:
            return None

    def latest_version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v or 0)

    def applied(self, batch_id: str) -> bool:
        """True when a batch with this id has already been committed."""
        log = self._log()
        return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/version={version:08d}"

    def versions(self) -> DataFrame | None:
        """The commit log: one row per committed version and its batch id."""
        return self._log()

    def read(self, version: int | None = None) -> DataFrame | None:
        """The latest committed snapshot, or the one of an earlier ``version``."""
        v = self.latest_version() if version is None else version
        return self.spark.read.parquet(self.snapshot_path(v)) if v else None

    def commit(self, df: DataFrame, batch_id: str, partition_key: str | None = None,
               partitions: int | None = None) -> int:
        """Write ``df`` as the next snapshot and log it; returns the new version."""
        v = self.latest_version() + 1
        out = df
        if partition_key:
            n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = df.repartition(n, partition_key)
        out.write.mode("overwrite").parquet(self.snapshot_path(v))
        self._record(v, batch_id)
        return v

    def _record(self, version: int, batch_id: str) -> None:
        entry = self.spark.createDataFrame([(version, batch_id)], "version int, batch_id string")
        # A folder an entry: writers that commit at the same time don't share one.
        entry.coalesce(1).write.parquet(f"{self.log_path}/entry=e{uuid.uuid4().hex}")


class MergedTable(VersionedTable):
    """A keyed table to which each batch adds what it delivers; readers see each key's latest row.

    A batch costs as much as it holds, however large the table is. Writers need no order and
    may commit at the same time: their rows lie in folders of their own, and merging gives the
    same table whichever came first. Rows delivered again change nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "CustomerID", order: str = "ReceivedAt"):
        super().__init__(spark, root)
        self.key, self.order = key, order

    def commit(self, df: DataFrame, batch_id: str) -> int:
        """Add the rows of ``df`` as the next version; returns its number."""
        v = self.latest_version() + 1
        df.write.parquet(f"{self.snapshot_path(v)}/part=p{uuid.uuid4().hex}")
        self._record(v, batch_id)
        return v

    def deliveries(self, version: int | None = None) -> DataFrame | None:
        """Every row delivered up to ``version``, or all."""
        v = self.latest_version() if version is None else version
        if not v:
            return None
        return self.spark.read.parquet(self.root).where(F.col("version") <= v).drop("version", "part")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The latest row of each key, now or as of an earlier ``version``."""
        rows = self.deliveries(version)
        return None if rows is None else self._latest(rows)

    def _latest(self, rows: DataFrame) -> DataFrame:
        tasks = -(-rows.count() // TASK_ROWS)
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return latest_versions(rows, self.key, self.order, partitions=tasks if tasks > usual else None)

    def read_as_of(self, day: dt.date) -> DataFrame | None:
        """The table as it stood at the end of ``day``, by the time rows were delivered."""
        rows, end = self.deliveries(), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        if rows is None:
            return None
        return self._latest(rows.where(F.col(self.order) < F.lit(end).cast(rows.schema[self.order].dataType)))
