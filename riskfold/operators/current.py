"""Current policies: the most recently received version of each policy.

Rows are dealt out by policy id before they are reduced, with an aggregate that keeps
``max(struct(ReceivedAt, row))``. That aggregate sorts whole rows. Reducing each task's input
first would sort all that one task reads, which for well compressed files is millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(records: DataFrame, key: str = "CustomerID",
                    version: str = "ReceivedAt", columns: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so the tie between
    them does not matter; ``max`` over the whole struct keeps the choice
    deterministic anyway. ``columns`` limits the carried columns (all by default)
    so that callers needing a few fields shuffle only those. Rows are dealt over ``partitions``, or
    as many as the session has for shuffles.
    """
    columns = [c for c in (columns or records.columns) if c not in (key, version)]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in columns])
    carried = records.select(key, version, *columns)
    dealt = carried.repartition(partitions, key) if partitions else carried.repartition(key)
    reduced = dealt.groupBy(key).agg(F.max(packed).alias("_latest"))
    order = [c for c in records.columns if c == key or c == version or c in columns]
    return reduced.select(
        *[F.col(key) if c == key else
          F.col("_latest._v").alias(version) if c == version else
          F.col(f"_latest.{c}").alias(c) for c in order])
