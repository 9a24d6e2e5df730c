import datetime as dt
import os

import pytest

from riskfold.operators import current
from riskfold.sources import versioned
from riskfold.sources.versioned import MergedTable, VersionedTable


def test_unlogged_snapshot_from_a_failed_run_is_ignored_and_replaced(spark, scratch):
    root = f"{scratch}/t"
    table = VersionedTable(spark, root)
    table.commit(spark.createDataFrame([("A", 1)], "k string, v int"), "b1")
    # A run that died after writing its snapshot folder but before logging it.
    spark.createDataFrame([("JUNK", 0)], "k string, v int").write.parquet(table.snapshot_path(2))
    assert table.latest_version() == 1
    assert [tuple(r) for r in table.read().collect()] == [("A", 1)]
    assert table.commit(spark.createDataFrame([("B", 2)], "k string, v int"), "b2") == 2
    assert [tuple(r) for r in table.read().collect()] == [("B", 2)]


def test_table_as_of_a_day_ignores_later_deliveries(spark, scratch):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    # Deliveries arrive out of order, B twice, and C only on the last day.
    batches = [[("A", at(2, 23), 2), ("B", at(1, 8), 1)], [("A", at(1, 9), 1), ("B", at(1, 8), 1)], [("A", at(3, 0), 3), ("C", at(3, 1), 1)]]
    table = MergedTable(spark, f"{scratch}/t")
    assert table.read() is None and table.read_as_of(dt.date(2024, 3, 1)) is None
    for n, rows in enumerate(batches):
        table.commit(spark.createDataFrame(rows, "CustomerID string, ReceivedAt timestamp_ntz, v int"), f"b{n}")
    states = {day: {r["CustomerID"]: r["v"] for r in table.read_as_of(dt.date(2024, *day)).collect()}
              for day in ((2, 29), (3, 1), (3, 2), (3, 3), (3, 9))}
    assert states == {(2, 29): {}, (3, 1): {"A": 1, "B": 1}, (3, 2): {"A": 2, "B": 1},
                      (3, 3): {"A": 3, "B": 1, "C": 1}, (3, 9): {"A": 3, "B": 1, "C": 1}}


def test_latest_versions_sort_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    """Rows are dealt out by key before they are reduced, over more tasks where the table is large."""
    rows = spark.range(4000).selectExpr("concat('P', id % 2000) AS CustomerID", "timestamp_ntz '2024-01-01' + make_dt_interval(int(id)) AS ReceivedAt", "id AS Age")
    plan = current.latest_versions(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
    table = MergedTable(spark, f"{scratch}/t")
    table.commit(rows, "all")
    monkeypatch.setattr(versioned, "TASK_ROWS", 100)
    latest = table.read()
    assert latest.rdd.getNumPartitions() == 40
    assert latest.count() == 2000 and latest.where("Age < 2000").count() == 0
