"""Field-by-field validation of raw upload rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.parsing import (
    is_missing_text, is_plain_number, parse_bool, parse_timestamp)
from riskfold.schema import NUMERIC_COLUMNS, POLICY_COLUMNS


def bad_columns(numeric: list[str] | None = None) -> F.Column:
    """Names of present fields that cannot be read as their column's type.

    Missing fields (null, empty or a missing-value token) are never bad.
    Names follow the table's column order.
    """
    numeric = numeric or NUMERIC_COLUMNS
    checks = []
    for name in POLICY_COLUMNS:
        c = F.col(name)
        if name in numeric:
            bad = ~is_plain_number(c)
        elif name == "TransactionDate":
            bad = parse_timestamp(c, allow_t=True).isNull()
        elif name == "Claimed":
            bad = parse_bool(c).isNull()
        else:
            continue
        checks.append(F.when(~is_missing_text(c) & bad, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def flag_rows(feed: DataFrame) -> DataFrame:
    """Raw rows with their list of bad columns."""
    return feed.withColumn("BadColumns", bad_columns())


def quarantine_report(flagged: DataFrame) -> DataFrame:
    """One row per distinct (SourceFile, LineNo) of quarantined rows, with their bad fields.

    Rows equal in SourceFile and LineNo are copies of one upload line, so the
    report keeps one of them.
    """
    return (flagged.select("SourceFile", "LineNo", "CustomerID", "BadColumns")
            .dropDuplicates(["SourceFile", "LineNo"]))
