"""Parquet tables in a folder, one table per ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; later projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policies")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_feed")


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policy_scores")
