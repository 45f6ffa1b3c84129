"""Readers for the stored tables a job works on.

Every table is one Parquet dataset ``<folder>/<name>.parquet``; the folder is
always an argument.  Readers select only the columns a job needs so the scan
reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_topic(spark: SparkSession, folder: str, table: str = "txn_topic") -> DataFrame:
    """The stored topic: Spark's topic-source columns, one row per message."""
    return read_table(spark, folder, table)


def read_drafts(spark: SparkSession, folder: str, table: str = "txn_drafts") -> DataFrame:
    return read_table(spark, folder, table)


def read_registry(spark: SparkSession, folder: str, table: str = "schema_versions") -> DataFrame:
    return read_table(spark, folder, table)
