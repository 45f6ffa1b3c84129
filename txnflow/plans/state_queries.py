"""Queries over the serving table, the saved job state and the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.operators import schemas as schema_ops, serving
from txnflow.sources.tables import read_registry, read_table


def serving_scan(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "serving_snapshot")
    return table.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("total_transactions_count").cast("int").alias("total_transactions_count"),
    )


def serving_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return serving.state_mismatches(read_table(spark, folder, "serving_snapshot"), read_table(spark, folder, "resume_counts"))


def repair_serving_from_state(spark: SparkSession, folder: str) -> DataFrame:
    state = read_table(spark, folder, "resume_counts").select(
        "user_id", F.col("transactions_count").alias("total_transactions_count")
    )
    return serving.apply_upserts(serving_scan(spark, folder), state)


def schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    return schema_ops.schema_fields(read_registry(spark, folder))


def schema_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    return schema_ops.schema_compatibility(read_registry(spark, folder))
