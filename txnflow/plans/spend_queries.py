"""Queries on what users do and spend: daily totals, model features, drift and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import monitoring
from txnflow.operators.event_windows import trailing_activity
from txnflow.operators.spend import read_daily_spend, update_daily_spend
from txnflow.plans.topic_queries import good_rows, subject_schemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_table, read_topic
from txnflow.sources.topic_log import before_positions, from_positions


def user_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend per user and currency, filled up to the saved positions and then updated with all later messages."""
    topic, schemas = read_topic(spark, folder), subject_schemas(spark, folder)
    positions = read_table(spark, folder, "resume_offsets")
    table = work_dir(spark, "daily-spend")
    update_daily_spend(spark, table, "run-1", before_positions(topic, positions), schemas)
    update_daily_spend(spark, table, "run-2", from_positions(topic, positions), schemas)
    return read_daily_spend(spark, table)


def features_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day activity of the user up to every transaction, and whether the counterpart was new."""
    fields = ("user_id", "transaction_timestamp_millis", "amount", "currency", "counterpart_id")
    decoded = work_dir(spark, "decoded-transactions")
    good_rows(spark, folder, ("partition", "offset"), fields=fields).drop("schema_id").write.parquet(decoded)
    return trailing_activity(spark.read.parquet(decoded))


def amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's amounts have moved from those of the week before, per currency."""
    return monitoring.amount_drift(good_rows(spark, folder, ("timestamp",), fields=("amount", "currency")))


def activity_forecast(spark: SparkSession, folder: str, moment: str = "2026-03-24T00:00:00Z") -> DataFrame:
    """Expected transactions per user in the week after ``moment``; prints how well the forecast did."""
    forecast = work_dir(spark, "activity-forecast")
    rows = good_rows(spark, folder, ("timestamp",), fields=("user_id",)).select("user_id", "timestamp")
    monitoring.activity_forecast(rows, moment).write.parquet(forecast)
    stored = spark.read.parquet(forecast)
    errors = monitoring.forecast_errors(stored).first()
    print(f"mean error: forecast {errors.forecast_error}, last week again {errors.last_week_error}")
    return stored
