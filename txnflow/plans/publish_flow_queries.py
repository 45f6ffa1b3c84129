"""End-to-end queries: publish drafts to a new topic, then count or back up what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.operators.topics import append_to_topics
from txnflow.plans.backup_queries import LARGE_ROUND, run_backup
from txnflow.plans.feature_queries import run_feature_job
from txnflow.plans.producer_queries import MAIN_TOPIC, publish_drafts, writer_version
from txnflow.plans.topic_queries import subject_schemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_drafts
from txnflow.streaming.backup_job import read_backup
from txnflow.streaming.feature_job import read_serving


def published_topics(spark: SparkSession, folder: str) -> str:
    """Publish the drafts to new topics; returns the folder that holds them."""
    root = work_dir(spark, "topics")
    append_to_topics(publish_drafts(read_drafts(spark, folder), writer_version(spark, folder)), root)
    return root


def publish_and_count(spark: SparkSession, folder: str) -> DataFrame:
    """Serving table after the feature job ran from the start of the newly published topic."""
    run = run_feature_job(spark, published_topics(spark, folder), subject_schemas(spark, folder))
    return read_serving(spark, run.serving).select(
        F.col("user_id").cast("int").alias("user_id"), "total_transactions_count"
    )


def publish_and_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Backup of the newly published topic, read back."""
    topic = spark.read.parquet(published_topics(spark, folder)).where(F.col("topic") == MAIN_TOPIC)
    table = run_backup(spark, topic, subject_schemas(spark, folder), work_dir(spark, "backup"), round_limit=LARGE_ROUND)
    return read_backup(spark, table).select(
        "user_id",
        "transaction_timestamp_millis",
        "amount",
        "currency",
        "counterpart_id",
        "ingestion_date",
        "channel",
    )
