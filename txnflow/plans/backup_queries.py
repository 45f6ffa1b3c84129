"""Backup queries: run the streaming backup, then read, slice, register, snapshot or compact it."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnflow.operators import tables
from txnflow.operators.messages import good_messages
from txnflow.operators.restore import write_restored_topic
from txnflow.plans.topic_queries import BACKUP_COLUMNS, subject_schemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_table, read_topic
from txnflow.sources.topic_log import before_positions, from_positions
from txnflow.streaming.backup_job import (
    BACKUP_SCHEMA,
    PARTITIONS,
    ROUND_LIMIT,
    STORED_SCHEMA,
    BackupRounds,
    WaitingClock,
    back_up,
    merge_small_dates,
    partition_text,
    read_backup,
    read_backup_log,
)

#: Round size of jobs whose result is the table, not how it was filled.
LARGE_ROUND = 10_000_000

#: Rounds small enough to leave several files for each date.
MERGED_ROUND = 20_000

#: Replays of a stored topic start here, on a clock that moves only while the job waits.
REPLAY_START = datetime(2026, 4, 1, tzinfo=timezone.utc)


def run_backup(
    spark: SparkSession,
    topic: DataFrame,
    schemas,
    work: str,
    round_limit: int = ROUND_LIMIT,
    stop_after: int | None = None,
) -> str:
    """Back up ``topic`` from its earliest message in rounds of at most ``round_limit``; returns the table path.

    With ``stop_after`` the job is stopped once that many rounds are committed
    and then started again, as after a planned stop.
    """
    table = f"{work}/backup"
    if stop_after:
        back_up(BackupRounds(table, schemas, clock=WaitingClock(REPLAY_START)), topic, round_limit, stop_after)
    back_up(BackupRounds(table, schemas, clock=WaitingClock(REPLAY_START)), topic, round_limit)
    return table


def _backup(spark: SparkSession, folder: str, **kw) -> str:
    return run_backup(spark, read_topic(spark, folder), subject_schemas(spark, folder), work_dir(spark, "backup"), **kw)


def backup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_backup(spark, _backup(spark, folder)).select(*BACKUP_COLUMNS)


def resume_backup(spark: SparkSession, folder: str) -> DataFrame:
    return read_backup(spark, _backup(spark, folder, stop_after=2)).select(*BACKUP_COLUMNS)


def backup_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The log of the backup's rounds: when each started and what became of its messages."""
    return read_backup_log(spark, _backup(spark, folder)).drop("next_offsets")


def backup_date_slice(spark: SparkSession, folder: str, date: str = "2026-03-15") -> DataFrame:
    """One ingestion date of the backup; the filter prunes to that date's folder."""
    table = read_backup(spark, _backup(spark, folder, round_limit=LARGE_ROUND))
    return table.filter(F.col("ingestion_date") == date).select(*BACKUP_COLUMNS)


def register_backup_table(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Register the backup folder as a partitioned catalog table and count rows per date through it.

    The table is created before the job's first round, as a deployment would;
    partitions written since are discovered with ``recoverPartitions``.
    """
    work = work_dir(spark, "backup")
    name = name or f"txn_backup_{uuid.uuid4().hex[:8]}"
    columns = T.StructType([*STORED_SCHEMA.fields, T.StructField(tables.COMMIT_COLUMN, T.StringType())])
    tables.register_table(spark, name, f"{work}/backup/commits", columns, [tables.COMMIT_COLUMN, *PARTITIONS])
    run_backup(spark, read_topic(spark, folder), subject_schemas(spark, folder), work, round_limit=LARGE_ROUND)
    spark.catalog.recoverPartitions(name)
    rows = spark.table(name).where("not set_aside")
    return rows.groupBy(partition_text("ingestion_date")).agg(F.count(F.lit(1)).alias("transactions"))


def merge_backup_files(spark: SparkSession, folder: str) -> DataFrame:
    """The backup after the dates that its rounds left in many small files were written anew."""
    table = _backup(spark, folder, round_limit=MERGED_ROUND)
    merge_small_dates(spark, table)
    return read_backup(spark, table).select(*BACKUP_COLUMNS)


def restore_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the lost topic from its backup, and move the feature job's saved positions along."""
    table = _backup(spark, folder, round_limit=LARGE_ROUND)
    latest = subject_schemas(spark, folder).latest
    work = work_dir(spark, "restored-topic")
    positions = read_table(spark, folder, "resume_offsets")
    write_restored_topic(read_backup(spark, table), latest, positions, work)
    return spark.read.parquet(f"{work}/messages").select("partition", "old_offset", F.col("offset").alias("new_offset"), "value", "consumed")


def _base_and_delta(spark: SparkSession, folder: str) -> str:
    """Write the backup as a base commit (before the saved positions) and a delta commit (the rest)."""
    positions = read_table(spark, folder, "resume_offsets")
    topic, schemas = read_topic(spark, folder), subject_schemas(spark, folder)

    def rows(messages: DataFrame) -> DataFrame:
        return good_messages(messages, schemas, ("topic", "partition", "offset")).select(
            tables.record_key("topic", "partition", "offset").alias("record_key"),
            *[c for c in BACKUP_SCHEMA.fieldNames() if c != "record_key"],
        )

    # Positions apply before decoding, so each message is decoded once.
    earlier, later = rows(before_positions(topic, positions)), rows(from_positions(topic, positions))
    table = work_dir(spark, "commits")
    tables.write_commit(spark, table, "0000-base", earlier, partition_by=["ingestion_date"])
    tables.write_commit(spark, table, "0001-delta", later, partition_by=["ingestion_date"])
    return table


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    table = _base_and_delta(spark, folder)
    rows = tables.read_commits(spark, table, BACKUP_SCHEMA, partition_by=["ingestion_date"])
    return rows.withColumn("ingestion_date", partition_text("ingestion_date")).select(*BACKUP_COLUMNS)


def compact_backup(spark: SparkSession, folder: str) -> DataFrame:
    table = _base_and_delta(spark, folder)
    snapshot = tables.read_commits(spark, table, BACKUP_SCHEMA, partition_by=["ingestion_date"]).drop(tables.COMMIT_COLUMN)
    target = work_dir(spark, "compacted")
    tables.compact(spark, snapshot, target, partition_by=["ingestion_date"])
    return read_backup(spark, target).select(*BACKUP_COLUMNS)
