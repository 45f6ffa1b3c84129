"""Feature-job queries: run the streaming running count and read back what its sinks hold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.operators.registry import SubjectSchemas
from txnflow.plans.topic_queries import subject_schemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_table, read_topic, table_path
from txnflow.sources.topic_log import from_positions, stream_stored_topic, write_topic_log
from txnflow.streaming.feature_job import (
    FeatureSinks,
    create_serving_table,
    read_history,
    read_serving,
    read_state,
    run_label,
    start_feature_job,
)

@dataclass
class FeatureRun:
    checkpoint: str
    history: str
    serving: str
    history_format: str


def run_feature_job(
    spark: SparkSession,
    topic: DataFrame | str,
    schemas: SubjectSchemas,
    positions: DataFrame | None = None,
    initial_counts: DataFrame | None = None,
    serving_found: DataFrame | None = None,
    history_format: str = "avro",
    fail_once_at_round: int | None = None,
    files_per_round: int | None = None,
    log_file_rows: int = 1000,
    serving_path: str | None = None,
    message_clock: bool = False,
    on_the_way: Callable[[str, int, DataFrame], DataFrame] | None = None,
) -> FeatureRun:
    """Run the feature job over ``topic`` from ``positions`` (start of every partition when None).

    A path is streamed where the messages are stored. A DataFrame is first
    written as a topic log, in files of ``log_file_rows`` messages.

    With ``fail_once_at_round`` the job fails once between the history and the
    serving write of that round and is started again on its checkpoint; so it
    is after a round in which a sink lost rows. With ``serving_path`` the run
    writes into an existing serving table (created only if absent).
    """
    work = work_dir(spark, "features")
    if not isinstance(topic, str):
        write_topic_log(topic, f"{work}/topic-log", max_records=log_file_rows)
        topic = f"{work}/topic-log"
    run = FeatureRun(f"{work}/checkpoint", f"{work}/history", serving_path or f"{work}/serving", history_format)
    create_serving_table(spark, run.serving, serving_found)
    label = run_label(spark, run.checkpoint)

    def run_to_end():
        stream = stream_stored_topic(spark, topic, files_per_round=files_per_round)
        if positions is not None:
            stream = from_positions(stream, positions)
        sinks = FeatureSinks(
            run.history,
            run.serving,
            run=label,
            history_format=history_format,
            fail_once_at_round=fail_once_at_round,
            fail_marker=f"{work}/failure-injected" if fail_once_at_round is not None else None,
            on_the_way=on_the_way,
        )
        start_feature_job(
            spark, stream, schemas, run.checkpoint, sinks, initial_counts=initial_counts, message_clock=message_clock
        ).awaitTermination()

    try:
        run_to_end()
    except StreamingQueryException as e:
        if "injected failure" not in str(e) and "lost rows" not in str(e):
            raise
        print(f"repeating: {[line for line in str(e).splitlines() if 'injected failure' in line or 'lost rows' in line][0]}")
        run_to_end()
    return run


def _context(spark: SparkSession, folder: str):
    return read_topic(spark, folder), subject_schemas(spark, folder), read_table(spark, folder, "resume_offsets")


def _changelog(run: FeatureRun) -> DataFrame:
    spark = SparkSession.getActiveSession()
    hist = read_history(spark, run.history, run.history_format)
    return hist.select(
        F.col("userId").alias("user_id"), F.col("totalTransactionsCount").alias("total_transactions_count")
    )


def _fresh(spark: SparkSession, folder: str, **kw) -> FeatureRun:
    _, schemas, positions = _context(spark, folder)
    return run_feature_job(spark, table_path(folder, "txn_topic"), schemas, positions=positions, **kw)


def _resumed(spark: SparkSession, folder: str, **kw) -> FeatureRun:
    return _fresh(spark, folder, initial_counts=read_table(spark, folder, "resume_counts"), **kw)


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    return _changelog(_fresh(spark, folder))


def feature_history_avro(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, folder)
    return read_history(spark, run.history, run.history_format)


def feature_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The history as if every message had been processed when it was sent, in folders of those days."""
    run = _fresh(spark, folder, message_clock=True)
    return read_history(spark, run.history)


class OneRowLost:
    """Takes one row from what a sink gets in its first round with rows, once."""

    def __init__(self, sink: str):
        self.sink, self.done = sink, False

    def __call__(self, sink: str, round_id: int, rows: DataFrame) -> DataFrame:
        first = rows.select("user_id", "total_transactions_count").first() if sink == self.sink and not self.done else None
        if first is None:
            return rows
        self.done = True
        return rows.where((F.col("user_id") != first[0]) | (F.col("total_transactions_count") != first[1]))


def audited_features(spark: SparkSession, folder: str, sink: str = "serving") -> DataFrame:
    """What the sinks hold per user after ``sink`` lost a row in one round and the round was repeated."""
    run = _fresh(spark, folder, on_the_way=OneRowLost(sink))
    history = read_history(spark, run.history).groupBy(F.col("userId").alias("user_id")).agg(
        F.count("*").alias("history_rows"), F.max("totalTransactionsCount").alias("history_count")
    )
    serving = read_serving(spark, run.serving).select(
        F.col("user_id").cast("int").alias("user_id"), F.col("total_transactions_count").alias("serving_count")
    )
    return history.join(serving, "user_id", "full")


def features_to_table(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, folder, history_format="parquet")
    hist = read_history(spark, run.history, "parquet")
    return hist.select(
        F.col("userId").alias("user_id"),
        F.col("totalTransactionsCount").alias("total_transactions_count"),
        "bucket_date",
    )


def serving_after_features(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, folder, serving_found=read_table(spark, folder, "serving_snapshot"))
    return read_serving(spark, run.serving)


def features_failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, folder, serving_found=read_table(spark, folder, "serving_snapshot"), fail_once_at_round=0)
    return read_serving(spark, run.serving)


def resume_features(spark: SparkSession, folder: str) -> DataFrame:
    return _changelog(_resumed(spark, folder))


def serving_after_resume(spark: SparkSession, folder: str) -> DataFrame:
    run = _resumed(spark, folder, serving_found=read_table(spark, folder, "serving_snapshot"))
    return read_serving(spark, run.serving)


def export_feature_state(spark: SparkSession, folder: str) -> DataFrame:
    run = _resumed(spark, folder)
    return read_state(spark, run.checkpoint)
