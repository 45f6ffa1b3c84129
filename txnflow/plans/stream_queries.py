"""Continuous variants: per-user totals as an update stream, publishing drafts as they arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnflow.operators import tables
from txnflow.operators.messages import decode_messages
from txnflow.operators.validate import validate_json
from txnflow.plans.producer_queries import DEAD_LETTER_TOPIC, MAIN_TOPIC, route_checked, writer_version
from txnflow.plans.topic_queries import subject_schemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_drafts, table_path
from txnflow.sources.topic_log import stream_stored_topic
from txnflow.streaming.feature_job import run_label
from txnflow.streaming.runner import ROCKSDB_PROVIDER, run_to_end, stop_after_rounds, with_conf

TOTALS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.IntegerType()), T.StructField("total_transactions_count", T.LongType())]
)
DRAFTS_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class TotalsSink:
    """Commit each round's changed totals to a keyed table (one commit per round, replay-safe).

    Commits are named by the run label of the checkpoint, then the round, so
    later runs writing to the same table order after earlier ones.
    """

    table: str
    run: str

    def __call__(self, batch: DataFrame, round_id: int) -> None:
        tables.write_commit(batch.sparkSession, self.table, f"{self.run}-{round_id:012d}", batch)


def stream_transactions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user totals kept by a streaming aggregation in update mode.

    Each round emits only the users whose total changed; the keyed table keeps
    the last emitted total per user.
    """
    work = work_dir(spark, "totals")
    stream = stream_stored_topic(spark, table_path(folder, "txn_topic"))
    decoded = decode_messages(stream, subject_schemas(spark, folder), ("partition",), fields=("user_id",))
    totals = (
        decoded.filter(F.col("problem").isNull())
        .groupBy(F.col("user_id").cast("int").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("total_transactions_count"))
    )
    table, checkpoint = f"{work}/totals", f"{work}/checkpoint"
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(TotalsSink(table, run_label(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    run_to_end(writer)
    rows = tables.read_commits(spark, table, TOTALS_SCHEMA)
    return tables.latest_per_key(rows.withColumn("_order", F.col(tables.COMMIT_COLUMN)), "user_id", F.col("_order")).select(
        "user_id", "total_transactions_count"
    )


def write_drafts_log(drafts: DataFrame, path: str) -> None:
    """Lay drafts out in creation order for streaming.

    The number of files depends on the cluster and not on the drafts, so rounds
    of some files take a share of any backlog.
    """
    files = 4 * max(1, drafts.sparkSession.sparkContext.defaultParallelism)
    (
        drafts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DRAFTS_SCHEMA.fields])
        .repartitionByRange(files, "created_at", "draft_id")
        .sortWithinPartitions("created_at", "draft_id")
        .write.parquet(path)
    )


def publish_stream(drafts_stream: DataFrame, version) -> DataFrame:
    """Streaming publish: each draft_id once (state keyed by draft_id), validated, encoded or dead-lettered."""
    once = drafts_stream.select("draft_id", "payload").dropDuplicates(["draft_id"])
    checked = validate_json(once, "payload", version.spec, ["draft_id", "payload"])
    return route_checked(checked, version, MAIN_TOPIC, DEAD_LETTER_TOPIC)


def stream_publish_drafts(
    spark: SparkSession, folder: str, first_run_rounds: int = 1, files_per_round: int = 16
) -> DataFrame:
    """Publish drafts arriving as a stream; stop after some rounds, restart, read what was sent.

    The topic here is a folder written by Spark's file sink, which commits each
    round once; the checkpoint holds the draft ids already sent.
    """
    work = work_dir(spark, "publish-stream")
    log = f"{work}/drafts-log"
    write_drafts_log(read_drafts(spark, folder), log)
    version = writer_version(spark, folder)
    out, checkpoint = f"{work}/published", f"{work}/checkpoint"

    def writer():
        stream = spark.readStream.schema(DRAFTS_SCHEMA).option("maxFilesPerTrigger", files_per_round).parquet(log)
        return (
            publish_stream(stream, version)
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", out)
        )

    # The sent ids are kept on disk, as they grow with the drafts.
    keep = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    first = with_conf(spark, keep, writer().trigger(processingTime="0 seconds").start)
    stop_after_rounds(first, first_run_rounds)
    with_conf(spark, keep, lambda: run_to_end(writer()))
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(out).select("draft_id", "topic", "value")
