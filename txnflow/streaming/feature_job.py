"""The streaming feature job: running count per user, delivered to three sinks.

    topic (from start positions) -> decode -> good messages -> running count
        -> foreachBatch: console preview, history files by UTC processing day,
           serving table (upsert by user, last write wins)

Each round is audited before it counts: the sinks first stage what they received,
and if one of them received fewer rows than the changelog has, the round fails and
is repeated. Every sink is idempotent per round, so a round replayed after a failure changes
nothing: history files get names fixed by (run, round, task), a file that
exists is never written again and a delivered round is marked and skipped;
serving changes are one commit per round.  The processing day
is computed inside the streaming plan from ``current_timestamp()``, which is
fixed per round and kept when a round is replayed.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from txnflow.functions import fs
from txnflow.operators import tables
from txnflow.operators.messages import decode_messages
from txnflow.operators.registry import SubjectSchemas
from txnflow.operators.reports import utc_day
from txnflow.sources.topic_log import TOPIC_SCHEMA, from_positions, next_offsets, stream_stored_topic
from txnflow.streaming.running_count import CountedRounds, read_counts, save_initial_counts
from txnflow.streaming.runner import with_conf

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
#: A task of the history writes about so many rows at most.
HISTORY_TASK_ROWS = 1_000_000
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("totalTransactionsCount", T.IntegerType()),
        T.StructField("bucket_date", T.StringType()),
    ]
)
SERVING_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("total_transactions_count", T.IntegerType())]
)


class InjectedFailure(RuntimeError):
    """Raised on purpose between two sinks to exercise recovery."""


class LostRows(RuntimeError):
    """A sink received fewer rows than the round's changelog has."""

    def __init__(self, round_id: int, lost: dict[str, int]):
        self.round_id, self.lost = round_id, lost
        super().__init__(f"round {round_id} lost rows: " + ", ".join(f"{n} in {sink}" for sink, n in lost.items()))


def _print_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        users, counts = (batch.column(i).cast(pa.string()) for i in (0, 1))
        lines = pc.binary_join_element_wise(users, counts, " -> ", null_handling="replace", null_replacement="None")
        print(pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py(), flush=True)
        yield batch.slice(0, 0)


def print_changelog(batch: DataFrame) -> None:
    """Print every changelog row to the console of the executor that holds it."""
    rows = batch.select("user_id", "total_transactions_count")
    rows.mapInArrow(_print_rows, rows.schema).write.format("noop").mode("overwrite").save()


@dataclass
class FeatureSinks:
    """``foreachBatch`` fan-out of the changelog to console, history and serving table.

    ``progress_path`` adds a table of how many messages each label brought per
    round. ``on_the_way`` may change what a sink gets (sink, round, rows), which
    shows that the audit works. After every ``fold_every`` rounds the serving
    table is folded, so that a read never meets more commits than that.

    Every sink reads the changelog anew, so it should be cheap to list and the
    same each time. The history is written by ``history_tasks`` tasks, or by
    more of them in a round with many changes.
    """

    history_path: str | None
    serving_path: str | None
    run: str = "r0"
    history_format: str = "avro"
    history_tasks: int = 16
    console: bool = True
    fail_once_at_round: int | None = None
    fail_marker: str | None = None
    progress_path: str | None = None
    on_the_way: Callable[[str, int, DataFrame], DataFrame] | None = None
    fold_every: int = 100

    def __call__(self, batch: DataFrame, round_id: int) -> None:
        # The sinks' row counts come from the plan that ran, and adaptive plans drop them where nothing arrives.
        with_conf(batch.sparkSession, {"spark.sql.adaptive.enabled": "false"}, lambda: self._deliver(batch, round_id))

    def _deliver(self, batch: DataFrame, round_id: int) -> None:
        spark = batch.sparkSession
        name = f"{self.run}-{round_id:012d}"
        received: dict[str, Observation] = {}

        def sent_to(sink: str) -> DataFrame:
            rows = self.on_the_way(sink, round_id, batch) if self.on_the_way else batch
            received[sink] = Observation()
            return rows.observe(received[sink], F.count(F.lit(1)).alias("rows"))

        changes = batch.count()
        if self.console:
            print_changelog(sent_to("console"))
        history = self._staged_history(spark, sent_to("history"), name, changes) if self.history_path else None
        serving = self._staged_serving(spark, sent_to("serving"), name) if self.serving_path else None
        # A sink that holds the round already, from before a failure, received nothing now.
        skipped = {sink for sink, staged in (("history", history), ("serving", serving)) if staged is None}
        lost = {sink: changes - seen.get.get("rows", 0) for sink, seen in received.items() if sink not in skipped}
        lost = {sink: rows for sink, rows in lost.items() if rows}
        if lost:
            raise LostRows(round_id, lost)
        if history:
            self._publish_history(spark, history, name)
        if self.fail_once_at_round is not None and round_id >= self.fail_once_at_round and self.fail_marker:
            if fs.write_text_once(spark, self.fail_marker, f"failed at round {round_id}"):
                raise InjectedFailure(f"injected failure after the history write of round {round_id}")
        if serving:
            tables.finish_commit(spark, self.serving_path, name, serving)
            if (round_id + 1) % self.fold_every == 0:
                tables.fold_commits(spark, self.serving_path, read_serving(spark, self.serving_path))
        if self.progress_path:
            per_label = batch.groupBy("label").agg(F.count("*").alias("messages"))
            tables.write_commit(spark, self.progress_path, name, per_label)

    def _staged_serving(self, spark: SparkSession, batch: DataFrame, name: str) -> str | None:
        latest = batch.groupBy("user_id").agg(F.max("total_transactions_count").alias("total_transactions_count"))
        rows = latest.select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.col("total_transactions_count").cast("int").alias("total_transactions_count"),
        )
        return tables.stage_commit(spark, self.serving_path, name, rows)

    def _staged_history(self, spark: SparkSession, batch: DataFrame, name: str, changes: int) -> str | None:
        """Write the round's history out of readers' sight; None if it was delivered before."""
        # Follows from the round alone, so that a replay deals its rows to the same tasks on any cluster.
        tasks = max(self.history_tasks, -(-changes // HISTORY_TASK_ROWS))
        # Rows are unique by (user, count): hashing both spreads a hot user over all writer
        # tasks and gives every task the same rows when a round is replayed.
        rows = batch.select(
            F.col("user_id").cast("int").alias("userId"),
            F.col("total_transactions_count").cast("int").alias("totalTransactionsCount"),
            "bucket_date",
        ).repartition(tasks, "userId", "totalTransactionsCount")
        # In this order a replayed task cuts its files at the same rows.
        rows = rows.sortWithinPartitions("bucket_date", "userId", "totalTransactionsCount")
        if self.history_format == "parquet":
            return tables.stage_commit(spark, self.history_path, name, rows, partition_by=["bucket_date"])
        if fs.exists(spark, f"{self.history_path}/_rounds/{name}"):
            return None
        staging = f"{self.history_path}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy("bucket_date").format(AVRO_FORMAT).save(staging)
        return staging

    def _publish_history(self, spark: SparkSession, staged: str, name: str) -> None:
        if self.history_format == "parquet":
            tables.finish_commit(spark, self.history_path, name, staged)
            return
        for path in fs.list_files(spark, staged):
            bucket = re.search(r"bucket_date=([^/]+)/", path)
            task = re.search(r"part-(\d+).*?[.]c(\d+)", path)
            if not bucket or not task:
                raise RuntimeError(f"unexpected history file {path}")
            # A task writes several files where Spark limits the rows of one.
            part = f"{int(task.group(1)):05d}-{int(task.group(2)):05d}"
            target = f"{self.history_path}/bucket_date={bucket.group(1)}/transactions-{name}-{part}.avro"
            if not fs.rename(spark, path, target) and not fs.exists(spark, target):
                raise RuntimeError(f"could not move {path} to {target}")
        fs.delete_own(spark, staged)
        fs.write_text_once(spark, f"{self.history_path}/_rounds/{name}", "delivered")


def run_label(spark: SparkSession, checkpoint: str) -> str:
    """Label of the run that owns ``checkpoint``: fixed at its first start, kept across restarts.

    Labels sort by first-start time, so when a new checkpoint (a run without
    state) writes to the same serving table, its writes order after the older
    run's, and a restarted run replays its rounds under the same names.
    """
    path = f"{checkpoint}-run-label"
    if not fs.exists(spark, path):
        fs.write_text_once(spark, path, f"r{int(time.time() * 1000):013d}")
    return fs.read_text(spark, path).strip()


def start_positions(spark: SparkSession, stored_topic: str, checkpoint: str, topic_name: str = "transactions") -> DataFrame:
    """Where the job that owns ``checkpoint`` begins: behind the last message that the topic held at its first start.

    The positions are found once and kept beside the checkpoint, so a restart
    misses nothing that arrived meanwhile.
    """
    kept = f"{checkpoint}-start"
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])
    if not tables.committed_folders(spark, kept):
        held = spark.read.schema(TOPIC_SCHEMA).parquet(stored_topic).where(F.col("topic") == topic_name)
        tables.write_commit(spark, kept, "start", next_offsets(held).select("partition", F.col("next").alias("next_offset")))
    return tables.read_commits(spark, kept, schema).select(F.lit(topic_name).alias("topic"), "partition", "next_offset")


def counts_table(checkpoint: str) -> str:
    """The per-user counts of the job that owns ``checkpoint``, kept beside it."""
    return f"{checkpoint}-counts"


def counted_events(
    topic_stream: DataFrame, schemas: SubjectSchemas, message_clock: bool = False, by_partition: bool = False
) -> DataFrame:
    """One row per good message: ``user_id, label`` and the processing day ``bucket_date``.

    The label is the message's partition with ``by_partition``, else null, so
    that a user's new messages are counted as one range. With ``message_clock``
    every message is processed at its own timestamp: the label is that day, and
    so is the processing day. A user's counts then rise from day to day, given
    that each round holds whole days.
    """
    needed = ("timestamp",) if message_clock else ("partition",) if by_partition else ()
    decoded = decode_messages(topic_stream, schemas, needed, fields=("user_id",))
    label = utc_day(F.col("timestamp")) if message_clock else F.col("partition") if by_partition else F.lit(None)
    label = label.cast("string")
    good = decoded.filter(F.col("problem").isNull()).select(F.col("user_id").cast("int").alias("user_id"), label.alias("label"))
    return good.withColumn("bucket_date", F.col("label") if message_clock else utc_day(F.current_timestamp()))


def start_feature_job(
    spark: SparkSession,
    topic_stream: DataFrame,
    schemas: SubjectSchemas,
    checkpoint: str,
    sinks: FeatureSinks,
    initial_counts: DataFrame | None = None,
    available_now: bool = True,
    interval: str = "60 seconds",
    message_clock: bool = False,
):
    """Start the job; ``checkpoint`` holds its positions, and the per-user counts lie beside it.

    ``initial_counts`` (``user_id, transactions_count``) are where the counts
    begin at the first start, e.g. an export of an earlier job's state.
    """
    counts = counts_table(checkpoint)
    if initial_counts is not None:
        save_initial_counts(spark, counts, initial_counts)
    rounds = CountedRounds(counts, sinks, sinks.fold_every)
    stream = counted_events(topic_stream, schemas, message_clock, by_partition=sinks.progress_path is not None)
    writer = stream.writeStream.foreachBatch(rounds).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_on_live_topic(spark: SparkSession, stored_topic: str, schemas: SubjectSchemas, work: str, available_now: bool = True):
    """Start the job, or start it again, on a topic that still grows; all it keeps lies under ``work``.

    It takes every message that arrives behind the topic's end at the first start.
    """
    checkpoint = f"{work}/checkpoint"
    positions = start_positions(spark, stored_topic, checkpoint)
    create_serving_table(spark, f"{work}/serving", None)
    sinks = FeatureSinks(
        f"{work}/history", f"{work}/serving", run=run_label(spark, checkpoint), progress_path=f"{work}/progress"
    )
    stream = from_positions(stream_stored_topic(spark, stored_topic), positions)
    return start_feature_job(spark, stream, schemas, checkpoint, sinks, available_now=available_now, interval="0 seconds")


def first_start_report(spark: SparkSession, stored_topic: str, work: str) -> DataFrame:
    """Per topic partition: where the job of :func:`start_on_live_topic` began, where the topic ends, and what was counted."""
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("messages", T.LongType())])
    progress = tables.read_commits(spark, f"{work}/progress", schema)
    counted = progress.groupBy(F.col("label").cast("int").alias("partition")).agg(F.sum("messages").alias("counted"))
    ends = next_offsets(spark.read.parquet(stored_topic))
    starts = start_positions(spark, stored_topic, f"{work}/checkpoint").drop("topic")
    return ends.join(starts, "partition", "left").join(counted, "partition", "left").select(
        "partition",
        F.coalesce("next_offset", F.lit(0)).cast("long").alias("start_offset"),
        F.col("next").alias("end_offset"),
        F.coalesce("counted", F.lit(0)).cast("long").alias("counted"),
    )


def read_history(spark: SparkSession, history_path: str, history_format: str = "avro") -> DataFrame:
    """The changelog history written by the job, with ``bucket_date`` from the folder names."""
    if history_format == "parquet":
        rows = tables.read_commits(spark, history_path, HISTORY_SCHEMA, partition_by=["bucket_date"])
        return rows.drop(tables.COMMIT_COLUMN)
    if not fs.exists(spark, history_path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.format(AVRO_FORMAT).schema(HISTORY_SCHEMA).load(history_path)


def create_serving_table(spark: SparkSession, serving_path: str, found: DataFrame | None) -> None:
    """Create the serving table if absent, holding ``found`` (the table as found) as its base."""
    base = found if found is not None else spark.createDataFrame([], SERVING_SCHEMA)
    tables.write_commit(
        spark,
        serving_path,
        "base",
        base.select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.col("total_transactions_count").cast("int").alias("total_transactions_count"),
        ),
    )


def read_serving(spark: SparkSession, serving_path: str) -> DataFrame:
    """Current serving rows: per user, the value of the last commit that wrote it.

    The base commit (the table as found) is ordered before every round
    commit; round commits order by run label, then round.
    """
    rows = tables.read_commits(spark, serving_path, SERVING_SCHEMA)
    order = F.struct(
        F.when(F.col(tables.COMMIT_COLUMN) == "base", F.lit(0)).otherwise(F.lit(1)), F.col(tables.COMMIT_COLUMN)
    )
    return tables.latest_per_key(rows.withColumn("_order", order), "user_id", F.col("_order")).select(
        "user_id", "total_transactions_count"
    )


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-user counts that the job has reached (``user_id, transactions_count``)."""
    return read_counts(spark, counts_table(checkpoint)).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("last").cast("int").alias("transactions_count")
    )
