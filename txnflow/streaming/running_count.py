"""Per-user running transaction counts, kept from round to round of a stream.

For every event the user's count goes up by one and the new count is emitted, so
a user with n events gets counts 1..n (or c+1..c+n when started from a saved
count c).  Events may carry a label, such as the day on which they were sent;
within a round a user's counts rise in the order of the labels.  Counts never
expire and no watermark is used: events count however late they are.

The counts are a table of commits, one per round, which holds ranges of counts:
one row per user and label. A round adds up its events per user, joins them to
the counts that the rounds before it left, and stages its ranges; they are
committed once the round is delivered, so a repeated round counts from the same
place. Nothing is handled user by user outside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from txnflow.operators import tables

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("bucket_date", T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)
#: Sorts before the commit of every round.
SAVED_COUNTS = "0-saved"
#: A user's new counts are listed in runs of this length, which spread over all tasks.
RANGE_LENGTH = 10_000


def save_initial_counts(spark: SparkSession, table: str, counts: DataFrame) -> None:
    """Let the job begin from ``counts`` (``user_id, transactions_count``), unless it has begun already."""
    per_user = counts.groupBy(F.col("user_id").cast("int").alias("user_id")).agg(
        F.sum(F.col("transactions_count").cast("long")).alias("last")
    )
    tables.write_commit(spark, table, SAVED_COUNTS, _stored(per_user))


def _stored(per_user: DataFrame) -> DataFrame:
    """Counts reached per user in the columns of the table."""
    return per_user.select(
        *[(F.col(f.name) if f.name in per_user.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in COUNTS_SCHEMA]
    )


def read_counts(spark: SparkSession, table: str, before: str | None = None) -> DataFrame:
    """The count that each user has reached (``user_id, last``); with ``before``, ahead of that round's commit."""
    return tables.read_commits(spark, table, COUNTS_SCHEMA, before=before).groupBy("user_id").agg(F.max("last").alias("last"))


def new_ranges(events: DataFrame, reached: DataFrame) -> DataFrame:
    """The counts ``first`` to ``last`` that each user's new events bring, per label."""
    fresh = events.groupBy("user_id", "label", "bucket_date").agg(F.count(F.lit(1)).alias("events"))
    rows = fresh.withColumn("new", F.lit(True)).unionByName(
        reached.select("user_id", F.col("last").alias("events"), F.lit(False).alias("new")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("user_id").orderBy("new", "label", "bucket_date").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("last", F.sum("events").over(so_far)).where("new")
    return counted.withColumn("first", F.col("last") - F.col("events") + 1).select(*COUNTS_SCHEMA.names)


def dealt_ranges(ranges: DataFrame) -> DataFrame:
    """The same counts in shorter ranges, which are spread over all tasks."""
    spark = ranges.sparkSession
    # A fixed number of tasks: the ranges are few bytes, but one of them may stand for very many rows.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    begins = ranges.withColumn("begin", F.explode(F.sequence("first", "last", F.lit(RANGE_LENGTH).cast("long"))))
    end = F.least(F.col("last"), F.col("begin") + RANGE_LENGTH - 1)
    runs = begins.select("user_id", "label", "bucket_date", F.col("begin").alias("first"), end.alias("last"))
    return runs.repartition(tasks, "user_id", "first")


def listed_counts(ranges: DataFrame) -> DataFrame:
    """One row per count: ``user_id, total_transactions_count, label, bucket_date``."""
    return ranges.select(
        "user_id", F.explode(F.sequence("first", "last")).alias("total_transactions_count"), "label", "bucket_date"
    )


@dataclass
class CountedRounds:
    """``foreachBatch`` function: counts a round's events and hands the changelog to ``deliver``.

    Takes ``user_id, label, bucket_date``, one row per event.
    """

    table: str
    deliver: Callable[[DataFrame, int], None]
    fold_every: int = 100

    def __call__(self, events: DataFrame, round_id: int) -> None:
        spark, name = events.sparkSession, f"{round_id:012d}"
        attempt = tables.stage_commit(spark, self.table, name, new_ranges(events, read_counts(spark, self.table, before=name)))
        # A round that was delivered and counted before a failure keeps its counts.
        folder = tables.commit_folder(self.table, name, attempt) if attempt else dict(tables.all_commits(spark, self.table))[name]
        # The changelog is read several times. Its ranges are kept for that, on disk, and not the many rows that they stand for.
        ranges = dealt_ranges(spark.read.schema(COUNTS_SCHEMA).parquet(folder)).persist(StorageLevel.DISK_ONLY)
        try:
            self.deliver(listed_counts(ranges), round_id)
        finally:
            ranges.unpersist()
        if attempt:
            tables.finish_commit(spark, self.table, name, attempt)
            if (round_id + 1) % self.fold_every == 0:
                tables.fold_commits(spark, self.table, _stored(read_counts(spark, self.table)))
