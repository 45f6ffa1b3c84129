"""Batch queries over the stored transactions topic.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.  Decoding runs once per plan as a narrow stage and
everything after it is Spark SQL.  The results are lazy, except that the
running-count backfill first writes its decoded rows to the shared work
folder, cutting the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnflow.operators import counts, reports
from txnflow.operators.messages import decode_messages, encode_messages, good_messages, read_as
from txnflow.operators.registry import SubjectSchemas
from txnflow.session import work_dir
from txnflow.sources.tables import read_registry, read_table, read_topic
from txnflow.sources.topic_log import TOPIC_SCHEMA, write_topic_log

TOPIC_LOG_FILE_ROWS = 100_000

BACKUP_COLUMNS = (
    "partition",
    "offset",
    "user_id",
    "transaction_timestamp_millis",
    "amount",
    "currency",
    "counterpart_id",
    "ingestion_date",
    "channel",
)


def subject_schemas(spark: SparkSession, folder: str) -> SubjectSchemas:
    return SubjectSchemas.from_table(read_registry(spark, folder))


def good_rows(
    spark: SparkSession,
    folder: str,
    passthrough=("partition", "offset", "timestamp"),
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Good messages of the stored topic, read as the latest schema version (only ``fields`` if given)."""
    return good_messages(read_topic(spark, folder), subject_schemas(spark, folder), passthrough, fields=fields)


def backup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What the backup holds: one row per good message, keyed by partition and offset."""
    return good_rows(spark, folder).select(*BACKUP_COLUMNS)


def transactions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    good = good_rows(spark, folder, ("partition",), fields=("user_id",)).select("user_id")
    return counts.per_key_totals(good)


def top_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return counts.top_keys(transactions_per_user(spark, folder), k)


def partition_by_user(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    return counts.route_by_key(transactions_per_user(spark, folder), "user_id", partitions)


def partition_load_by_user(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    good = good_rows(spark, folder, ("partition",), fields=("user_id",)).select("user_id")
    per_user = counts.per_key_totals(good, out="messages")
    loads = per_user.groupBy(counts.target_partition(F.col("user_id"), partitions).alias("target_partition")).agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("users")
    )
    spark_ = good.sparkSession
    slots = spark_.range(partitions).select(F.col("id").cast("int").alias("target_partition"))
    return slots.join(loads, "target_partition", "left").select(
        "target_partition",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def running_count_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Per-message running count per user, in arrival order, computed in batch.

    The running count reads its input twice (ranks and chunk sizes), so the
    decoded slim rows are written once to the shared work folder and read
    back; the topic is decoded a single time and the lineage is cut.
    """
    decoded = good_rows(spark, folder, fields=("user_id",)).select("partition", "offset", "timestamp", "user_id")
    slim = work_dir(spark, "decoded-users")
    decoded.write.parquet(slim)
    good = spark.read.parquet(slim)
    ranked = counts.running_count(
        good,
        key="user_id",
        order=["timestamp", "partition", "offset"],
        time_millis=F.unix_millis("timestamp"),
    )
    return ranked.select("partition", "offset", "user_id", "total_transactions_count")


def latest_transaction_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the good message with the greatest event time; ties go to the later arrival.

    ``max_by`` is a partial aggregate, so a hot user is reduced on the map
    side before the shuffle.
    """
    good = good_rows(spark, folder)
    rank = F.struct("transaction_timestamp_millis", "timestamp", "partition", "offset")
    cols = [c for c in BACKUP_COLUMNS if c != "user_id"]
    best = good.groupBy("user_id").agg(F.max_by(F.struct(*cols), rank).alias("r"))
    return best.select("user_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def round_amount(spark: SparkSession, folder: str) -> DataFrame:
    good = good_rows(spark, folder, ("partition", "offset"), fields=("amount",))
    return good.select("partition", "offset", F.round(F.col("amount"), 2).cast("float").alias("amount"))


def decode_messages_permissive(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_messages(read_topic(spark, folder), subject_schemas(spark, folder), ("partition", "offset"))
    return decoded.select(
        "partition",
        "offset",
        "schema_id",
        "user_id",
        "transaction_timestamp_millis",
        "amount",
        "currency",
        "counterpart_id",
        "ingestion_date",
        "channel",
        "error",
    )


def bad_frame_report(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_messages(read_topic(spark, folder), subject_schemas(spark, folder), ("partition",), fields=())
    return reports.problem_counts(decoded).select("problem", "messages")


def quarantine_bad_frames(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_messages(
        read_topic(spark, folder), subject_schemas(spark, folder), ("partition", "offset"), keep_value=True, fields=()
    )
    return reports.bad_messages(decoded)


def retried_messages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retries(read_topic(spark, folder))


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    good = good_rows(spark, folder, ("timestamp",), fields=("transaction_timestamp_millis", "ingestion_date"))
    return reports.lateness_by_date(good)


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    schemas = subject_schemas(spark, folder)
    good = good_rows(spark, folder, ("partition",), fields=("ingestion_date",))
    versions = spark.createDataFrame([(v.schema_id, v.version) for v in schemas.versions], "schema_id int, version int")
    mix = good.groupBy("ingestion_date", "schema_id").agg(F.count(F.lit(1)).alias("messages"))
    return mix.join(F.broadcast(versions), "schema_id").select("ingestion_date", "schema_id", "version", "messages")


def currency_values(spark: SparkSession, folder: str) -> DataFrame:
    good = good_rows(spark, folder, ("partition",), fields=("currency",))
    return good.groupBy("currency").agg(F.count(F.lit(1)).alias("messages"))


def ingestion_vs_send_day(spark: SparkSession, folder: str) -> DataFrame:
    good = good_rows(spark, folder, ("timestamp",), fields=("ingestion_date",))
    return good.groupBy("ingestion_date", reports.utc_day(F.col("timestamp")).alias("send_day")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    topic = read_topic(spark, folder).select("partition", "offset")
    return reports.consumer_lag(topic, read_table(spark, folder, "resume_offsets"))


def migrated_messages(topic: DataFrame, schemas: SubjectSchemas, target_version: int = 2) -> DataFrame:
    """Good messages re-encoded under ``target_version``; messages already in it keep their bytes.

    Returns ``partition, offset, timestamp, value``.  One decode and one
    encode stage: rows already in the target version skip the encoder and
    keep their original value.
    """
    target = schemas.version(target_version)
    decoded = decode_messages(topic, schemas, ("partition", "offset", "timestamp"), keep_value=True)
    good = decoded.filter(F.col("problem").isNull())
    marked = good.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").alias("_original"),
        (F.col("schema_id") == target.schema_id).alias("_keep"),
        "schema_id",
        *read_as(good, schemas, target),
    )
    recoded = encode_messages(marked, target, ("partition", "offset", "timestamp", "_original", "_keep"), skip="_keep")
    return recoded.select(
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("_keep"), F.col("_original")).otherwise(F.col("value")).alias("value"),
    )


def migrate_topic_to_v2(
    spark: SparkSession, folder: str, target_version: int = 2, target_topic: str = "transactions_v2"
) -> DataFrame:
    """Append the migrated messages, keyless, to a new topic log and read back what was written.

    Each message keeps its partition, offset and send time in the migrated copy.
    """
    migrated = migrated_messages(read_topic(spark, folder), subject_schemas(spark, folder), target_version)
    log = work_dir(spark, "migrated-topic")
    write_topic_log(
        migrated.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(target_topic).alias("topic"),
            "partition",
            "offset",
            "timestamp",
            F.lit(0).alias("timestampType"),
        ),
        log,
        max_records=TOPIC_LOG_FILE_ROWS,
        in_order=False,
    )
    return spark.read.schema(TOPIC_SCHEMA).parquet(log).select("partition", "offset", "value")
