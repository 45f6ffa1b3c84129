"""Topic transport: stream messages from a file log of the topic, or from Kafka.

A *topic log* is a folder of Parquet files with the topic-source columns, each
file holding at most ``max_records`` consecutive messages of one partition.
Reading it with ``maxFilesPerTrigger`` gives rounds of bounded size, the file
equivalent of ``maxOffsetsPerTrigger``.  With a Kafka broker the same jobs read
``format("kafka")`` instead (connector not bundled here, so that path is
untested in this repository).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnflow.functions import fs

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def write_topic_log(
    messages: DataFrame, path: str, max_records: int = 1000, mode: str = "error", in_order: bool = True
) -> None:
    """Lay ``messages`` out as a topic log: files of at most ``max_records`` rows in offset order.

    Range partitioning on (partition, offset) spreads the write over all
    executors while keeping each file a contiguous offset range. Without
    ``in_order`` messages are written as they lie, with no shuffle.
    """
    envelope = messages.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])
    if in_order:
        parts = max(1, messages.sparkSession.sparkContext.defaultParallelism)
        envelope = envelope.repartitionByRange(parts, "partition", "offset").sortWithinPartitions("partition", "offset")
    envelope.write.mode(mode).option("maxRecordsPerFile", max_records).parquet(path)


def read_topic_log(spark: SparkSession, path: str, files_per_round: int | None = 1) -> DataFrame:
    """Stream a topic log from its start; each round takes at most ``files_per_round`` files."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_round:
        reader = reader.option("maxFilesPerTrigger", files_per_round)
    return reader.parquet(path)


def stream_stored_topic(
    spark: SparkSession, path: str, topic_name: str = "transactions", files_per_round: int | None = None
) -> DataFrame:
    """Stream the messages of a topic from the file or folder where they are stored, without a copy.

    Messages that are appended to the folder later arrive as well.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_round:
        reader = reader.option("maxFilesPerTrigger", files_per_round)
    if fs.is_file(spark, path):
        # Only folders can be streamed, so a single file is picked from its folder.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path).where(F.col("topic") == topic_name)


def next_offsets(messages: DataFrame) -> DataFrame:
    """(partition, next): the offset behind the last message of every partition."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("next"))


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_round: int | None = 1000,
) -> DataFrame:
    """Stream a Kafka topic with the same columns as a topic log."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_round:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_round)
    return reader.load()


def _with_start(messages: DataFrame, positions: DataFrame, topic_name: str) -> DataFrame:
    starts = positions.filter(F.col("topic") == topic_name).select(
        F.col("partition").cast("int").alias("partition"), F.col("next_offset").cast("bigint").alias("_start")
    )
    joined = messages.join(starts, "partition", "left")
    return joined.withColumn("_start", F.coalesce(F.col("_start"), F.lit(0)))


def from_positions(messages: DataFrame, positions: DataFrame, topic_name: str = "transactions") -> DataFrame:
    """Keep messages at or after their partition's saved next offset (from 0 without one).

    ``positions`` has one row per topic partition; Spark picks the join by its size.
    """
    marked = _with_start(messages, positions, topic_name)
    return marked.filter(F.col("offset") >= F.col("_start")).drop("_start")


def before_positions(messages: DataFrame, positions: DataFrame, topic_name: str = "transactions") -> DataFrame:
    """Messages a job stopped at ``positions`` had already consumed."""
    marked = _with_start(messages, positions, topic_name)
    return marked.filter(F.col("offset") < F.col("_start")).drop("_start")
