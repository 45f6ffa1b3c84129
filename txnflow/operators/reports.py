"""Topic health reports built from decoded messages: bad frames, retries, lateness, drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from txnflow.operators.messages import PROBLEMS

WEEK_MILLIS = 7 * 24 * 3600 * 1000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``yyyy-MM-dd``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")).cast("string")


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")).cast("string")


def utc_date_of_millis(ms: Column) -> Column:
    """UTC date of any epoch milliseconds; null outside the years 1 to 9999, which a date can't hold everywhere."""
    days = F.floor(ms.cast("decimal(20,0)") / F.lit(86_400_000).cast("decimal(20,0)"))
    return F.when(days.between(-719_162, 2_932_896), F.date_from_unix_date(days.cast("int")))


def problem_counts(decoded: DataFrame) -> DataFrame:
    """Messages per failed check; every check gets a row, zero included."""
    counts = decoded.filter(F.col("problem").isNotNull()).groupBy("problem").agg(F.count(F.lit(1)).alias("messages"))
    spark = decoded.sparkSession
    all_problems = spark.createDataFrame([(p, i) for i, p in enumerate(PROBLEMS)], "problem string, _order int")
    return (
        all_problems.join(F.broadcast(counts), "problem", "left")
        .select("problem", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "_order")
    )


def bad_messages(decoded_with_value: DataFrame) -> DataFrame:
    """Every message that fails a check, with its first failed check and raw bytes."""
    return decoded_with_value.filter(F.col("problem").isNotNull()).select("partition", "offset", "problem", "value")


def retries(topic: DataFrame) -> DataFrame:
    """Messages whose value bytes repeat an earlier message, with that original's position.

    The original of a group of equal values is its first message by
    (timestamp, partition, offset).  The first pass is a partially aggregated
    ``min_by`` over groups of equal values; only groups of two or more are
    joined back, and AQE splits any hot value on the join.
    """
    msgs = topic.filter(F.col("value").isNotNull()).select("value", "partition", "offset", "timestamp")
    order = F.struct("timestamp", "partition", "offset")
    firsts = (
        msgs.groupBy("value")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min_by(F.struct("partition", "offset"), order).alias("_first"))
        .filter(F.col("_copies") > 1)
        .select("value", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))
    )
    return (
        msgs.join(firsts, "value")
        .filter((F.col("partition") != F.col("first_partition")) | (F.col("offset") != F.col("first_offset")))
        .select("partition", "offset", "first_partition", "first_offset")
    )


def lateness_by_date(good: DataFrame) -> DataFrame:
    """Per ingestion date: messages, those over 7 days behind their send time, those ahead of it."""
    send_ms = F.unix_millis("timestamp")
    event_ms = F.col("transaction_timestamp_millis")
    return good.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("messages"),
        # Event times may be any long, so only the send time is moved.
        F.count(F.when(event_ms < send_ms - WEEK_MILLIS, 1)).alias("late_messages"),
        F.count(F.when(event_ms > send_ms, 1)).alias("ahead_messages"),
    )


def consumer_lag(topic: DataFrame, positions: DataFrame, topic_name: str = "transactions") -> DataFrame:
    """Per topic partition: end offset, the saved next offset (0 when none) and the lag."""
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    saved = positions.filter(F.col("topic") == topic_name).select(
        F.col("partition").cast("int").alias("partition"), F.col("next_offset").cast("bigint").alias("next_offset")
    )
    return ends.join(saved, "partition", "left").select(
        "partition",
        "end_offset",
        F.coalesce("next_offset", F.lit(0)).cast("bigint").alias("next_offset"),
        F.greatest(F.col("end_offset") - F.coalesce("next_offset", F.lit(0)), F.lit(0)).cast("bigint").alias("lag"),
    )
