"""Rebuilding a lost topic from its backup table, so that stopped consumers can carry on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnflow.operators.counts import rank_in_chunks
from txnflow.operators.messages import encode_messages
from txnflow.operators.registry import SchemaVersion


def write_restored_topic(backup: DataFrame, version: SchemaVersion, positions: DataFrame, path: str, topic: str = "transactions") -> None:
    """Write the backed-up rows as messages to ``path``/messages, and moved positions to ``path``/positions.

    Every partition keeps its order and is numbered from 0 without gaps, since
    bad messages were never backed up. ``positions`` (topic, partition,
    next_offset) say what a stopped consumer had taken. Its moved position in a
    partition is the number of restored messages that it had taken there. Each
    message also keeps its ``old_offset`` and whether it was ``consumed``.
    """
    saved = positions.where(F.col("topic") == topic).select(
        F.col("partition").cast("int").alias("partition"), F.col("next_offset").cast("long").alias("next_offset")
    )
    placed = rank_in_chunks(backup, "partition", ["offset"], F.shiftright("offset", 16), out="place")
    known = placed.join(saved, "partition", "left").select(
        "partition",
        F.col("offset").alias("old_offset"),
        (F.col("place") - 1).alias("offset"),
        (F.col("offset") < F.coalesce("next_offset", F.lit(0))).alias("consumed"),
        *version.spec.field_names,
    )
    encoded = encode_messages(known, version, ("partition", "old_offset", "offset", "consumed"))
    messages = encoded.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "old_offset",
        "consumed",
    )
    messages.write.parquet(f"{path}/messages")
    written = backup.sparkSession.read.parquet(f"{path}/messages")
    moved = written.groupBy("topic", "partition").agg(F.count_if("consumed").alias("next_offset"))
    moved.write.parquet(f"{path}/positions")
