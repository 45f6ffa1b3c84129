"""Keyed serving table: apply changes by primary key, last write wins.

The serving table holds one row per user.  Changes are applied with a full
outer join on the key (both sides shuffled by key; no side is broadcast
because both grow with the number of users).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

KEY = "user_id"
VALUE = "total_transactions_count"


def apply_upserts(table: DataFrame, changes: DataFrame, key: str = KEY, value: str = VALUE) -> DataFrame:
    """``table`` with every key in ``changes`` overwritten by its value there, other rows unchanged.

    ``changes`` must hold one row per key (the last write for that key).
    """
    t = table.select(F.col(key).cast("bigint").alias(key), F.col(value).alias("_old"))
    c = changes.select(F.col(key).cast("bigint").alias(key), F.col(value).alias("_new"), F.lit(True).alias("_hit"))
    return t.join(c, key, "full").select(
        key,
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("_old")).cast("int").alias(value),
    )


def state_mismatches(serving: DataFrame, state: DataFrame) -> DataFrame:
    """Users whose serving count and saved state count are not both present and equal."""
    s = serving.select(KEY, F.col(VALUE).alias("serving_count"), F.lit(True).alias("_in"))
    st = state.select(KEY, F.col("transactions_count").alias("state_count"))
    joined = s.join(st, KEY, "full")
    agree = F.col("serving_count").isNotNull() & F.col("state_count").isNotNull() & (
        F.col("serving_count") == F.col("state_count")
    )
    return joined.filter(~agree).select(
        F.col(KEY).cast("bigint").alias(KEY),
        F.coalesce("_in", F.lit(False)).alias("in_serving"),
        F.col("serving_count").cast("int").alias("serving_count"),
        F.col("state_count").cast("int").alias("state_count"),
    )
