"""Per-user counting: totals, running counts, top users, routing by user id.

Totals use a plain ``groupBy().count()``, which Spark aggregates partially on
the map side, so a hot user costs one row per input split in the shuffle.
Running counts cannot be pre-aggregated; they are computed per (user, time
chunk) and stitched with a small prefix sum, so no task ever holds all of one
user's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_CHUNK_MILLIS = 60_000


def per_key_totals(df: DataFrame, key: str = "user_id", out: str = "total_transactions_count") -> DataFrame:
    """Number of rows per key (map-side combined)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def rank_in_chunks(
    df: DataFrame,
    key: str,
    order: list[str],
    chunk: Column,
    out: str = "total_transactions_count",
) -> DataFrame:
    """Position of every row within its key, from 1, ordered by (``chunk``, ``order``).

    Rows are ranked inside (key, chunk) groups, and each chunk is offset by the
    sizes of the key's earlier chunks.  The chunk table has one row per
    (key, chunk), so a key holding a third of all rows is spread over as many
    tasks as it has chunks.  ``chunk`` must be a column of whole numbers.
    """
    chunked = df.withColumn("_chunk", chunk.cast("bigint"))
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order)
    ranked = chunked.withColumn("_local", F.row_number().over(local_w))
    # The chunk size is its largest local rank: reading it from the ranked rows keeps one
    # exchange for both branches, already partitioned by (key, chunk).
    sizes = ranked.groupBy(key, "_chunk").agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(key, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    # One row per (key, chunk) can grow with the data, so it is joined by hash, never broadcast.
    return (
        ranked.join(bases.hint("shuffle_hash"), [key, "_chunk"])
        .withColumn(out, (F.col("_local") + F.col("_base")).cast("bigint"))
        .drop("_chunk", "_local", "_base")
    )


def running_count(
    df: DataFrame,
    key: str,
    order: list[str],
    time_millis: Column,
    out: str = "total_transactions_count",
    chunk_millis: int = DEFAULT_CHUNK_MILLIS,
) -> DataFrame:
    """Position of every row within its key, ordered by ``order`` whose first column is time.

    ``time_millis`` is that first ordering column in epoch milliseconds; rows
    are chunked by ``chunk_millis`` of it, which keeps the chunk order equal to
    the row order.
    """
    return rank_in_chunks(df, key, order, F.floor(time_millis / F.lit(chunk_millis)), out)


def running_sums(df: DataFrame, keys: list[str], order: str, chunk: Column, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` summed up to and including the row, in ``order`` within ``keys``.

    Sums of a key are built per chunk and stitched, as in :func:`rank_in_chunks`;
    ``chunk`` must not fall along the order. Rows of equal order get equal sums.
    """
    chunked = df.withColumn("_chunk", chunk.cast("bigint"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    local = chunked.select("*", *[F.sum(c).over(inside).alias(f"_local_{c}") for c in columns])
    totals = local.groupBy(*keys, "_chunk").agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, "_chunk", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_base_{c}") for c in columns])
    joined = local.join(bases.hint("shuffle_hash"), [*keys, "_chunk"])
    return joined.select(*df.columns, *[(F.col(f"_base_{c}") + F.col(f"_local_{c}")).alias(f"{c}_so_far") for c in columns])


def top_keys(totals: DataFrame, k: int, key: str = "user_id", total: str = "total_transactions_count") -> DataFrame:
    """The ``k`` keys with the greatest totals, ties to the smaller key, ranked from 1."""
    top = totals.orderBy(F.col(total).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(total).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, total)


def target_partition(key: Column, partitions: int) -> Column:
    """Non-negative remainder of an integer key by ``partitions``."""
    return F.pmod(key, F.lit(partitions)).cast("int")


def route_by_key(df: DataFrame, key: str, partitions: int, out: str = "target_partition") -> DataFrame:
    """Place every row in output partition ``pmod(key, partitions)``, like a modulo partitioner."""
    tagged = df.withColumn(out, target_partition(F.col(key), partitions))
    return tagged.repartitionById(partitions, F.col(out))
