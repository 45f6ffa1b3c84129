"""Seeded synthetic transactions with the producer's field domains.

Every value is drawn from an MD5 hash of ``seed:field:id``, so a row depends
only on its id: the table is identical for any partitioning, executor count
or rerun.  Rows come from ``spark.range`` and are computed in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnflow.functions.avro_codec import SPARK_TYPES, RecordSpec

WEEK_MILLIS = 7 * 24 * 3600 * 1000


def draw(seed: int, field: str, row_id: Column) -> Column:
    """First 15 hex digits of md5('<seed>:<field>:<id>') as a non-negative integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{field}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def trailing_timestamp(now_millis: int, d: Column, window_millis: int = WEEK_MILLIS) -> Column:
    """Epoch ms in ``[now - window, now]``, both ends included."""
    return F.lit(now_millis) - F.pmod(d, F.lit(window_millis + 1))


def generate_transactions(
    spark: SparkSession,
    spec: RecordSpec,
    n: int = 2000,
    seed: int = 42,
    now_millis: int = 1774915200000,
    ingestion_date: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``id`` plus the fields of ``spec`` in its order, drawn per row from the seed.

    Domains: users 1000..1010, counterparts 2000..2010, event time within the
    7 days before ``now_millis``, amounts 10.00..1000.00 as float32, currency
    USD, ingestion date = the UTC date of ``now_millis`` unless given.
    """
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    day = ingestion_date or F.date_from_unix_date(F.lit(now_millis // 86_400_000).cast("int")).cast("string")
    domains: dict[str, Column] = {
        "user_id": F.lit(1000) + F.pmod(draw(seed, "user", rid), F.lit(11)),
        "transaction_timestamp_millis": trailing_timestamp(now_millis, draw(seed, "ts", rid)),
        "amount": ((F.lit(1000) + F.pmod(draw(seed, "amount", rid), F.lit(99001))) / F.lit(100)),
        "currency": F.lit("USD"),
        "counterpart_id": F.lit(2000) + F.pmod(draw(seed, "counterpart", rid), F.lit(11)),
        "ingestion_date": F.lit(day) if isinstance(day, str) else day,
    }
    missing = [f.name for f in spec.fields if f.name not in domains]
    if missing:
        raise ValueError(f"no generator for fields {missing}")
    return rows.select(
        rid.alias("id"), *[domains[f.name].cast(SPARK_TYPES[f.type]).alias(f.name) for f in spec.fields]
    )
