"""Features of a transaction from its user's last seven days, by event time.

The window of a transaction ends with its own millisecond and reaches back seven
days, both ends included. Time is cut into hours, so the window is the first part
of the own hour, 167 whole hours, and the last part of the hour a week before.
Each part is summed on its own and nothing is subtracted, so sums stay exact to
rounding. A busy user's transactions spread over as many groups as they have hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

HOUR_MILLIS = 3_600_000
WEEK_HOURS = 7 * 24


def trailing_activity(transactions: DataFrame) -> DataFrame:
    """``transactions_7d``, ``spent_7d`` and ``new_counterpart`` for every transaction.

    Takes partition, offset, user_id, transaction_timestamp_millis, amount,
    currency and counterpart_id. ``spent_7d`` sums the positive amounts of equal
    currency text; NaN adds nothing. A counterpart is new until the user's first
    event with it has passed. Transactions that arrived later count as well.

    ``transactions`` is read several times, so pass a stored table.
    """
    time = F.col("transaction_timestamp_millis")
    amount = F.col("amount")
    rows = transactions.select(
        "partition",
        "offset",
        "user_id",
        "transaction_timestamp_millis",
        "currency",
        "counterpart_id",
        F.when((amount > 0) & ~F.isnan(amount), amount).otherwise(0.0).alias("spent"),
        # Whole division rounds towards zero, so times before 1970 need one hour less.
        (F.expr(f"transaction_timestamp_millis div {HOUR_MILLIS}") - F.when(time % HOUR_MILLIS < 0, 1).otherwise(0)).alias("hour"),
        F.pmod(time, F.lit(HOUR_MILLIS)).alias("into_hour"),
    )
    week_old = rows.select("user_id", "currency", "spent", (F.col("hour") + WEEK_HOURS).alias("hour"), "into_hour", F.lit(1).alias("old"))
    both = rows.withColumn("old", F.lit(0)).unionByName(week_old, allowMissingColumns=True)

    def ends(*keys: str) -> tuple:
        group = Window.partitionBy(*keys)
        until = group.orderBy("into_hour").rangeBetween(Window.unboundedPreceding, 0)
        since = group.orderBy(F.desc("into_hour")).rangeBetween(Window.unboundedPreceding, 0)
        return until, since

    until, since = ends("user_id", "hour")
    own_until, own_since = ends("user_id", "hour", "currency")
    at_ends = both.select(
        "*",
        (F.sum(1 - F.col("old")).over(until) + F.sum("old").over(since)).alias("count_ends"),
        (
            F.sum(F.when(F.col("old") == 0, F.col("spent")).otherwise(0.0)).over(own_until)
            + F.sum(F.when(F.col("old") == 1, F.col("spent")).otherwise(0.0)).over(own_since)
        ).alias("spent_ends"),
    ).where("old = 0")

    hourly = rows.groupBy("user_id", "hour", "currency").agg(F.count("*").alias("count"), F.sum("spent").alias("spent"))

    def whole_hours(sums: DataFrame, keys: list[str], column: str) -> DataFrame:
        between = Window.partitionBy(*keys).orderBy("hour").rangeBetween(1 - WEEK_HOURS, -1)
        middle = F.coalesce(F.sum(column).over(between), F.lit(0)).alias(f"{column}_between")
        # One row per user and hour can grow with the data, so these are joined by hash, never broadcast.
        return sums.select(*keys, "hour", middle).hint("shuffle_hash")

    counts = whole_hours(hourly.groupBy("user_id", "hour").agg(F.sum("count").alias("count")), ["user_id"], "count")
    spent = whole_hours(hourly, ["user_id", "currency"], "spent")
    met = rows.groupBy("user_id", "counterpart_id").agg(F.min("transaction_timestamp_millis").alias("first_met"))
    return (
        at_ends.join(counts, ["user_id", "hour"])
        .join(spent, ["user_id", "hour", "currency"])
        .join(met, ["user_id", "counterpart_id"])
        .select(
            "partition",
            "offset",
            "user_id",
            "transaction_timestamp_millis",
            (F.col("count_ends") + F.col("count_between")).alias("transactions_7d"),
            (F.col("spent_ends") + F.col("spent_between")).alias("spent_7d"),
            (time == F.col("first_met")).alias("new_counterpart"),
        )
    )
