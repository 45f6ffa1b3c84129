"""What users pay and get back per day and currency, kept up to date from new messages only.

Two stores grow together. One holds every transaction once, named by a digest of
its message bytes, so that a message sent again adds nothing, however much later.
The other holds the daily totals. Both are split into periods of event time.
Equal bytes carry equal event times, so a run looks for copies, and rewrites
totals, only in the periods that its new messages touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnflow.operators import tables
from txnflow.operators.messages import good_messages
from txnflow.operators.registry import SubjectSchemas
from txnflow.operators.reports import utc_date_of_millis

PERIOD_MILLIS = 30 * 24 * 3600 * 1000
#: Event times before 1970 or far ahead share the first or last period, which bounds their number.
LAST_PERIOD = 1_600

TRANSACTIONS = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("period", T.IntegerType()),
    ]
)
TOTALS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("paid", T.DoubleType()),
        T.StructField("refunded", T.DoubleType()),
        T.StructField("period", T.IntegerType()),
    ]
)
_KEY = ["period", "user_id", "event_date", "currency"]


def distinct_transactions(topic: DataFrame, schemas: SubjectSchemas) -> DataFrame:
    """Good messages as transactions, copies of the same bytes as one."""
    digest = F.substring(F.unhex(F.sha2("value", 256)), 1, 16)
    fields = ("user_id", "transaction_timestamp_millis", "amount", "currency")
    good = good_messages(topic.select("value", digest.alias("digest")), schemas, ("digest",), fields=fields)
    time = F.col("transaction_timestamp_millis")
    period = F.least(F.greatest(F.expr(f"transaction_timestamp_millis div {PERIOD_MILLIS}"), F.lit(0)), F.lit(LAST_PERIOD))
    # The digest decides all other columns, so this is one row per digest.
    return good.select(
        "digest", "user_id", utc_date_of_millis(time).alias("event_date"), "currency", "amount", period.cast("int").alias("period")
    ).distinct()


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Transactions, sums paid and sums refunded per user, date and currency; NaN amounts add to neither sum."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return transactions.groupBy(*_KEY).agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("paid"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("refunded"),
    )


def update_daily_spend(spark: SparkSession, table: str, run: str, topic: DataFrame, schemas: SubjectSchemas) -> None:
    """Add the messages of ``topic`` to the table as ``run``; names of runs sort in their order.

    A run that was interrupted may be repeated under its name: what it had
    finished is kept, the rest is done.
    """
    seen, totals = f"{table}/transactions", f"{table}/totals"
    taken = distinct_transactions(topic, schemas)
    known = tables.read_commits(spark, seen, TRANSACTIONS, ["period"], before=run)
    if tables.committed_folders(spark, seen):
        # Written first, so that the messages are decoded once and the touched periods are known.
        tables.write_commit(spark, f"{table}/arrived", run, taken)
        arrived = tables.read_commits(spark, f"{table}/arrived", TRANSACTIONS)
        taken = arrived.where(F.col(tables.COMMIT_COLUMN) == run).drop(tables.COMMIT_COLUMN)
        touched = [r["period"] for r in taken.select("period").distinct().collect()]
        taken = taken.join(known.where(F.col("period").isin(touched)), ["period", "digest"], "left_anti")
    tables.write_commit(spark, seen, run, taken.select(*TRANSACTIONS.names), partition_by=["period"])
    written = tables.read_commits(spark, seen, TRANSACTIONS, ["period"])
    added = daily_totals(written.where(F.col(tables.COMMIT_COLUMN) == run))
    touched = [r["period"] for r in added.select("period").distinct().collect()]
    earlier = tables.read_newest_partitions(spark, totals, TOTALS, "period", before=run).where(F.col("period").isin(touched))
    merged = (
        earlier.unionByName(added)
        .groupBy(*_KEY)
        .agg(*[F.sum(c).alias(c) for c in ("transactions", "paid", "refunded")])
        .select(*TOTALS.names)
    )
    tables.write_commit(spark, totals, run, merged, partition_by=["period"])


def read_daily_spend(spark: SparkSession, table: str) -> DataFrame:
    """The stored totals: one row per user, event date and currency."""
    return tables.read_newest_partitions(spark, f"{table}/totals", TOTALS, "period").drop("period")
