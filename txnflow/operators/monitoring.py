"""Watching the input of models, and forecasting how active users will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnflow.operators.counts import running_sums

DAY_MICROS = 86_400_000_000
EARLIER_DAYS = 7


def amount_drift(transactions: DataFrame) -> DataFrame:
    """How far each day's amounts, per currency, lie from those of the seven days before.

    Takes timestamp, currency and amount. ``drift`` is the greatest distance
    between both cumulative distributions (the two-sample Kolmogorov-Smirnov
    statistic), computed exactly from counts of equal amounts. Amounts are
    compared in single precision, in which older messages carry them; NaN is
    left out. Days or currencies without earlier amounts give no row.
    """
    day = F.floor(F.unix_micros("timestamp") / F.lit(DAY_MICROS)).cast("int")
    counts = (
        transactions.where(~F.isnan("amount"))
        .groupBy("currency", day.alias("day"), F.col("amount").cast("float").alias("amount"))
        .agg(F.count("*").alias("n"))
    )
    later = F.explode(F.sequence(F.lit(0), F.lit(EARLIER_DAYS)))
    # A day's counts are compared on that day, and are part of the past on the next seven.
    compared = (
        counts.select("currency", "day", "amount", "n", later.alias("later"))
        .groupBy("currency", (F.col("day") + F.col("later")).alias("day"), "amount")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("own"),
            F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("earlier"),
        )
    )
    totals = (
        compared.groupBy("currency", "day")
        .agg(F.sum("own").alias("amounts"), F.sum("earlier").alias("earlier_amounts"))
        .where("amounts > 0 and earlier_amounts > 0")
    )
    # Steps of two per cent in the amount split a busy currency's day over many tasks.
    step = F.least(F.log1p(F.abs("amount")) * 50, F.lit(1e6)) * F.signum("amount")
    summed = running_sums(compared, ["currency", "day"], "amount", F.floor(step), ["own", "earlier"])
    distance = F.abs(F.col("own_so_far") / F.col("amounts") - F.col("earlier_so_far") / F.col("earlier_amounts"))
    return (
        summed.join(totals, ["currency", "day"])
        .groupBy("currency", "day", "amounts", "earlier_amounts")
        .agg(F.max(distance).alias("drift"))
        .select(F.date_from_unix_date("day").cast("string").alias("send_day"), "currency", "amounts", "earlier_amounts", "drift")
    )


def activity_forecast(transactions: DataFrame, moment: str) -> DataFrame:
    """How many transactions each user will make in the week from ``moment`` on.

    Takes user_id and timestamp. A user's weekly rate is drawn towards the mean
    of all users, the more so the less their own past tells: with few
    transactions chance explains most of what sets users apart. How much is
    learned from the spread of all users' counts, from messages before
    ``moment`` only. Returns user_id, last_week, actual and forecast for users
    with a message before ``moment``.
    """
    week = 7 * DAY_MICROS
    # Micros since the moment: negative ones are the past that the forecast may know.
    since = F.unix_micros("timestamp") - F.unix_micros(F.lit(moment).cast("timestamp"))
    users = (
        transactions.select("user_id", since.alias("since"))
        .where(F.col("since") < week)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("since") < 0).alias("past"),
            F.count_if(F.col("since").between(-week, -1)).alias("last_week"),
            F.count_if(F.col("since") >= 0).alias("actual"),
            F.min("since").alias("first"),
        )
        .where("past > 0")
    )
    weeks = F.greatest(-F.min("first") / F.lit(week), F.lit(1.0))
    learned = users.agg(weeks.alias("weeks"), F.avg("past").alias("mean"), F.coalesce(F.var_samp("past"), F.lit(0.0)).alias("spread"))
    # Counts vary by their mean through chance alone; the rest is how users differ.
    own = F.when(F.col("spread") > F.col("mean"), 1 - F.col("mean") / F.col("spread")).otherwise(0.0)
    return users.crossJoin(F.broadcast(learned)).select(
        "user_id", "last_week", "actual", ((F.col("mean") + own * (F.col("past") - F.col("mean"))) / F.col("weeks")).alias("forecast")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean error of the forecast, and of expecting last week's count again."""
    return forecast.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_week") - F.col("actual"))).alias("last_week_error"),
    )
