"""Daily spend, seven-day features, drift and forecast on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime
import math
import random

import pyarrow as pa
from pyspark.sql import functions as F, types as T

from txnflow.functions.avro_codec import RecordSpec, encode_records, frame_header
from txnflow.operators import tables
from txnflow.operators.event_windows import trailing_activity
from txnflow.operators.monitoring import activity_forecast, amount_drift, forecast_errors
from txnflow.operators.registry import SchemaVersion, SubjectSchemas
from txnflow.operators.reports import lateness_by_date
from txnflow.operators.spend import read_daily_spend, update_daily_spend
from txnflow.session import work_dir
from txnflow.sources.topic_log import from_positions

WEEK = 604_800_000
SCHEMA = (
    '{"type": "record", "name": "T", "fields": [{"name": "user_id", "type": "int"},'
    '{"name": "transaction_timestamp_millis", "type": "long"}, {"name": "amount", "type": "double"},'
    '{"name": "currency", "type": "string"}]}'
)
SPEC = RecordSpec.parse(SCHEMA)
SUBJECT = SubjectSchemas("s", (SchemaVersion(1, 1, SCHEMA, SPEC),))


def _topic(spark, rows, first_offset=0):
    cols = {f.name: pa.array([r[i] for r in rows]) for i, f in enumerate(SPEC.fields)}
    cols["user_id"] = cols["user_id"].cast(pa.int32())
    values = encode_records(SPEC, cols, frame_header(1), len(rows)).to_pylist()
    return spark.createDataFrame([(bytearray(v), 0, first_offset + i) for i, v in enumerate(values)], "value binary, partition int, offset long")


def _totals(rows):
    found = collections.defaultdict(lambda: [0, 0.0, 0.0])
    for user, ms, amount, currency in {(r[0], r[1], str(r[2]), r[3]) for r in rows}:
        amount, day = float(amount), ms // 86_400_000
        date = datetime.date(1970, 1, 1) + datetime.timedelta(days=day) if -719_162 <= day <= 2_932_896 else None
        own = found[user, date, currency]
        own[0] += 1
        own[1] += max(amount, 0.0) if not math.isnan(amount) else 0.0
        own[2] += max(-amount, 0.0) if not math.isnan(amount) else 0.0
    return {key: (n, round(paid, 6), round(refunded, 6)) for key, (n, paid, refunded) in found.items()}


def _stored(spark, table):
    rows = read_daily_spend(spark, table).collect()
    found = {(r.user_id, r.event_date, r.currency): (r.transactions, round(r.paid, 6), round(r.refunded, 6)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_daily_spend_is_updated_from_new_messages_only(spark):
    draw = random.Random(2)
    day = 86_400_000

    def some(n, since):
        times = [draw.randrange(since * day, (since + 40) * day) for _ in range(n)] + [0, -1, 2**63 - 1, -(2**63)]
        return [(draw.randrange(3), t, draw.choice([1.5, -2.25, 0.0, float("nan"), 7.0]), draw.choice(["USD", "usd", "", "USD "])) for t in times]

    first = some(150, 20_000)
    # Late events for old days, and messages of the first run sent again.
    second = some(150, 20_020) + first[:40]
    third = second[:30] + first[-5:]
    table = work_dir(spark, "spend-test")
    for number, rows in enumerate([first, second, second, third]):
        run = f"run-{min(number, 2) if number < 3 else 3}"
        update_daily_spend(spark, table, run, _topic(spark, rows), SUBJECT)
        assert _stored(spark, table) == _totals(first + (second if number else []))


def test_positions_apply_before_decoding(spark, small):
    topic = spark.read.parquet(f"{small}/txn_topic.parquet")
    later = from_positions(topic, spark.read.parquet(f"{small}/resume_offsets.parquet"))
    from txnflow.operators.spend import distinct_transactions
    from txnflow.plans.topic_queries import subject_schemas

    plan = distinct_transactions(later, subject_schemas(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("next_offset")


def test_seven_day_features_equal_brute_force(spark):
    draw = random.Random(8)
    extremes = [2**63 - 1, 2**63 - 2, -(2**63), -(2**63) + 5, 0, -1]
    rows = []
    for i in range(900):
        base = draw.choice([0, WEEK, 2 * WEEK, 2 * WEEK + 3_600_000, 5 * WEEK])
        time = draw.choice([base, base + 1, base - 1, base + draw.randrange(WEEK), -draw.randrange(WEEK), draw.choice(extremes)])
        amount = draw.choice([1.0, 2.5, -3.0, 0.0, float("nan")])
        rows.append((i % 3, i, draw.choice([7, 7, 7, -1]), time, amount, draw.choice(["USD", "usd"]), draw.randrange(40)))
    schema = "partition int, offset long, user_id int, transaction_timestamp_millis long, amount double, currency string, counterpart_id int"
    found = {r.offset: (r.transactions_7d, r.spent_7d, r.new_counterpart) for r in trailing_activity(spark.createDataFrame(rows, schema)).collect()}
    expected = {}
    for _, offset, user, time, _, currency, other in rows:
        own = [r for r in rows if r[2] == user]
        window = [r for r in own if time - WEEK <= r[3] <= time]
        spent = sum(r[4] for r in window if r[5] == currency and r[4] > 0)
        expected[offset] = (len(window), spent, not any(r[3] < time and r[6] == other for r in own))
    assert found == expected


def test_lateness_of_extreme_event_times(spark):
    rows = [("d", 2**63 - 1), ("d", -(2**63)), ("d", 0)]
    good = spark.createDataFrame(rows, "ingestion_date string, transaction_timestamp_millis long").withColumn(
        "timestamp", F.timestamp_millis(F.lit(1_772_000_000_000))
    )
    assert [tuple(r) for r in lateness_by_date(good).collect()] == [("d", 3, 2, 1)]


def test_drift_ends_and_odd_amounts(spark):
    def rows(day, amounts, currency="USD"):
        return [(datetime.datetime(2026, 3, day, 12), currency, a) for a in amounts]

    made = rows(1, [1.0, 2.0]) + rows(2, [1.0, 2.0]) + rows(3, [5.0, float("inf"), 1e300]) + rows(4, [float("nan")])
    made += rows(10, [0.0, -0.0]) + rows(20, [1.0]) + rows(3, [-1.0], "EUR") + rows(9, [0.5], "EUR")
    found = amount_drift(spark.createDataFrame(made, "timestamp timestamp, currency string, amount double")).collect()
    assert {(r.send_day[-2:], r.currency): (r.amounts, r.earlier_amounts, r.drift) for r in found} == {
        ("02", "USD"): (2, 2, 0.0),
        ("03", "USD"): (3, 4, 1.0),
        ("10", "USD"): (2, 3, 1.0),
        ("09", "EUR"): (1, 1, 1.0),
    }


def test_forecast_beats_last_week_and_ignores_the_future(spark):
    draw = random.Random(3)
    moment = datetime.datetime(2026, 3, 24)
    rows = []
    for user in range(300):
        rate = draw.lognormvariate(1.5, 1)
        for hour in range(28 * 24):
            if draw.random() < rate / 168:
                rows.append((user, moment - datetime.timedelta(hours=21 * 24) + datetime.timedelta(hours=hour)))
    rows += [(900, moment + datetime.timedelta(hours=1))]
    events = spark.createDataFrame(rows, "user_id int, timestamp timestamp")
    found = activity_forecast(events, "2026-03-24T00:00:00Z")
    errors = forecast_errors(found).first()
    assert errors.forecast_error <= 0.95 * errors.last_week_error
    past = activity_forecast(events.where(F.col("timestamp") < F.lit(moment)), "2026-03-24T00:00:00Z")
    assert {r.user_id: r.forecast for r in found.collect()} == {r.user_id: r.forecast for r in past.collect()}
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) and r.user_id < 300 for r in found.collect())


def test_newest_partitions_are_read_where_they_lie(spark):
    table = f"{work_dir(spark, 'newest')}/t"
    for name, part in (("1", 0), ("2", 0), ("3", 1)):
        tables.write_commit(spark, table, name, spark.range(5).selectExpr("id", f"{part} as part", f"'{name}' as by"), ["part"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables that are larger than the limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = tables.read_newest_partitions(spark, table, T.StructType.fromDDL("id long, by string, part int"), "part")
        assert sorted(map(tuple, rows.select("part", "by", "id").collect())) == [(p, b, i) for p, b in ((0, "2"), (1, "3")) for i in range(5)]
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
