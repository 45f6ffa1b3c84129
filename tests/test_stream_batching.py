"""The streaming running count gives each user exactly 1..n, however the stream is cut into rounds."""

from __future__ import annotations

import collections
import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from txnflow.functions import fs
from txnflow.functions.avro_codec import ARROW_TYPES, RecordSpec, encode_records, frame_header
from txnflow.operators import tables
from txnflow.operators.registry import SchemaVersion, SubjectSchemas
from txnflow.plans import feature_queries
from txnflow.session import work_dir
from txnflow.streaming import feature_job
from txnflow.streaming.feature_job import counts_table, read_history
from txnflow.streaming.running_count import (
    COUNTS_SCHEMA,
    CountedRounds,
    listed_counts,
    new_ranges,
    read_counts,
    save_initial_counts,
)

V1 = (
    '{"type": "record", "name": "Transaction", "fields": ['
    '{"name": "user_id", "type": "int"}, {"name": "transaction_timestamp_millis", "type": "long"},'
    '{"name": "amount", "type": "float"}, {"name": "currency", "type": "string"},'
    '{"name": "counterpart_id", "type": "int"}, {"name": "ingestion_date", "type": "string"}]}'
)
SPEC = RecordSpec.parse(V1)
SUBJECT = SubjectSchemas("transactions-value", (SchemaVersion(1, 1, V1, SPEC),))
T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def _topic(spark, users, bad_every):
    """A made-up topic: one message per entry of ``users`` (negative ids included), some frames broken."""
    n = len(users)
    cols = {
        "user_id": pa.array(users, pa.int32()),
        "transaction_timestamp_millis": pa.array([1_700_000_000_000 - i * 86_400_000 for i in range(n)], pa.int64()),
        "amount": pa.array([1.5] * n, ARROW_TYPES["float"]),
        "currency": pa.array(["USD"] * n, pa.string()),
        "counterpart_id": pa.array([2000] * n, pa.int32()),
        "ingestion_date": pa.array(["2026-03-01"] * n, pa.string()),
    }
    values = encode_records(SPEC, cols, frame_header(1), n).to_pylist()
    rows = []
    for i, v in enumerate(values):
        if bad_every and i % bad_every == 0:
            v = v[:-2]  # a body cut short, made up for the test
        rows.append((None, v, "transactions", i % 3, i // 3, T0 + datetime.timedelta(seconds=i), 0))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


@settings(max_examples=3, deadline=None)
@given(
    users=st.lists(st.sampled_from([1000, 1001, 1002, -5, 2**31 - 1]), min_size=1, max_size=60),
    file_rows=st.integers(1, 7),
    files_per_round=st.integers(1, 4),
    bad_every=st.sampled_from([0, 4, 9]),
)
def test_counts_are_one_to_n_for_any_rounds(spark, users, file_rows, files_per_round, bad_every):
    topic = _topic(spark, users, bad_every)
    expected = collections.Counter(u for i, u in enumerate(users) if not (bad_every and i % bad_every == 0))
    run = feature_queries.run_feature_job(
        spark, topic, SUBJECT, files_per_round=files_per_round, log_file_rows=file_rows
    )
    hist = feature_queries.read_history(spark, run.history).collect()
    per_user = collections.defaultdict(list)
    for r in hist:
        per_user[r.userId].append(r.totalTransactionsCount)
    assert {u: sorted(c) for u, c in per_user.items()} == {u: list(range(1, k + 1)) for u, k in expected.items()}
    served = {r.user_id: r.total_transactions_count for r in feature_queries.read_serving(spark, run.serving).collect()}
    assert served == dict(expected)


def test_a_round_without_good_messages_is_delivered(spark):
    run = feature_queries.run_feature_job(spark, _topic(spark, [1000, 1001, 1002], 1), SUBJECT)
    assert feature_queries.read_serving(spark, run.serving).count() == 0
    assert feature_queries.read_state(spark, run.checkpoint).count() == 0


def test_a_repeated_round_counts_from_the_same_place(spark):
    table = f"{work_dir(spark, 'counts')}/counts"
    saved = spark.range(3_000).selectExpr("id as user_id", "id % 5 as transactions_count")
    save_initial_counts(spark, table, saved)
    save_initial_counts(spark, table, saved)
    # One user has more events than one run of counts holds.
    events = spark.range(26_000).selectExpr(
        "cast(if(id < 3000, id, 4000) as int) as user_id", "cast(id % 2 as string) as label", "'2026-03-01' as bucket_date"
    )
    delivered = []

    def fail_once(changes, round_id):
        delivered.append(changes.groupBy("user_id").agg(F.min("total_transactions_count"), F.max("total_transactions_count"), F.count("*")).collect())
        if len(delivered) == 1:
            raise RuntimeError("a sink failed")

    rounds = CountedRounds(table, fail_once, fold_every=1)
    with pytest.raises(RuntimeError):
        rounds(events, 0)
    assert {r["user_id"]: r["last"] for r in read_counts(spark, table).collect()} == {u: u % 5 for u in range(3_000)}
    for round_id in (0, 0, 1):
        rounds(events, round_id)
    first = sorted([(u, u % 5 + 1, u % 5 + 1, 1) for u in range(3_000)] + [(4_000, 1, 23_000, 23_000)])
    second = sorted([(u, u % 5 + 2, u % 5 + 2, 1) for u in range(3_000)] + [(4_000, 23_001, 46_000, 23_000)])
    assert [sorted(map(tuple, rows)) for rows in delivered] == [first, first, first, second]


def test_counting_leaves_no_user_to_python(spark):
    events = spark.createDataFrame([(1, "0", "2026-03-01")], "user_id int, label string, bucket_date string")
    reached = spark.createDataFrame([(1, 4)], "user_id int, last long")
    changes = listed_counts(new_ranges(events, reached))
    assert [tuple(r) for r in changes.collect()] == [(1, 5, "0", "2026-03-01")]
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()


def test_sinks_share_one_read_of_the_new_counts(spark):
    table = f"{work_dir(spark, 'counts')}/counts"
    schema = "user_id int, label string, bucket_date string"
    # Users and labels may be null, and one user has more events than one run of counts holds.
    events = spark.createDataFrame([(None, None, "2026-03-01"), (1, None, "2026-03-01"), (1, "0", "2026-03-01")], schema)
    events = events.unionByName(spark.range(12_000).selectExpr("2 as user_id", "'0' as label", "'2026-03-01' as bucket_date"))
    plans, found = [], []

    def deliver(changes, round_id):
        for _ in range(2):
            plans.append(changes._jdf.queryExecution().executedPlan().toString())
            found.append(sorted(map(tuple, changes.drop("bucket_date").collect()), key=str))

    CountedRounds(table, deliver)(events, 0)
    expected = [(None, 1, None), (1, 1, None), (1, 2, "0"), *[(2, n, "0") for n in range(1, 12_001)]]
    assert found == [sorted(expected, key=str)] * 2
    assert all("InMemoryTableScan" in plan for plan in plans)
    # Nothing is kept once the round is delivered.
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_round_stores_one_range_per_user(spark, small):
    run = feature_queries._fresh(spark, small)
    ranges = tables.read_commits(spark, counts_table(run.checkpoint), COUNTS_SCHEMA)
    history = read_history(spark, run.history)
    assert ranges.count() == history.select("userId").distinct().count() > 0
    assert ranges.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] == history.count()


def test_large_rounds_are_written_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feature_job, "HISTORY_TASK_ROWS", 100)
    history = f"{work_dir(spark, 'large-round')}/history"
    rows = spark.range(1_000).selectExpr("cast(id as int) as user_id", "1L as total_transactions_count", "'2026-03-01' as bucket_date")
    feature_job.FeatureSinks(history, None, history_tasks=2, console=False)(rows, 0)
    assert len(fs.list_files(spark, history)) == 10 and read_history(spark, history).count() == 1_000
