"""Counting, routing and topic reports against plain-Python versions over the stored tables."""

from __future__ import annotations

import collections
import datetime
import math
import os
import struct
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from txnflow.operators import counts
from txnflow.plans import state_queries, topic_queries

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _good(folder):
    reg = pq.read_table(os.path.join(folder, "schema_versions.parquet")).to_pylist()
    schemas = {r["schema_id"]: brute.schema_fields(r["schema_json"]) for r in reg if r["subject"] == "transactions-value"}
    out = []
    for r in pq.read_table(os.path.join(folder, "txn_topic.parquet")).to_pylist():
        problem, sid, fields = brute.classify(r["value"], schemas)
        if problem is None:
            out.append({**r, **fields, "schema_id": sid})
    return out


def test_running_count_splits_hot_key_and_keeps_order(spark):
    # Rows made up for the test: key 1 is hot and spans many time chunks, with timestamp ties.
    rows = [(1, t // 3, t % 5, t) for t in range(400)] + [(2, 5, 0, 1), (2, 5, 0, 0), (-3, 0, 1, 9)]
    df = spark.createDataFrame(rows, "k int, ts bigint, p int, o bigint")
    got = counts.running_count(df, "k", ["ts", "p", "o"], F.col("ts"), out="n", chunk_millis=7).collect()
    expected = {}
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    for k, rs in by_key.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r[1], r[2], r[3]))):
            expected[(r[0], r[3], r[2])] = i + 1
    assert {(r.k, r.o, r.p): r.n for r in got} == expected


def test_running_count_backfill_positions(spark, small):
    good = _good(small)
    by_user = collections.defaultdict(list)
    for r in good:
        by_user[r["user_id"]].append(r)
    expected = {}
    for rs in by_user.values():
        for i, r in enumerate(sorted(rs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))):
            expected[(r["partition"], r["offset"])] = i + 1
    got = {(r.partition, r.offset): r.total_transactions_count for r in topic_queries.running_count_backfill(spark, small).collect()}
    assert got == expected


def test_totals_top_users_and_routing(spark, odd):
    totals = collections.Counter(r["user_id"] for r in _good(odd))
    got = {r.user_id: r.total_transactions_count for r in topic_queries.transactions_per_user(spark, odd).collect()}
    assert got == dict(totals)
    top = topic_queries.top_users(spark, odd).collect()
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.rank, r.user_id, r.total_transactions_count) for r in top] == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]
    routed = topic_queries.partition_by_user(spark, odd).withColumn("pid", F.spark_partition_id())
    assert routed.filter(F.col("pid") != F.col("target_partition")).count() == 0
    assert routed.filter(F.col("target_partition") != F.pmod("user_id", F.lit(16))).count() == 0
    load = {r.target_partition: (r.messages, r.users) for r in topic_queries.partition_load_by_user(spark, odd).collect()}
    assert sorted(load) == list(range(16))
    for p in range(16):
        users = [u for u in totals if u % 16 == p]
        assert load[p] == (sum(totals[u] for u in users), len(users))


def test_route_by_key_handles_negative_keys(spark):
    df = spark.createDataFrame([(k,) for k in range(-20, 20)], "k int")
    routed = counts.route_by_key(df, "k", 4).withColumn("pid", F.spark_partition_id()).collect()
    assert all(r.pid == r.k % 4 == r.target_partition for r in routed)


def test_retries_name_the_first_copy(spark, odd):
    rows = [r for r in pq.read_table(os.path.join(odd, "txn_topic.parquet")).to_pylist() if r["value"] is not None]
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["value"]].append(r)
    expected = {}
    for members in groups.values():
        members.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        first = members[0]
        for m in members[1:]:
            expected[(m["partition"], m["offset"])] = (first["partition"], first["offset"])
    got = {(r.partition, r.offset): (r.first_partition, r.first_offset) for r in topic_queries.retried_messages(spark, odd).collect()}
    assert got == expected


def test_lateness_version_mix_currency_and_days(spark, small):
    good = _good(small)
    week = 7 * 24 * 3600 * 1000
    late = collections.defaultdict(lambda: [0, 0, 0])
    mix, cur, days = collections.Counter(), collections.Counter(), collections.Counter()
    for r in good:
        send_ms = (r["timestamp"] - EPOCH) // datetime.timedelta(milliseconds=1)
        e = late[r["ingestion_date"]]
        e[0] += 1
        e[1] += send_ms - r["transaction_timestamp_millis"] > week
        e[2] += r["transaction_timestamp_millis"] > send_ms
        mix[(r["ingestion_date"], r["schema_id"])] += 1
        cur[r["currency"]] += 1
        days[(r["ingestion_date"], r["timestamp"].strftime("%Y-%m-%d"))] += 1
    got = {r.ingestion_date: [r.messages, r.late_messages, r.ahead_messages] for r in topic_queries.late_events_report(spark, small).collect()}
    assert got == {k: list(v) for k, v in late.items()}
    got_mix = {(r.ingestion_date, r.schema_id): (r.version, r.messages) for r in topic_queries.schema_version_mix(spark, small).collect()}
    assert got_mix == {k: (k[1], v) for k, v in mix.items()}
    assert {r.currency: r.messages for r in topic_queries.currency_values(spark, small).collect()} == dict(cur)
    got_days = {(r.ingestion_date, r.send_day): r.messages for r in topic_queries.ingestion_vs_send_day(spark, small).collect()}
    assert got_days == dict(days)


def test_round_amount_two_decimals(spark, small):
    got = {(r.partition, r.offset): r.amount for r in topic_queries.round_amount(spark, small).collect()}
    for r in _good(small):
        amount = r["amount"]
        if math.isfinite(amount):
            amount = float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        single = struct.unpack("<f", struct.pack("<f", amount))[0]
        assert got[(r["partition"], r["offset"])] == single or math.isnan(single)


def test_latest_transaction_per_user(spark, small):
    best = {}
    for r in _good(small):
        rank = (r["transaction_timestamp_millis"], r["timestamp"], r["partition"], r["offset"])
        if r["user_id"] not in best or rank > best[r["user_id"]][0]:
            best[r["user_id"]] = (rank, r)
    found = {r.user_id: r for r in topic_queries.latest_transaction_per_user(spark, small).collect()}
    assert found.keys() == best.keys()
    for user, (_, r) in best.items():
        for column in ("partition", "offset", "transaction_timestamp_millis", "currency", "counterpart_id", "ingestion_date"):
            assert found[user][column] == r[column], (user, column)


def test_consumer_lag(spark, odd):
    ends = collections.defaultdict(int)
    for r in pq.read_table(os.path.join(odd, "txn_topic.parquet")).to_pylist():
        ends[r["partition"]] = max(ends[r["partition"]], r["offset"] + 1)
    saved = {r["partition"]: r["next_offset"] for r in pq.read_table(os.path.join(odd, "resume_offsets.parquet")).to_pylist() if r["topic"] == "transactions"}
    got = {r.partition: (r.end_offset, r.next_offset, r.lag) for r in topic_queries.consumer_lag(spark, odd).collect()}
    assert got == {p: (e, saved.get(p, 0), max(e - saved.get(p, 0), 0)) for p, e in ends.items()}


def test_serving_state_queries(spark, odd):
    serving = {r["user_id"]: r["total_transactions_count"] for r in pq.read_table(os.path.join(odd, "serving_snapshot.parquet")).to_pylist()}
    state = {r["user_id"]: r["transactions_count"] for r in pq.read_table(os.path.join(odd, "resume_counts.parquet")).to_pylist()}
    users = set(serving) | set(state)
    expected = {
        u: (u in serving, serving.get(u), state.get(u))
        for u in users
        if not (serving.get(u) is not None and state.get(u) is not None and serving[u] == state[u])
    }
    got = {r.user_id: (r.in_serving, r.serving_count, r.state_count) for r in state_queries.serving_state_mismatch(spark, odd).collect()}
    assert got == expected
    repaired = {r.user_id: r.total_transactions_count for r in state_queries.repair_serving_from_state(spark, odd).collect()}
    assert repaired == {u: (state[u] if u in state else serving[u]) for u in users}
    scan = {r.user_id: r.total_transactions_count for r in state_queries.serving_scan(spark, odd).collect()}
    assert scan == serving


def test_schema_fields_and_compatibility(spark, small):
    fields = state_queries.schema_fields(spark, small).collect()
    v2 = sorted((r.position, r.field_name, r.field_type, r.default_json) for r in fields if r.subject == "transactions-value" and r.version == 2)
    assert v2[2] == (3, "amount", "double", None)
    assert v2[-1] == (7, "channel", "string", '"unknown"')
    compat = {(r.subject, r.version): r.compatible for r in state_queries.schema_compatibility(spark, small).collect()}
    assert compat == {("transactions-value", 2): True}


def test_compatibility_rules_on_made_up_registry(spark):
    # A registry made up for the test.
    rows = [
        ("s", 1, 1, '{"type":"record","name":"R","fields":[{"name":"a","type":"int"},{"name":"b","type":"string"}]}'),
        ("s", 2, 2, '{"type":"record","name":"R","fields":[{"name":"a","type":"long"},{"name":"c","type":"int","default":0}]}'),
        ("s", 3, 3, '{"type":"record","name":"R","fields":[{"name":"a","type":"int"}]}'),
        ("s", 4, 4, '{"type":"record","name":"R","fields":[{"name":"a","type":"int"},{"name":"d","type":"string"}]}'),
        ("t", 1, 5, '{"type":"record","name":"R","fields":[{"name":"x","type":{"type":"array","items":"int"},"default":[]}]}'),
    ]
    reg = spark.createDataFrame(rows, "subject string, version int, schema_id int, schema_json string")
    from txnflow.operators.schemas import schema_compatibility, schema_fields

    got = {(r.subject, r.version): r.compatible for r in schema_compatibility(reg).collect()}
    assert got == {("s", 2): True, ("s", 3): False, ("s", 4): False}
    t = schema_fields(reg).filter("subject = 't'").collect()[0]
    assert t.field_type == '{"type":"array","items":"int"}' and t.default_json == "[]"
