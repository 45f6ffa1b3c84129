"""Streaming jobs end to end: results equal batch versions, across stops, restarts and failures."""

from __future__ import annotations

import collections
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from txnflow.plans import (
    backup_queries,
    feature_queries,
    publish_flow_queries,
    stream_queries,
    topic_queries,
)
from txnflow.sources.tables import read_drafts

BACKUP_COLS = list(topic_queries.BACKUP_COLUMNS)


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


@pytest.fixture(scope="module")
def counts_after_start(spark, small):
    """n(u): good messages per user at or after the saved start positions, from the batch decoder."""
    starts = {r["partition"]: r["next_offset"] for r in pq.read_table(os.path.join(small, "resume_offsets.parquet")).to_pylist()}
    good = topic_queries.good_rows(spark, small, ("partition", "offset")).collect()
    n = collections.Counter(r.user_id for r in good if r.offset >= starts.get(r.partition, 0))
    return n


def _changelog_ok(rows, start_counts, n):
    per_user = collections.defaultdict(list)
    for user, count in rows:
        per_user[user].append(count)
    assert set(per_user) == {u for u, k in n.items() if k > 0}
    for user, got in per_user.items():
        c = start_counts.get(user, 0)
        assert sorted(got) == list(range(c + 1, c + n[user] + 1)), user


def test_feature_changelog_counts_each_message_once(spark, small, counts_after_start):
    rows = feature_queries.transaction_features(spark, small).collect()
    _changelog_ok([(r.user_id, r.total_transactions_count) for r in rows], {}, counts_after_start)


def test_history_files_are_named_and_bucketed(spark, small, counts_after_start):
    run = feature_queries._fresh(spark, small)
    files = glob.glob(run.history.replace("file:", "") + "/bucket_date=*/*")
    assert files and all(os.path.basename(f).startswith("transactions-") and f.endswith(".avro") for f in files)
    hist = feature_queries.read_history(spark, run.history).collect()
    assert len({r.bucket_date for r in hist}) >= 1 and all(len(r.bucket_date) == 10 for r in hist)
    _changelog_ok([(r.userId, r.totalTransactionsCount) for r in hist], {}, counts_after_start)


def _expected_serving(small, n, base_counts=None):
    snapshot = {r["user_id"]: r["total_transactions_count"] for r in pq.read_table(os.path.join(small, "serving_snapshot.parquet")).to_pylist()}
    base_counts = base_counts or {}
    out = dict(snapshot)
    for u, k in n.items():
        if k > 0:
            out[u] = base_counts.get(u, 0) + k
    return out


def test_serving_after_features(spark, small, counts_after_start):
    got = {r.user_id: r.total_transactions_count for r in feature_queries.serving_after_features(spark, small).collect()}
    assert got == _expected_serving(small, counts_after_start)


def test_failure_between_sinks_changes_nothing(spark, small, counts_after_start):
    topic, schemas, positions = feature_queries._context(spark, small)
    run = feature_queries.run_feature_job(
        spark,
        topic,
        schemas,
        positions=positions,
        serving_found=spark.read.parquet(os.path.join(small, "serving_snapshot.parquet")),
        fail_once_at_round=1,
        files_per_round=1,
    )
    assert glob.glob(run.checkpoint.replace("file:", "") + "/../failure-injected")
    got = {r.user_id: r.total_transactions_count for r in feature_queries.read_serving(spark, run.serving).collect()}
    assert got == _expected_serving(small, counts_after_start)
    hist = feature_queries.read_history(spark, run.history).collect()
    _changelog_ok([(r.userId, r.totalTransactionsCount) for r in hist], {}, counts_after_start)
    got = {r.user_id: r.total_transactions_count for r in feature_queries.features_failure_recovery(spark, small).collect()}
    assert got == _expected_serving(small, counts_after_start)


def test_resume_continues_counts_and_exports_state(spark, small, counts_after_start):
    saved = {r["user_id"]: r["transactions_count"] for r in pq.read_table(os.path.join(small, "resume_counts.parquet")).to_pylist()}
    rows = feature_queries.resume_features(spark, small).collect()
    _changelog_ok([(r.user_id, r.total_transactions_count) for r in rows], saved, counts_after_start)
    served = {r.user_id: r.total_transactions_count for r in feature_queries.serving_after_resume(spark, small).collect()}
    assert served == _expected_serving(small, counts_after_start, saved)
    exported = {r.user_id: r.transactions_count for r in feature_queries.export_feature_state(spark, small).collect()}
    users = set(saved) | {u for u, k in counts_after_start.items() if k}
    assert exported == {u: saved.get(u, 0) + counts_after_start.get(u, 0) for u in users}


def test_features_to_table(spark, small, counts_after_start):
    rows = feature_queries.features_to_table(spark, small).collect()
    _changelog_ok([(r.user_id, r.total_transactions_count) for r in rows], {}, counts_after_start)
    assert all(r.bucket_date for r in rows)


def test_backup_equals_batch_decode_also_after_a_stop(spark, small):
    expected = _rows(topic_queries.backup_rows(spark, small))
    assert _rows(backup_queries.backup_transactions(spark, small)) == expected
    assert _rows(backup_queries.resume_backup(spark, small)) == expected


def test_backup_sets_bad_messages_aside(spark, odd):
    from txnflow.session import work_dir
    from txnflow.sources.tables import read_topic
    from txnflow.streaming.backup_job import read_backup, read_quarantine

    work = work_dir(spark, "backup-test")
    table = backup_queries.run_backup(spark, read_topic(spark, odd), topic_queries.subject_schemas(spark, odd), work, round_limit=5000)
    assert _rows(read_backup(spark, table).select(*BACKUP_COLS)) == _rows(topic_queries.backup_rows(spark, odd))
    aside = read_quarantine(spark, table)
    expected = topic_queries.quarantine_bad_frames(spark, odd)
    assert _rows(aside.select("partition", "offset", "problem", "value")) == _rows(expected)
    assert aside.filter("error IS NULL OR error = ''").count() == 0
    keys = read_backup(spark, table).select("record_key")
    assert keys.distinct().count() == keys.count()


def test_backup_slices_register_snapshot_compact(spark, small):
    expected = topic_queries.backup_rows(spark, small)
    day = backup_queries.backup_date_slice(spark, small, "2026-03-15")
    assert _rows(day) == _rows(expected.filter(F.col("ingestion_date") == "2026-03-15"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-15" in plan
    per_date = {r.ingestion_date: r.transactions for r in backup_queries.register_backup_table(spark, small).collect()}
    assert per_date == {r.ingestion_date: r["count"] for r in expected.groupBy("ingestion_date").count().collect()}
    assert _rows(backup_queries.snapshot_read(spark, small)) == _rows(expected)
    assert _rows(backup_queries.compact_backup(spark, small)) == _rows(expected)


def test_stream_totals_equal_batch_totals(spark, small):
    assert _rows(stream_queries.stream_transactions_per_user(spark, small)) == _rows(topic_queries.transactions_per_user(spark, small))


def test_a_larger_backlog_of_drafts_takes_no_more_files(spark, small):
    from txnflow.session import work_dir

    counts = []
    for copies in (1, 40):
        drafts = read_drafts(spark, small).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        path = f"{work_dir(spark, 'drafts')}/log"
        stream_queries.write_drafts_log(drafts.withColumn("draft_id", F.col("draft_id") * 100 + F.col("copy")), path)
        assert spark.read.parquet(path).count() == drafts.count()
        counts.append(len(spark.read.parquet(path).inputFiles()))
    assert counts[0] == counts[1]


def test_publish_then_count_and_backup(spark, small):
    drafts = {d["draft_id"]: d["payload"] for d in pq.read_table(os.path.join(small, "txn_drafts.parquet")).to_pylist()}
    valid = [json.loads(p) for p in drafts.values() if not brute.draft_reasons(p)]
    per_user = collections.Counter(v["user_id"] for v in valid)
    got = {r.user_id: r.total_transactions_count for r in publish_flow_queries.publish_and_count(spark, small).collect()}
    assert got == dict(per_user)
    backed = publish_flow_queries.publish_and_backup(spark, small).collect()
    assert len(backed) == len(valid)
    assert sorted((r.user_id, r.currency, r.ingestion_date, r.channel) for r in backed) == sorted(
        (v["user_id"], v["currency"], v["ingestion_date"], "unknown") for v in valid
    )


def test_two_runs_through_exported_state_equal_one_run(spark, small):
    from txnflow.sources.topic_log import before_positions
    from txnflow.streaming.feature_job import read_state

    topic, schemas, positions = feature_queries._context(spark, small)
    first = feature_queries.run_feature_job(spark, before_positions(topic, positions), schemas)
    exported = read_state(spark, first.checkpoint)
    second = feature_queries.run_feature_job(spark, topic, schemas, positions=positions, initial_counts=exported)
    final = {r.user_id: r.transactions_count for r in read_state(spark, second.checkpoint).collect()}
    totals = {r.user_id: r.total_transactions_count for r in topic_queries.transactions_per_user(spark, small).collect()}
    assert final == totals


def test_compaction_leaves_fewer_files_with_the_same_rows(spark, small):
    from txnflow.operators import tables
    from txnflow.session import work_dir
    from txnflow.streaming.backup_job import BACKUP_SCHEMA, read_backup

    table = backup_queries._base_and_delta(spark, small)
    before = [f for f in glob.glob(table.replace("file:", "") + "/commits/*/*/*.parquet")]
    snapshot = tables.read_commits(spark, table, BACKUP_SCHEMA, partition_by=["ingestion_date"]).drop(tables.COMMIT_COLUMN)
    target = work_dir(spark, "compact-test")
    tables.compact(spark, snapshot, target, partition_by=["ingestion_date"])
    after = glob.glob(target.replace("file:", "") + "/commits/*/*/*.parquet")
    assert 0 < len(after) < len(before)
    assert _rows(read_backup(spark, target).select(*BACKUP_COLS)) == _rows(topic_queries.backup_rows(spark, small))


def test_a_run_without_state_overwrites_the_serving_table(spark, small, counts_after_start):
    from txnflow.sources.topic_log import before_positions

    topic, schemas, positions = feature_queries._context(spark, small)
    first = feature_queries.run_feature_job(spark, before_positions(topic, positions), schemas)
    before = {r.user_id: r.total_transactions_count for r in feature_queries.read_serving(spark, first.serving).collect()}
    # A second job on a fresh checkpoint (its state starts empty) writes into the same table.
    second = feature_queries.run_feature_job(spark, topic, schemas, positions=positions, serving_path=first.serving)
    assert second.checkpoint != first.checkpoint
    after = {r.user_id: r.total_transactions_count for r in feature_queries.read_serving(spark, first.serving).collect()}
    expected = dict(before)
    expected.update({u: n for u, n in counts_after_start.items() if n})
    assert after == expected
    assert any(after[u] < before[u] for u in before if counts_after_start.get(u))
