"""Backup rounds and their log, the audit of the feature job's sinks, topic restore and repair of dead letters."""

from __future__ import annotations

import collections
import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

import brute
from txnflow.functions import fs
from txnflow.operators import tables
from txnflow.plans import backup_queries, feature_queries, topic_queries
from txnflow.session import work_dir
from txnflow.sources.tables import read_topic
from txnflow.streaming import backup_job
from txnflow.streaming.backup_job import (
    BackupRounds,
    WaitingClock,
    back_up,
    merge_small_dates,
    read_backup,
    read_backup_log,
    read_quarantine,
    start_continuous_backup,
)
from txnflow.streaming.feature_job import FeatureSinks, LostRows, create_serving_table, read_history, read_serving

START = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)


def _keys(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


def test_backup_log_keeps_limits_and_adds_up(spark, small):
    log = backup_queries.backup_commits(spark, small).orderBy("round").collect()
    total = read_topic(spark, small).count()
    assert [r["round"] for r in log] == list(range(1, -(-total // 1000) + 1))
    assert [r.messages for r in log[:-1]] == [1000] * (len(log) - 1) and sum(r.messages for r in log) == total
    assert all(r.saved + r.set_aside == r.messages for r in log)
    assert sum(r.saved for r in log) == topic_queries.backup_rows(spark, small).count()
    gaps = {(b.started_at - a.started_at).total_seconds() for a, b in zip(log, log[1:])}
    assert gaps == {300.0}


def test_small_rounds_are_staged_together_and_committed_one_by_one(spark, small, monkeypatch):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    table = f"{work_dir(spark, 'staged')}/backup"
    jobs, clock = [], WaitingClock(START)
    stage = tables.stage_commits
    monkeypatch.setattr(tables, "stage_commits", lambda *args: jobs.append(1) or stage(*args))
    commit, seen = tables.finish_commit, []

    def stop_at_the_fourth(spark, table, name, *rest):
        if len(seen) == 3:
            raise KeyboardInterrupt
        seen.append((name, clock.now()))
        return commit(spark, table, name, *rest)

    monkeypatch.setattr(tables, "finish_commit", stop_at_the_fourth)
    with pytest.raises(KeyboardInterrupt):
        back_up(BackupRounds(table, schemas, clock=clock), topic, 50)
    assert seen == [(f"{n + 1:012d}", START + datetime.timedelta(seconds=300 * n)) for n in range(3)]
    assert sum(r.messages for r in read_backup_log(spark, table).collect()) == 150
    assert read_backup(spark, table).count() + read_quarantine(spark, table).count() == 150
    monkeypatch.setattr(tables, "finish_commit", commit)
    back_up(BackupRounds(table, schemas, clock=clock), topic, 50)
    assert len(jobs) == 2 and read_backup_log(spark, table).count() == -(-topic.count() // 50)
    assert _keys(read_backup(spark, table)) == _keys(topic_queries.backup_rows(spark, small))


def test_many_small_rounds_leave_few_files(spark, small):
    table = f"{work_dir(spark, 'few-files')}/backup"
    back_up(BackupRounds(table, topic_queries.subject_schemas(spark, small), clock=WaitingClock(START)), read_topic(spark, small), 10)
    assert read_backup_log(spark, table).count() == -(-read_topic(spark, small).count() // 10)
    assert len(fs.list_names(spark, f"{table}/_commits")) == len({folder for _, folder in tables.all_commits(spark, table)}) == 1


def test_one_job_stages_all_small_rounds_without_python_beside_the_decoder(spark, small, monkeypatch):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    table = f"{work_dir(spark, 'one-job')}/backup"
    plans, stage = [], tables.stage_commits

    def staged(spark, table, rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stage(spark, table, rows, *rest)

    monkeypatch.setattr(tables, "stage_commits", staged)
    sparse = topic.withColumn("offset", F.expr("offset * if(offset > 100, 1000000, 1)"))
    back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), sparse, 70)
    assert len(plans) == 1 and "MapInArrow" in plans[0] and "ArrowEvalPython" not in plans[0]
    log = read_backup_log(spark, table).orderBy("round").collect()
    assert [r.messages for r in log[:-1]] == [70] * (len(log) - 1) and sum(r.messages for r in log) == topic.count()


def test_restarted_backup_takes_what_arrived_meanwhile(spark, small):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    table = f"{work_dir(spark, 'growing')}/backup"
    # Offsets with gaps; the rest arrives after the stop, in all partitions.
    back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), topic.where("offset < 150 and offset % 3 > 0"), 300, stop_after=2)
    assert sum(r.messages for r in read_backup_log(spark, table).collect()) == 600
    back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), topic.where("offset >= 150 or offset % 3 > 0"), 700)
    expected = topic_queries.backup_rows(spark, small).where("offset >= 150 or offset % 3 > 0")
    assert _keys(read_backup(spark, table)) == _keys(expected)


def test_a_backup_that_stops_early_plans_only_its_rounds(spark, small, monkeypatch):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    table = f"{work_dir(spark, 'stopped')}/backup"
    planned, plan = [], backup_job.positions_in_rounds
    monkeypatch.setattr(backup_job, "positions_in_rounds", lambda rest, limit: planned.append(rest.count()) or plan(rest, limit))
    for stop_after in (2, None):
        back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), topic, 100, stop_after)
    assert planned == [200, topic.count() - 200]
    assert _keys(read_backup(spark, table)) == _keys(topic_queries.backup_rows(spark, small))


def test_backup_goes_on_after_small_files_are_merged(spark, small):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    table = f"{work_dir(spark, 'merged')}/backup"
    back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), topic, 300, stop_after=5)
    kept, aside = _keys(read_backup(spark, table)), _keys(read_quarantine(spark, table))
    assert merge_small_dates(spark, table)
    assert (_keys(read_backup(spark, table)), _keys(read_quarantine(spark, table))) == (kept, aside)
    back_up(BackupRounds(table, schemas, clock=WaitingClock(START)), topic, 100_000)
    assert [r["round"] for r in read_backup_log(spark, table).orderBy("round").collect()] == [1, 2, 3, 4, 5, 6]
    assert _keys(read_backup(spark, table)) == _keys(topic_queries.backup_rows(spark, small))


def test_rounds_of_a_stream_wait_for_the_clock(spark, small):
    topic, schemas = read_topic(spark, small), topic_queries.subject_schemas(spark, small)
    work = work_dir(spark, "stream-backup")
    topic.repartition(3).write.parquet(f"{work}/topic")
    stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/topic")
    clock = WaitingClock(START)
    query = start_continuous_backup(stream, BackupRounds(f"{work}/backup", schemas, clock=clock), f"{work}/checkpoint", "0 seconds")
    query.processAllAvailable()
    query.stop()
    assert clock.now() == START + datetime.timedelta(seconds=600)
    assert _keys(read_backup(spark, f"{work}/backup")) == _keys(topic_queries.backup_rows(spark, small))


@pytest.mark.parametrize("sink", ["console", "history", "serving"])
def test_a_lost_row_fails_the_round_until_it_is_whole(spark, sink):
    work = work_dir(spark, "audit")
    create_serving_table(spark, f"{work}/serving", None)
    # The lost change is followed by a later one of the same user, so the serving table alone wouldn't show it.
    changes = spark.createDataFrame(
        [(1, 1, "2026-03-01"), (1, 2, "2026-03-01"), (2, 1, "2026-03-01")], "user_id int, total_transactions_count long, bucket_date string"
    )
    lossy = FeatureSinks(
        f"{work}/history", f"{work}/serving", on_the_way=lambda to, _, rows: rows.where("total_transactions_count > 1 or user_id > 1") if to == sink else rows
    )
    with pytest.raises(LostRows) as raised:
        lossy(changes, 4)
    assert raised.value.lost == {sink: 1} and raised.value.round_id == 4
    assert read_serving(spark, f"{work}/serving").count() == 0
    FeatureSinks(f"{work}/history", f"{work}/serving")(changes, 4)
    assert sorted((r.userId, r.totalTransactionsCount) for r in read_history(spark, f"{work}/history").collect()) == [(1, 1), (1, 2), (2, 1)]
    assert sorted(map(tuple, read_serving(spark, f"{work}/serving").collect())) == [(1, 2), (2, 1)]


def test_audited_job_ends_with_complete_sinks(spark, small):
    rows = feature_queries.audited_features(spark, small).collect()
    totals = collections.Counter(r.user_id for r in feature_queries.transaction_features(spark, small).collect())
    assert {r.user_id: (r.history_rows, r.history_count, r.serving_count) for r in rows} == {u: (n, n, n) for u, n in totals.items()}


def test_history_by_day_follows_the_messages(spark, small):
    rows = feature_queries.feature_history_by_day(spark, small).collect()
    topic, schemas, positions = feature_queries._context(spark, small)
    from txnflow.operators.messages import good_messages
    from txnflow.sources.topic_log import from_positions

    good = good_messages(from_positions(topic, positions), schemas, ("timestamp",), fields=("user_id",)).select(
        "user_id", F.date_format("timestamp", "yyyy-MM-dd").alias("day")
    )
    days = collections.defaultdict(list)
    for r in good.orderBy("day").collect():
        days[r.user_id].append(r.day)
    expected = sorted((u, i, day) for u, own in days.items() for i, day in enumerate(own, 1))
    assert sorted(map(tuple, rows)) == expected


def test_restored_topic_gives_the_same_backup_and_features(spark, small):
    restored = backup_queries.restore_topic(spark, small)
    by_partition = collections.defaultdict(list)
    for r in restored.collect():
        by_partition[r.partition].append(r)
    starts = {r.partition: r.next_offset for r in spark.read.parquet(f"{small}/resume_offsets.parquet").collect()}
    for partition, rows in by_partition.items():
        rows.sort(key=lambda r: r.old_offset)
        assert [r.new_offset for r in rows] == list(range(len(rows)))
        assert all(r.consumed == (r.old_offset < starts.get(partition, 0)) for r in rows)
    topic = restored.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("transactions").alias("topic"), "partition", F.col("new_offset").alias("offset"),
        F.lit(START).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    schemas = topic_queries.subject_schemas(spark, small)
    moved = restored.groupBy(F.lit("transactions").alias("topic"), "partition").agg(F.count_if("consumed").alias("next_offset"))
    run = feature_queries.run_feature_job(spark, topic, schemas, positions=moved, initial_counts=spark.read.parquet(f"{small}/resume_counts.parquet"))
    resumed = sorted(map(tuple, feature_queries.resume_features(spark, small).collect()))
    assert sorted((r.userId, r.totalTransactionsCount) for r in read_history(spark, run.history).collect()) == resumed


def _outcome(letter):
    """What should become of a dead letter, by plain rules."""
    text = letter.decode()
    if brute.draft_reasons(text) == ["payload"]:
        return "transactions_fallback", letter, "payload"
    record = json.loads(text)
    for name in ("user_id", "transaction_timestamp_millis", "amount", "counterpart_id"):
        value = record.get(name)
        if isinstance(value, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII):
            value = json.loads(value)
        if name != "amount" and isinstance(value, float) and value.is_integer():
            value = int(value)
        if name in record:
            record[name] = value
    reasons = brute.draft_reasons(json.dumps(record))
    return ("transactions_fallback", letter, reasons[0]) if reasons else ("transactions", brute.encode_v1(record), None)
