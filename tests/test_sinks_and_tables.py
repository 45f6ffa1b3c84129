"""Commit folders, schema resolution rules, day buckets and the feature job's sinks on built rows."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F, types as T

from txnflow.functions import fs
from txnflow.functions.avro_codec import RecordSpec, UnsupportedSchema
from txnflow.operators import tables
from txnflow.operators.messages import read_as
from txnflow.operators.registry import SchemaVersion, SubjectSchemas
from txnflow.operators.reports import utc_day, utc_day_of_millis
from txnflow.session import work_dir
from txnflow.streaming.feature_job import _print_rows, FeatureSinks, create_serving_table, read_history, read_serving

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("total_transactions_count", T.IntegerType())])


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_commits_apply_once_and_unfinished_ones_stay_hidden(spark):
    table = work_dir(spark, "commit-test")
    first = spark.createDataFrame([(1, 5), (2, 7)], SCHEMA)
    assert tables.write_commit(spark, table, "0001", first)
    assert not tables.write_commit(spark, table, "0001", first)
    # A folder left by an attempt that never wrote its marker.
    spark.createDataFrame([(1, 99)], SCHEMA).write.parquet(f"{table}/commits/0002-deadbeef")
    assert tables.write_commit(spark, table, "0003", spark.createDataFrame([(2, 8)], SCHEMA))
    rows = tables.read_commits(spark, table, SCHEMA)
    assert sorted((r.user_id, r.total_transactions_count, r[tables.COMMIT_COLUMN]) for r in rows.collect()) == [
        (1, 5, "0001"),
        (2, 7, "0001"),
        (2, 8, "0003"),
    ]
    latest = tables.latest_per_key(rows, "user_id", F.col(tables.COMMIT_COLUMN))
    assert sorted(tuple(r) for r in latest.collect()) == [(1, 5), (2, 8)]


def _files_by_date(spark, table):
    found = {}
    for _, folder in tables.all_commits(spark, table):
        for path in fs.list_files(spark, folder):
            found.setdefault(path.split("ingestion_date=")[1].split("/")[0], set()).add(path)
    return found


def _merge_test_rows(spark, date, first, last):
    days = F.when(F.lit(date) == "", F.lit(None)).otherwise(F.lit(date)).cast("string")
    return spark.range(first, last, 1, 1).select("id", days.alias("ingestion_date"))


def test_only_dates_with_small_files_are_merged(spark):
    table = work_dir(spark, "merge-test")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("ingestion_date", T.StringType())])
    tables.write_commit(spark, table, "0000", _merge_test_rows(spark, "2026-03-01", 0, 50), ["ingestion_date"])
    for n in range(1, 5):
        rows = _merge_test_rows(spark, "2026-03-02", 100 * n, 100 * n + 9).union(_merge_test_rows(spark, "", 1000 * n, 1000 * n + 3))
        tables.write_commit(spark, table, f"{n:04d}", rows, ["ingestion_date"])

    def stored():
        rows = tables.read_commits(spark, table, schema, ["ingestion_date"])
        return sorted((r.id, r.ingestion_date) for r in rows.collect())

    def read_files(date):
        rows = tables.read_commits(spark, table, schema, ["ingestion_date"])
        return len(rows.where(F.coalesce("ingestion_date", F.lit("")) == date).select(F.input_file_name()).distinct().collect())

    before, files = stored(), _files_by_date(spark, table)
    assert tables.merge_small_files(spark, table, schema, "ingestion_date") == ["", "2026-03-02"]
    assert stored() == before
    assert _files_by_date(spark, table)["2026-03-01"] == files["2026-03-01"]
    assert [read_files(date) for date in ("2026-03-01", "2026-03-02", "")] == [1, 1, 1]
    # Nothing is left to merge until more small files arrive; the earlier merge then stays in force.
    assert tables.merge_small_files(spark, table, schema, "ingestion_date") == []
    for n in range(5, 8):
        tables.write_commit(spark, table, f"{n:04d}", _merge_test_rows(spark, "2026-03-01", 100 * n, 100 * n + 5), ["ingestion_date"])
    before = stored()
    assert tables.merge_small_files(spark, table, schema, "ingestion_date") == ["2026-03-01"]
    assert stored() == before and [read_files(date) for date in ("2026-03-01", "2026-03-02", "")] == [1, 1, 1]
    assert tables.fold_commits(spark, table, tables.read_commits(spark, table, schema).drop(tables.COMMIT_COLUMN), ["ingestion_date"])
    assert stored() == before and len(tables.committed_folders(spark, table)) == 1
    assert tables.merge_small_files(spark, work_dir(spark, "no-table"), schema, "ingestion_date") == []


def test_folded_serving_table_reads_few_commits(spark):
    serving = f"{work_dir(spark, 'fold-test')}/serving"
    create_serving_table(spark, serving, spark.createDataFrame([(1000, 9), (7, None)], SCHEMA))
    sinks = FeatureSinks(None, serving, console=False, fold_every=3)
    for n in range(7):
        changes = [(1000, n + 1, "2026-03-01"), (2000 + n, 1, "2026-03-01")]
        changes = spark.createDataFrame(changes, "user_id int, total_transactions_count bigint, bucket_date string")
        sinks(changes, n)
        sinks(changes, n)
    names = [name for name, _ in tables.committed_folders(spark, serving)]
    assert names == ["r0-000000000005.fold", "r0-000000000006"]
    assert len(tables.replaced_folders(spark, serving)) == 8
    served = {r.user_id: r.total_transactions_count for r in read_serving(spark, serving).collect()}
    assert served == {1000: 7, 7: None} | {2000 + n: 1 for n in range(7)}


def _subject(*schemas: str) -> SubjectSchemas:
    return SubjectSchemas(
        "s", tuple(SchemaVersion(i + 1, i + 1, js, RecordSpec.parse(js)) for i, js in enumerate(schemas))
    )


def test_reading_as_a_version_follows_resolution_rules(spark):
    v1 = '{"type":"record","name":"R","fields":[{"name":"a","type":"int"}]}'
    v2 = '{"type":"record","name":"R","fields":[{"name":"a","type":"long"},{"name":"b","type":"string","default":"x"}]}'
    subject = _subject(v1, v2)
    df = spark.createDataFrame([(1, 5, None), (2, 6, "y")], "schema_id int, a bigint, b string")
    got = sorted(tuple(r) for r in df.select(*read_as(df, subject)).collect())
    assert got == [(5, "x"), (6, "y")]
    no_default = '{"type":"record","name":"R","fields":[{"name":"a","type":"long"},{"name":"c","type":"int"}]}'
    with pytest.raises(UnsupportedSchema):
        read_as(df, _subject(v1, no_default))
    narrowing = '{"type":"record","name":"R","fields":[{"name":"a","type":"string"}]}'
    with pytest.raises(UnsupportedSchema):
        read_as(df, _subject(v1, narrowing))


def test_utc_day_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1704153599999,), (1704153600000,), (-1,)], "ms bigint")
        days = [r.d for r in df.select(utc_day_of_millis(F.col("ms")).alias("d")).collect()]
        assert days == ["2024-01-01", "2024-01-02", "1969-12-31"]
        ts = df.select(F.timestamp_millis("ms").alias("ts")).select(utc_day(F.col("ts")).alias("d")).collect()
        assert [r.d for r in ts] == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_feature_sinks_are_idempotent_per_round(spark):
    work = work_dir(spark, "sinks-test")
    history, serving = f"{work}/history", f"{work}/serving"
    create_serving_table(spark, serving, spark.createDataFrame([(1000, 9), (7, None)], SCHEMA))
    sinks = FeatureSinks(history, serving, history_tasks=2, console=False)
    # Two rounds of a changelog made up for the test; round 1 is delivered twice, as after a replay.
    round0 = spark.createDataFrame(
        [(1000, 1, "2026-03-01"), (1001, 1, "2026-03-01"), (1000, 2, "2026-03-01")],
        "user_id int, total_transactions_count bigint, bucket_date string",
    )
    round1 = spark.createDataFrame(
        [(1000, 3, "2026-03-02"), (1002, 1, "2026-03-02")],
        "user_id int, total_transactions_count bigint, bucket_date string",
    )
    sinks(round0, 0)
    sinks(round1, 1)
    sinks(round1, 1)
    hist = sorted(tuple(r) for r in read_history(spark, history).collect())
    assert hist == [
        (1000, 1, "2026-03-01"),
        (1000, 2, "2026-03-01"),
        (1000, 3, "2026-03-02"),
        (1001, 1, "2026-03-01"),
        (1002, 1, "2026-03-02"),
    ]
    names = glob.glob(_local(history) + "/bucket_date=*/*")
    assert names and all(os.path.basename(n).startswith("transactions-") and n.endswith(".avro") for n in names)
    assert fs.exists(spark, f"{history}/_rounds/r0-000000000001")
    served = {r.user_id: r.total_transactions_count for r in read_serving(spark, serving).collect()}
    assert served == {1000: 3, 1001: 1, 1002: 1, 7: None}


def test_json_payload_keeps_null_fields(spark):
    import json

    from txnflow.functions.payloads import json_payload

    df = spark.createDataFrame([(1, None, "é")], "a int, b string, c string")
    raw = bytes(df.select(json_payload("a", "b", "c").alias("p")).first().p)
    assert json.loads(raw.decode("utf-8")) == {"a": 1, "b": None, "c": "é"}


def test_console_prints_every_row(capsys):
    batch = pa.RecordBatch.from_pydict({"user_id": [7] * 300, "total_transactions_count": list(range(1, 301))})
    assert [b.num_rows for b in _print_rows(iter([batch]))] == [0]
    assert capsys.readouterr().out.splitlines() == [f"7 -> {i}" for i in range(1, 301)]


def test_history_keeps_all_rows_when_files_are_limited(spark, tmp_path):
    rows = spark.range(1_000).selectExpr(
        "cast(id % 7 as int) as user_id", "id + 1 as total_transactions_count", "date'2026-03-01' as bucket_date"
    )
    sinks = FeatureSinks(str(tmp_path / "history"), None, history_tasks=2, console=False)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    try:
        sinks(rows, 0)
        sinks(rows, 0)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert read_history(spark, str(tmp_path / "history")).count() == 1_000


def test_commits_in_one_folder_show_one_by_one(spark):
    table = f"{work_dir(spark, 'shared')}/t"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.StringType())])
    rows = spark.range(60).selectExpr("id", "cast(id div 30 as string) as day", "id % 6 + 1 as number")
    attempt = tables.stage_commits(spark, table, rows, "number", range(1, 7), ["day"])
    seen = lambda: sorted(r["id"] for r in tables.read_commits(spark, table, schema, ["day"]).collect())
    for number in range(1, 5):
        tables.finish_commit(spark, table, tables.numbered(number), attempt)
        assert seen() == [i for i in range(60) if i % 6 < number]
    assert tables.merge_small_files(spark, table, schema, "day", ["day"], file_bytes=10**9)
    assert seen() == [i for i in range(60) if i % 6 < 4]
    together = []
    for number in (5, 6):
        tables.finish_commit(spark, table, tables.numbered(number), attempt, together=together)
    assert seen() == [i for i in range(60) if i % 6 < 4]
    tables.finish_together(spark, table, together)
    assert seen() == list(range(60))
    assert tables.stage_commit(spark, table, tables.numbered(6), rows) is None
