"""Decoding the stored topic and publishing drafts, checked row by row against plain Python."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from txnflow.operators.messages import decode_messages, good_messages
from txnflow.operators.registry import SubjectSchemas
from txnflow.plans import topic_queries
from txnflow.sources.tables import read_registry, read_topic


def _expected_topic(folder):
    reg = pq.read_table(os.path.join(folder, "schema_versions.parquet")).to_pylist()
    schemas = {r["schema_id"]: brute.schema_fields(r["schema_json"]) for r in reg if r["subject"] == "transactions-value"}
    out = {}
    for r in pq.read_table(os.path.join(folder, "txn_topic.parquet")).to_pylist():
        out[(r["partition"], r["offset"])] = brute.classify(r["value"], schemas)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_per_row_decoder(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _expected_topic(folder)
    got = {(r.partition, r.offset): r for r in topic_queries.decode_messages_permissive(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (problem, sid, fields) in expected.items():
        row = got[key]
        assert (row.error is None) == (problem is None), key
        if problem in ("null_value", "short_frame", "bad_magic"):
            assert row.schema_id is None
        else:
            assert row.schema_id == sid
        if fields:
            for name, value in fields.items():
                assert getattr(row, name) == value, (key, name)
            if "channel" not in fields:
                assert row.channel is None


def test_problem_report_counts_each_first_failure(spark, odd):
    expected = {}
    for problem, _, _ in _expected_topic(odd).values():
        if problem:
            expected[problem] = expected.get(problem, 0) + 1
    got = {r.problem: r.messages for r in topic_queries.bad_frame_report(spark, odd).collect()}
    assert set(got) == {"null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body"}
    assert {k: v for k, v in got.items() if v} == expected


def test_reading_as_latest_fills_defaults_and_widens(spark, small):
    schemas = SubjectSchemas.from_table(read_registry(spark, small))
    rows = good_messages(read_topic(spark, small), schemas).collect()
    v1 = [r for r in rows if r.schema_id == 1]
    assert v1 and all(r.channel == "unknown" for r in v1)
    assert dict(good_messages(read_topic(spark, small), schemas).dtypes)["amount"] == "double"


def test_migration_re_encodes_under_version_2(spark, small):
    migrated = topic_queries.migrate_topic_to_v2(spark, small)
    schemas = SubjectSchemas.from_table(read_registry(spark, small))
    redecoded = decode_messages(
        migrated.withColumn("partition", F.col("partition")), schemas, ("partition", "offset")
    ).filter(F.col("problem").isNull())
    assert redecoded.filter(F.col("schema_id") != 2).count() == 0
    original = topic_queries.backup_rows(spark, small)
    cols = ["partition", "offset", "user_id", "transaction_timestamp_millis", "amount", "currency", "counterpart_id", "ingestion_date", "channel"]
    assert sorted(redecoded.select(*cols).collect()) == sorted(original.select(*cols).collect())
