"""Repair of rejected drafts whose numbers are merely written in the wrong form.

A ledger records what became of every dead letter. Letters in the ledger are not
looked at again, and repaired messages go to the topic only if it doesn't hold
them yet, so a run may be repeated or interrupted anywhere.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from txnflow.functions import fs
from txnflow.functions.avro_codec import RecordSpec
from txnflow.operators import tables
from txnflow.operators.topics import append_to_topics
from txnflow.session import ensure_on_workers

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("dead_letter", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("problem", T.StringType()),
    ]
)

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
#: Whole numbers with more digits fit no integer field, so they may stay as written.
_MOST_DIGITS = 20


class _Written(str):
    """A JSON number as it was written."""


def _whole(number: str) -> str:
    """A number of whole value without fraction and exponent; any other as it is."""
    try:
        value = Decimal(number)
    except ArithmeticError:  # an exponent beyond all limits
        return number
    if value.adjusted() >= _MOST_DIGITS or value != value.to_integral_value():
        return number
    return str(int(value))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def repaired_text(text: str, spec: RecordSpec) -> str:
    """The record with numbers instead of texts that are exactly one number, and integers where a field wants them.

    Text that is no JSON object stays as it is, and so does every other value.
    """
    try:
        record = json.loads(text, parse_int=_Written, parse_float=_Written, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return text
    if not isinstance(record, dict):
        return text
    parts = []
    for field in spec.fields:
        if field.name not in record:
            continue
        value = record[field.name]
        if field.type in ("int", "long", "float", "double") and isinstance(value, str) and _NUMBER.fullmatch(value):
            written = _whole(value) if field.type in ("int", "long") else value
        elif isinstance(value, _Written):
            written = value
        else:
            # Lists and objects fit no field of a flat record, whatever they hold.
            written = json.dumps([] if isinstance(value, (dict, list)) else value)
        parts.append(f"{json.dumps(field.name)}: {written}")
    return "{" + ", ".join(parts) + "}"


def with_repaired_numbers(letters: DataFrame, spec: RecordSpec) -> DataFrame:
    """``draft_id``, the ``dead_letter`` bytes, and its repaired text as ``payload``."""
    ensure_on_workers(letters.sparkSession)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(raw or b"").decode("utf-8", "replace") for raw in batch.column(1).to_pylist()]
            fixed = pa.array([repaired_text(text, spec) for text in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, fixed], names=["draft_id", "dead_letter", "payload"])

    return letters.select("draft_id", F.col("value").alias("dead_letter")).mapInArrow(
        repair, "draft_id long, dead_letter binary, payload string"
    )


def letters_without_entry(spark: SparkSession, root: str, topic: str, ledger: str) -> DataFrame:
    """Dead letters of ``topic`` that the ledger doesn't know yet."""
    letters = spark.read.parquet(root).where(F.col("topic") == topic)
    return letters.join(tables.read_commits(spark, ledger, LEDGER_SCHEMA).select("draft_id"), "draft_id", "left_anti")


def record_outcomes(spark: SparkSession, ledger: str, outcomes: DataFrame) -> None:
    """Add what became of further letters to the ledger."""
    number = len(tables.all_commits(spark, ledger)) + 1
    tables.write_commit(spark, ledger, f"{number:06d}", outcomes.select(*LEDGER_SCHEMA.names))


def publish_from_ledger(spark: SparkSession, root: str, ledger: str, topic: str) -> None:
    """Append the ledger's messages for ``topic`` that the topic doesn't hold yet."""
    repaired = tables.read_commits(spark, ledger, LEDGER_SCHEMA).where(F.col("topic") == topic).select("draft_id", "topic", "value")
    if fs.exists(spark, root):
        held = spark.read.parquet(root).where(F.col("topic") == topic).select("draft_id")
        repaired = repaired.join(held, "draft_id", "left_anti")
    if not repaired.isEmpty():
        append_to_topics(repaired, root)
