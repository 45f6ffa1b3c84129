"""Drafts and messages with deliberately broken or unusual bytes, made up for these tests."""

from __future__ import annotations

import json
import random
import struct

from pyspark.sql import functions as F

from txnflow.functions.avro_codec import RecordSpec
from txnflow.operators.messages import decode_messages
from txnflow.operators.registry import SchemaVersion, SubjectSchemas
from txnflow.operators.schemas import schema_compatibility

SCHEMA = json.dumps(
    {"type": "record", "name": "T", "fields": [{"name": "user_id", "type": "int"}, {"name": "note", "type": "string"}]}
)


def test_random_bodies_never_raise(spark):
    draw = random.Random(4)
    longest = b"\x02" + b"\xfe" + b"\xff" * 8 + b"\x01"  # a text length near 2 ** 63
    bodies = [longest, longest + b"abc", *(draw.randbytes(draw.randrange(40)) for _ in range(2_000))]
    rows = [(0, i, bytearray(b"\x00" + struct.pack(">i", 1) + body)) for i, body in enumerate(bodies)]
    topic = spark.createDataFrame(rows, "partition int, offset long, value binary")
    schemas = SubjectSchemas("s", (SchemaVersion(1, 1, SCHEMA, RecordSpec.parse(SCHEMA)),))
    decoded = decode_messages(topic, schemas, ("offset",))
    assert decoded.count() == len(rows)
    assert decoded.where(F.col("offset") < 2).where("problem is null").count() == 0


def test_first_registered_version_above_one_is_compatible(spark):
    registry = spark.createDataFrame([("a", 3, SCHEMA), ("a", 4, SCHEMA)], "subject string, version int, schema_json string")
    found = {r.version: r.compatible for r in schema_compatibility(registry).collect()}
    assert found == {3: True, 4: True}
