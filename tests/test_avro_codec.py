"""The vectorised Avro codec against bytes written by the Apache Avro library and a per-row decoder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

import brute
from txnflow.functions.avro_codec import (
    ARROW_TYPES,
    DecodedColumns,
    RecordSpec,
    UnsupportedSchema,
    _binary_buffers,
    decode_into,
    encode_records,
    error_text,
    frame_header,
)

V1_JSON = (
    '{"type": "record", "name": "Transaction", "fields": ['
    '{"name": "user_id", "type": "int"}, {"name": "transaction_timestamp_millis", "type": "long"},'
    '{"name": "amount", "type": "float"}, {"name": "currency", "type": "string"},'
    '{"name": "counterpart_id", "type": "int"}, {"name": "ingestion_date", "type": "string"}]}'
)
V1 = RecordSpec.parse(V1_JSON)

# Bodies written by the Apache Avro Java library for these records.
GOLDEN = [
    ((1000, 1704067200000, 10.5, "USD", 2000, "2024-01-01"), "d00f80d08fa598630000284106555344a01f14323032342d30312d3031"),
    ((0, 0, 0.0, "", 0, ""), "000000000000000000"),
    ((-1, -1, -29.27, "€", 2147483647, "2024-02-29"), "0101f628eac106e282acfeffffff0f14323032342d30322d3239"),
]


def _columns(spec, rows):
    return {f.name: pa.array([r[i] for r in rows], type=ARROW_TYPES[f.type]) for i, f in enumerate(spec.fields)}


def _decode(spec, framed: list[bytes | None]):
    arr = pa.array(framed, pa.binary())
    offsets, data, _ = _binary_buffers(arr)
    n = len(arr)
    out = DecodedColumns(n, {f.name: f.type for f in spec.fields})
    codes = np.zeros(n, np.int32)
    rows = np.arange(n)
    decode_into(spec, data, rows, offsets[:-1] + 5, offsets[1:], out, codes)
    table = pa.table(out.to_arrow(data)).to_pylist()
    return table, codes


def test_encode_matches_golden_bytes():
    rows = [r for r, _ in GOLDEN]
    encoded = encode_records(V1, _columns(V1, rows), b"", len(rows)).to_pylist()
    assert [e.hex() for e in encoded] == [h for _, h in GOLDEN]


def test_decode_golden_bytes_with_frame():
    framed = [frame_header(1) + bytes.fromhex(h) for _, h in GOLDEN]
    decoded, codes = _decode(V1, framed)
    assert list(codes) == [0, 0, 0]
    for (row, _), got in zip(GOLDEN, decoded):
        assert got["user_id"] == row[0]
        assert got["transaction_timestamp_millis"] == row[1]
        assert got["amount"] == pytest.approx(row[2], rel=1e-6)
        assert got["currency"] == row[3]
        assert got["counterpart_id"] == row[4]
        assert got["ingestion_date"] == row[5]


def test_bad_bodies_are_flagged_not_decoded():
    body = bytes.fromhex(GOLDEN[0][1])
    cases = [
        frame_header(1) + body[:-3],  # cut inside the last string
        frame_header(1) + body + b"\x00",  # a byte left over
        frame_header(1) + b"\xff" * 6,  # int varint longer than 5 bytes
        frame_header(1) + body[:10] + b"\x03",  # negative string length
        frame_header(1),  # empty body
    ]
    decoded, codes = _decode(V1, cases)
    assert all(c != 0 for c in codes)
    assert all(all(v is None for v in row.values()) for row in decoded)
    texts = [error_text(c, V1) for c in codes]
    assert "ingestion_date" in texts[0]
    assert "left over" in texts[1]
    assert "too long" in texts[2]


def test_nullable_union_round_trip():
    spec = RecordSpec.parse(
        '{"type": "record", "name": "R", "fields": [{"name": "a", "type": ["null", "long"]},'
        '{"name": "b", "type": ["string", "null"]}, {"name": "c", "type": "double"}]}'
    )
    rows = [(None, "x", 1.5), (7, None, -2.0), (-3, "", 0.0)]
    cols = {
        "a": pa.array([r[0] for r in rows], pa.int64()),
        "b": pa.array([r[1] for r in rows], pa.string()),
        "c": pa.array([r[2] for r in rows], pa.float64()),
    }
    framed = encode_records(spec, cols, frame_header(5), 3).to_pylist()
    decoded, codes = _decode(spec, framed)
    assert list(codes) == [0, 0, 0]
    assert [(d["a"], d["b"], d["c"]) for d in decoded] == rows


def test_unsupported_schemas_are_rejected():
    with pytest.raises(UnsupportedSchema):
        RecordSpec.parse('{"type": "record", "name": "R", "fields": [{"name": "a", "type": {"type": "array", "items": "int"}}]}')
    with pytest.raises(UnsupportedSchema):
        RecordSpec.parse('{"type": "record", "name": "R", "fields": [{"name": "a", "type": ["int", "string"]}]}')


def test_null_in_required_field_fails():
    cols = _columns(V1, [r for r, _ in GOLDEN])
    cols["currency"] = pa.array([None, "a", "b"], pa.string())
    with pytest.raises(ValueError):
        encode_records(V1, cols, b"", 3)


records = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(width=32, allow_nan=False),
    st.text(max_size=30),
    st.integers(-(2**31), 2**31 - 1),
    st.text(max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(records, min_size=1, max_size=40))
def test_round_trip_matches_per_row_decoder(rows):
    framed = encode_records(V1, _columns(V1, rows), frame_header(1), len(rows)).to_pylist()
    decoded, codes = _decode(V1, framed)
    assert not codes.any()
    fields = brute.schema_fields(V1_JSON)
    for row, blob, got in zip(rows, framed, decoded):
        expected = brute.decode_body(fields, blob[5:])
        assert got == expected
        assert got["user_id"] == row[0] and got["transaction_timestamp_millis"] == row[1]
        assert got["currency"] == row[3] and got["ingestion_date"] == row[5]
