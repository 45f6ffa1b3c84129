"""Plain per-row Python versions of the message rules, used only to check the Spark jobs."""

from __future__ import annotations

import json
import math
import struct


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    for k in range(max_bytes):
        if pos >= len(buf):
            raise ValueError("truncated")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            return result, pos
    raise ValueError("varint too long")


def _zigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    v = (n >> 1) ^ -(n & 1)
    return v


def decode_body(fields: list[tuple[str, str]], body: bytes) -> dict:
    """Decode one Avro binary record of primitive fields; raise ValueError if it is not exactly one."""
    pos = 0
    out = {}
    for name, t in fields:
        if t == "int":
            raw, pos = _varint(body, pos, 5)
            out[name] = _zigzag(raw, 32)
        elif t == "long":
            raw, pos = _varint(body, pos, 10)
            out[name] = _zigzag(raw, 64)
        elif t in ("float", "double"):
            width = 4 if t == "float" else 8
            if pos + width > len(body):
                raise ValueError("truncated")
            out[name] = struct.unpack("<f" if t == "float" else "<d", body[pos : pos + width])[0]
            pos += width
        elif t == "string":
            raw, pos = _varint(body, pos, 10)
            n = _zigzag(raw, 64)
            if n < 0 or pos + n > len(body):
                raise ValueError("bad length")
            out[name] = body[pos : pos + n].decode("utf-8", errors="surrogateescape")
            pos += n
        else:
            raise ValueError(t)
    if pos != len(body):
        raise ValueError("left over")
    return out


def classify(value: bytes | None, schemas: dict[int, list[tuple[str, str]]]) -> tuple[str | None, int | None, dict | None]:
    """(problem, schema_id, fields) of one topic message."""
    if value is None:
        return "null_value", None, None
    if len(value) < 5:
        return "short_frame", None, None
    if value[0] != 0:
        return "bad_magic", None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return "unknown_schema", sid, None
    try:
        return None, sid, decode_body(schemas[sid], value[5:])
    except (ValueError, UnicodeDecodeError):
        return "bad_body", sid, None


def schema_fields(schema_json: str) -> list[tuple[str, str]]:
    return [(f["name"], f["type"]) for f in json.loads(schema_json)["fields"]]


V1_RULES = (
    ("user_id", "int"),
    ("transaction_timestamp_millis", "long"),
    ("amount", "float"),
    ("currency", "string"),
    ("counterpart_id", "int"),
    ("ingestion_date", "string"),
)


def draft_reasons(payload: str) -> list[str]:
    """Fields a draft breaks (``payload`` when it is not a JSON object)."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return ["payload"]
    if not isinstance(obj, dict):
        return ["payload"]
    bad = []
    for name, t in V1_RULES:
        v = obj.get(name, None) if name in obj else KeyError
        ok = False
        if v is KeyError or v is None or isinstance(v, bool):
            ok = False
        elif t in ("int", "long"):
            bits = 32 if t == "int" else 64
            ok = isinstance(v, int) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        elif t == "float":
            if isinstance(v, (int, float)):
                try:
                    f = struct.unpack("<f", struct.pack("<f", float(v)))[0]
                    ok = math.isfinite(f)
                except (OverflowError, struct.error):
                    ok = False
        elif t == "string":
            ok = isinstance(v, str)
        if not ok:
            bad.append(name)
    return bad


def encode_v1(obj: dict, schema_id: int = 1) -> bytes:
    def varint(n: int, bits: int) -> bytes:
        z = ((n << 1) ^ (n >> (bits - 1))) & ((1 << bits) - 1)
        out = bytearray()
        while True:
            if z < 0x80:
                out.append(z)
                return bytes(out)
            out.append((z & 0x7F) | 0x80)
            z >>= 7

    def string(s: str) -> bytes:
        b = s.encode("utf-8")
        return varint(len(b), 64) + b

    body = (
        varint(obj["user_id"], 32)
        + varint(obj["transaction_timestamp_millis"], 64)
        + struct.pack("<f", float(obj["amount"]))
        + string(obj["currency"])
        + varint(obj["counterpart_id"], 32)
        + string(obj["ingestion_date"])
    )
    return b"\x00" + schema_id.to_bytes(4, "big") + body
