"""Vectorised Avro binary codec for flat records, working on whole Arrow arrays.

Topic messages carry Avro binary bodies of flat records (primitive fields and
nullable unions).  Spark in this deployment has no Avro expression functions,
so the body is read and written here, one Arrow batch at a time, with numpy
array arithmetic: every field is decoded for all rows of a batch in one pass of
at most ten vector steps, never row by row.  The functions are called from
``mapInArrow`` so Spark distributes and pipelines them; framing, routing by
schema id and everything after decoding stay in Spark SQL.

Only the Avro binary encoding of flat records is covered: ``boolean``, ``int``,
``long``, ``float``, ``double``, ``string``, ``bytes`` and two-branch unions of
one of those with ``null``.  Other schemas are rejected when a plan is built.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

PRIMITIVES = ("boolean", "int", "long", "float", "double", "string", "bytes")

# Avro type name -> Spark SQL type name.
SPARK_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "bytes": "binary",
}

# Avro type name -> Arrow type.
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "bytes": pa.binary(),
}

# Avro schema-resolution promotions: writer type -> reader types it can be read as.
PROMOTIONS = {
    "int": ("int", "long", "float", "double"),
    "long": ("long", "float", "double"),
    "float": ("float", "double"),
    "double": ("double",),
    "string": ("string", "bytes"),
    "bytes": ("bytes", "string"),
    "boolean": ("boolean",),
}

_NUMPY_TYPES = {
    "boolean": np.bool_,
    "int": np.int32,
    "long": np.int64,
    "float": np.float32,
    "double": np.float64,
}


class UnsupportedSchema(ValueError):
    """The schema is not a flat record this codec can read or write."""


@dataclass(frozen=True)
class FieldSpec:
    name: str
    type: str
    nullable: bool = False
    null_branch: int = 0
    has_default: bool = False
    default: Any = None


@dataclass(frozen=True)
class RecordSpec:
    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @classmethod
    def parse(cls, schema_json: str | dict) -> "RecordSpec":
        schema = json.loads(schema_json) if isinstance(schema_json, str) else schema_json
        if not isinstance(schema, dict) or schema.get("type") != "record":
            raise UnsupportedSchema("only record schemas are supported")
        fields = []
        for raw in schema.get("fields", []):
            name = raw["name"]
            ftype = raw["type"]
            nullable, null_branch = False, 0
            if isinstance(ftype, dict) and ftype.get("type") in PRIMITIVES and len(ftype) == 1:
                ftype = ftype["type"]
            if isinstance(ftype, list):
                branches = [b["type"] if isinstance(b, dict) and len(b) == 1 else b for b in ftype]
                if len(branches) != 2 or "null" not in branches:
                    raise UnsupportedSchema(f"field {name}: only [null, T] unions are supported")
                null_branch = branches.index("null")
                ftype = branches[1 - null_branch]
                nullable = True
            if ftype not in PRIMITIVES:
                raise UnsupportedSchema(f"field {name}: type {ftype!r} is not a primitive")
            fields.append(
                FieldSpec(
                    name=name,
                    type=ftype,
                    nullable=nullable,
                    null_branch=null_branch,
                    has_default="default" in raw,
                    default=raw.get("default"),
                )
            )
        return cls(name=schema.get("name", ""), fields=tuple(fields))


# ---------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------

# Reasons a body fails to decode, by code.
DECODE_ERRORS = {
    1: "body ends inside field {field}",
    2: "varint too long in field {field}",
    3: "negative length in field {field}",
    4: "union branch out of range in field {field}",
    5: "bytes left over after the record",
}


def _binary_buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets as int64, data as uint8, validity as bool) of a binary array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_binary(arr.type):
        off_type = np.int64
    else:
        off_type = np.int32
    bufs = arr.buffers()
    n = len(arr)
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return offsets, data, valid


def _read_varint(data, pos, end, ok, err, field_no, max_bytes):
    """Read one unsigned varint per active row; advance ``pos`` in place."""
    n = len(pos)
    acc = np.zeros(n, np.uint64)
    done = np.zeros(n, bool)
    for k in range(max_bytes):
        act = ok & ~done
        if not act.any():
            break
        short = act & (pos >= end)
        if short.any():
            err[short] = 1 * 1000 + field_no
            ok &= ~short
            act &= ~short
        b = np.zeros(n, np.uint64)
        b[act] = data[pos[act]]
        acc |= (b & np.uint64(0x7F)) << np.uint64(7 * k)
        pos[act] += 1
        done |= act & (b < 0x80)
    too_long = ok & ~done
    if too_long.any():
        err[too_long] = 2 * 1000 + field_no
        ok &= ~too_long
    return acc


def _zigzag_long(acc: np.ndarray) -> np.ndarray:
    return (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)


def _zigzag_int(acc: np.ndarray) -> np.ndarray:
    low = (acc & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return (low >> np.uint32(1)).astype(np.int32) ^ -(low & np.uint32(1)).astype(np.int32)


def _read_fixed(data, pos, end, ok, err, field_no, width, dtype):
    short = ok & (pos + width > end)
    if short.any():
        err[short] = 1 * 1000 + field_no
        ok &= ~short
    out = np.zeros(len(pos), dtype)
    idx = np.nonzero(ok)[0]
    if len(idx):
        gather = pos[idx, None] + np.arange(width)
        out[idx] = np.ascontiguousarray(data[gather]).view(np.dtype(dtype).newbyteorder("<")).reshape(-1)
    pos[ok] += width
    return out


class DecodedColumns:
    """Per-field output buffers for one Arrow batch."""

    def __init__(self, n: int, field_types: dict[str, str]):
        self.n = n
        self.types = field_types
        self.values: dict[str, np.ndarray] = {}
        self.valid: dict[str, np.ndarray] = {}
        for name, t in field_types.items():
            self.valid[name] = np.zeros(n, bool)
            if t in ("string", "bytes"):
                self.values[name] = np.zeros((2, n), np.int64)  # source start, length
            else:
                self.values[name] = np.zeros(n, _NUMPY_TYPES[t])

    def to_arrow(self, data: np.ndarray) -> dict[str, pa.Array]:
        out = {}
        for name, t in self.types.items():
            valid = self.valid[name]
            all_valid = bool(valid.all())
            bitmap = None if all_valid else pa.py_buffer(np.packbits(valid, bitorder="little").tobytes())
            if t in ("string", "bytes"):
                starts, lengths = self.values[name]
                lengths = np.where(valid, lengths, 0)
                offsets = np.zeros(self.n + 1, np.int64)
                np.cumsum(lengths, out=offsets[1:])
                total = int(offsets[-1])
                if total:
                    within = np.arange(total, dtype=np.int64) - np.repeat(offsets[:-1], lengths)
                    chunk = data[np.repeat(starts, lengths) + within]
                else:
                    chunk = np.zeros(0, np.uint8)
                atype = pa.string() if t == "string" else pa.binary()
                if total >= 2**31:
                    atype = pa.large_string() if t == "string" else pa.large_binary()
                    off_buf = pa.py_buffer(offsets)
                else:
                    off_buf = pa.py_buffer(offsets.astype(np.int32))
                out[name] = pa.Array.from_buffers(
                    atype,
                    self.n,
                    [bitmap, off_buf, pa.py_buffer(chunk.tobytes())],
                    null_count=-1 if bitmap is not None else 0,
                )
            else:
                mask = None if all_valid else ~valid
                out[name] = pa.array(self.values[name], type=ARROW_TYPES[t], mask=mask)
        return out


def decode_into(
    spec: RecordSpec,
    data: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    out: DecodedColumns,
    errors: np.ndarray,
) -> None:
    """Decode the bodies ``data[starts:ends]`` of batch rows ``rows`` with ``spec``.

    Decoded values go to ``out`` (widened to its column types; fields ``out``
    does not hold are read past but not kept); rows whose body is not exactly
    one record get an error code in ``errors`` and no values.
    """
    m = len(rows)
    if m == 0:
        return
    pos = starts.astype(np.int64).copy()
    end = ends.astype(np.int64)
    ok = np.ones(m, bool)
    err = np.zeros(m, np.int32)
    staged: list[tuple[FieldSpec, np.ndarray, Any]] = []
    for field_no, f in enumerate(spec.fields):
        present = ok.copy()
        if f.nullable:
            branch = _zigzag_int(_read_varint(data, pos, end, ok, err, field_no, 5))
            bad = ok & (branch != 0) & (branch != 1)
            if bad.any():
                err[bad] = 4 * 1000 + field_no
                ok &= ~bad
            present = ok & (branch != f.null_branch)
        active = ok & present
        if f.type in ("int", "long"):
            acc = _read_varint(data, pos, end, active, err, field_no, 5 if f.type == "int" else 10)
            value = _zigzag_int(acc) if f.type == "int" else _zigzag_long(acc)
        elif f.type == "float":
            value = _read_fixed(data, pos, end, active, err, field_no, 4, np.float32)
        elif f.type == "double":
            value = _read_fixed(data, pos, end, active, err, field_no, 8, np.float64)
        elif f.type == "boolean":
            value = _read_fixed(data, pos, end, active, err, field_no, 1, np.uint8) == 1
        else:
            length = _zigzag_long(_read_varint(data, pos, end, active, err, field_no, 10))
            neg = active & (length < 0)
            if neg.any():
                err[neg] = 3 * 1000 + field_no
                active &= ~neg
            short = active & (length > end - pos)
            if short.any():
                err[short] = 1 * 1000 + field_no
                active &= ~short
            value = (pos.copy(), np.where(active, length, 0))
            pos[active] += length[active]
        # rows that failed inside this field leave ``active``; fold that back into ``ok``
        ok &= active | ~present
        staged.append((f, active, value))
    left = ok & (pos != end)
    if left.any():
        err[left] = 5 * 1000
        ok &= ~left
    errors[rows] = np.where(ok, 0, err)
    for f, active, value in staged:
        if f.name not in out.types:
            continue
        sel = ok & active
        target = rows[sel]
        out.valid[f.name][target] = True
        if f.type in ("string", "bytes"):
            out.values[f.name][0, target] = value[0][sel]
            out.values[f.name][1, target] = value[1][sel]
        else:
            out.values[f.name][target] = value[sel].astype(out.values[f.name].dtype)


def error_text(code: int, spec: RecordSpec | None) -> str:
    kind, field_no = divmod(int(code), 1000)
    field = spec.fields[field_no].name if spec is not None and field_no < len(spec.fields) else "?"
    return DECODE_ERRORS.get(kind, "undecodable body").format(field=field)


# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    v = values.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).astype(np.uint64)


def _varint_sizes(z: np.ndarray) -> np.ndarray:
    size = np.ones(len(z), np.int64)
    for k in range(1, 10):
        size += z >= (np.uint64(1) << np.uint64(7 * k))
    return size


def _write_varint(out: np.ndarray, cursor: np.ndarray, z: np.ndarray, sizes: np.ndarray) -> None:
    for k in range(10):
        sel = sizes > k
        if not sel.any():
            break
        byte = ((z[sel] >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
        more = sizes[sel] > k + 1
        byte |= np.where(more, 0x80, 0).astype(np.uint8)
        out[cursor[sel] + k] = byte
    cursor += sizes


def _column_numpy(arr: pa.Array, avro_type: str) -> tuple[Any, np.ndarray]:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    if avro_type in ("string", "bytes"):
        if pa.types.is_string(arr.type) or pa.types.is_large_string(arr.type):
            arr = arr.cast(pa.large_binary())
        elif not pa.types.is_large_binary(arr.type):
            arr = arr.cast(pa.large_binary())
        offsets, data, _ = _binary_buffers(arr)
        return (offsets, data), valid
    filled = arr.fill_null(0) if arr.null_count else arr
    return np.asarray(filled.to_numpy(zero_copy_only=False)).astype(_NUMPY_TYPES[avro_type]), valid


def encode_records(spec: RecordSpec, columns: dict[str, pa.Array], header: bytes, n: int) -> pa.Array:
    """Encode ``n`` records whose fields are given as Arrow arrays into ``header + body`` binaries.

    Every non-nullable field must be non-null; a null raises ``ValueError`` so the
    Spark task, and with it the batch, fails instead of publishing a wrong message.
    """
    parts = []
    sizes = np.full(n, len(header), np.int64)
    for f in spec.fields:
        values, valid = _column_numpy(columns[f.name], f.type)
        if not f.nullable and not valid.all():
            raise ValueError(f"field {f.name} is null but the schema does not allow null")
        part: dict[str, Any] = {"f": f, "valid": valid}
        field_size = np.zeros(n, np.int64)
        if f.nullable:
            part["branch"] = np.where(valid, 1 - f.null_branch, f.null_branch).astype(np.int64)
            part["branch_z"] = _zigzag_encode(part["branch"])
            part["branch_size"] = _varint_sizes(part["branch_z"])
            field_size += part["branch_size"]
        if f.type in ("int", "long"):
            z = _zigzag_encode(values)
            s = np.where(valid, _varint_sizes(z), 0)
            part.update(z=z, s=s)
        elif f.type == "float":
            part.update(raw=values.astype("<f4").view(np.uint8).reshape(n, 4), s=np.where(valid, 4, 0))
        elif f.type == "double":
            part.update(raw=values.astype("<f8").view(np.uint8).reshape(n, 8), s=np.where(valid, 8, 0))
        elif f.type == "boolean":
            part.update(raw=values.astype(np.uint8).reshape(n, 1), s=np.where(valid, 1, 0))
        else:
            offsets, data = values
            lengths = np.where(valid, offsets[1:] - offsets[:-1], 0)
            z = _zigzag_encode(lengths)
            lsize = np.where(valid, _varint_sizes(z), 0)
            part.update(z=z, lsize=lsize, lengths=lengths, src=offsets[:-1], data=data, s=lsize + lengths)
        field_size += part["s"]
        sizes += field_size
        parts.append(part)

    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), np.uint8)
    cursor = offsets[:-1].copy()
    hdr = np.frombuffer(header, np.uint8)
    for j, b in enumerate(hdr):
        out[cursor + j] = b
    cursor += len(hdr)
    for part in parts:
        f, valid = part["f"], part["valid"]
        if f.nullable:
            _write_varint(out, cursor, part["branch_z"], part["branch_size"])
        if f.type in ("int", "long"):
            _write_varint(out, cursor, part["z"], part["s"])
        elif f.type in ("float", "double", "boolean"):
            width = part["raw"].shape[1]
            idx = np.nonzero(valid)[0]
            if len(idx):
                out[cursor[idx, None] + np.arange(width)] = part["raw"][idx]
            cursor += part["s"]
        else:
            _write_varint(out, cursor, part["z"], part["lsize"])
            lengths = part["lengths"]
            total = int(lengths.sum())
            if total:
                excl = np.zeros(n, np.int64)
                np.cumsum(lengths[:-1], out=excl[1:])
                within = np.arange(total, dtype=np.int64) - np.repeat(excl, lengths)
                out[np.repeat(cursor, lengths) + within] = part["data"][np.repeat(part["src"], lengths) + within]
            cursor += lengths
    atype = pa.binary() if offsets[-1] < 2**31 else pa.large_binary()
    off_buf = pa.py_buffer(offsets.astype(np.int32) if atype == pa.binary() else offsets)
    return pa.Array.from_buffers(atype, n, [None, off_buf, pa.py_buffer(out.tobytes())])


def frame_header(schema_id: int) -> bytes:
    """Message frame prefix: magic byte 0 and the schema id as 4 big-endian bytes."""
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)


def widest_type(types: list[str]) -> str:
    """The narrowest type every writer type in ``types`` promotes to."""
    order = ("int", "long", "float", "double")
    if all(t in order for t in types):
        return max(types, key=order.index)
    if len(set(types)) == 1:
        return types[0]
    raise UnsupportedSchema(f"field types {sorted(set(types))} have no common type")
