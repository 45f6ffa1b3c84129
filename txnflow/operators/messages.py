"""Framed Avro messages: frame checks, decoding, reading as a chosen version, encoding.

A message value is the byte ``0x00``, a 4-byte big-endian schema id, then the
Avro binary body written with that schema.  Frame checks run as Spark SQL
expressions; only the body is handed, one Arrow batch at a time, to the numpy
codec through ``mapInArrow``, so decoding is a narrow, shuffle-free stage that
scales with the number of input splits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from txnflow.functions.avro_codec import (
    PROMOTIONS,
    SPARK_TYPES,
    DecodedColumns,
    RecordSpec,
    UnsupportedSchema,
    _binary_buffers,
    decode_into,
    encode_records,
    error_text,
    frame_header,
    widest_type,
)
from txnflow.operators.registry import SchemaVersion, SubjectSchemas
from txnflow.session import ensure_on_workers

# Frame problems, in the order they are checked.
PROBLEMS = ("null_value", "short_frame", "bad_magic", "unknown_schema", "bad_body")

_PROBLEM_TEXT = {
    "null_value": "message value is null",
    "short_frame": "message is shorter than the 5-byte frame header",
    "bad_magic": "first byte is not the 0x00 frame marker",
    "unknown_schema": "schema id is not registered for the subject",
}

HEADER_LENGTH = 5
#: Headers of so many schemas are compared before an id is computed.
KNOWN_HEADERS = 8

SPARK_DATATYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "bytes": T.BinaryType(),
}


def frame_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed message as a signed big-endian int; null when there is no frame."""
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(raw >= F.lit(2**31), raw - F.lit(2**32)).otherwise(raw).cast("int")
    framed = (
        value.isNotNull()
        & (F.octet_length(value) >= HEADER_LENGTH)
        & (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))
    )
    return F.when(framed, signed)


def _schema_id_of_known(value: Column, known_ids: list[int]) -> Column:
    """:func:`frame_schema_id`, found by comparing whole headers where the schema is a known one, which is faster."""
    header = F.substring(value, 1, HEADER_LENGTH)
    found = frame_schema_id(value)
    for schema_id in known_ids[:KNOWN_HEADERS]:
        found = F.when(header == F.lit(bytearray(frame_header(schema_id))), F.lit(schema_id)).otherwise(found)
    return found


def frame_problem(value: Column, schema_id: Column, known_ids: list[int]) -> Column:
    """The first frame check a message fails, or null; body decoding comes later."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.octet_length(value) < HEADER_LENGTH, F.lit("short_frame"))
        .when(F.substring(value, 1, 1) != F.lit(bytearray(b"\x00")), F.lit("bad_magic"))
        .when(~schema_id.isin(known_ids), F.lit("unknown_schema"))
    )


def _problem_text(problem: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, text in _PROBLEM_TEXT.items():
        expr = F.when(problem == name, F.lit(f"{name}: {text}")).otherwise(expr)
    return expr


def decoded_field_types(schemas: SubjectSchemas) -> dict[str, str]:
    """Each field name over all writer versions, in the type every writer's values widen to."""
    names: list[str] = []
    types: dict[str, list[str]] = {}
    for v in schemas.versions:
        for f in v.spec.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = []
            types[f.name].append(f.type)
    return {n: widest_type(types[n]) for n in names}


def _mark_bad_bodies(problem, errors, bad, codes, sid, specs):
    """Set problem ``bad_body`` and an error text on rows whose body failed, without a per-row loop."""
    keys = codes.astype(np.int64) * (2**32) + (sid.astype(np.int64) & 0xFFFFFFFF)
    uniq, inverse = np.unique(keys[bad], return_inverse=True)
    texts = [
        "bad_body: " + error_text(int(k // 2**32), specs.get(int(np.int32(np.uint32(k & 0xFFFFFFFF))))) for k in uniq
    ]
    index = np.zeros(len(codes), np.int32)
    index[bad] = inverse
    body_errors = pa.DictionaryArray.from_arrays(pa.array(index), pa.array(texts, pa.string())).cast(pa.string())
    mask = pa.array(bad)
    return (
        pc.if_else(mask, pa.scalar("bad_body", pa.string()), problem),
        pc.if_else(mask, body_errors, errors),
    )


def _decoder(specs: dict[int, RecordSpec], field_types: dict[str, str], passthrough: list[str], keep_value: bool):
    def decode_batches(batches):
        for batch in batches:
            n = batch.num_rows
            offsets, data, _ = _binary_buffers(batch.column("value"))
            sid = batch.column("schema_id").fill_null(-(2**31)).to_numpy(zero_copy_only=False)
            problem = batch.column("problem")
            frame_ok = np.asarray(problem.is_null().to_numpy(zero_copy_only=False), dtype=bool)
            out = DecodedColumns(n, field_types)
            codes = np.zeros(n, np.int32)
            for schema_id, spec in specs.items():
                rows = np.nonzero(frame_ok & (sid == schema_id))[0]
                decode_into(spec, data, rows, offsets[rows] + HEADER_LENGTH, offsets[rows + 1], out, codes)
            problems = problem
            errors = batch.column("error")
            bad = codes != 0
            if bad.any():
                problems, errors = _mark_bad_bodies(problem, errors, bad, codes, sid, specs)
            decoded = out.to_arrow(data)
            arrays = [batch.column(c) for c in passthrough]
            names = list(passthrough)
            arrays += [batch.column("schema_id"), problems, errors]
            names += ["schema_id", "problem", "error"]
            for name in field_types:
                arrays.append(decoded[name])
                names.append(name)
            if keep_value:
                arrays.append(batch.column("value"))
                names.append("value")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return decode_batches


def decode_messages(
    topic: DataFrame,
    schemas: SubjectSchemas,
    passthrough: tuple[str, ...] = ("partition", "offset", "timestamp"),
    keep_value: bool = False,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Decode every message by its writer schema.

    Returns ``passthrough`` columns, ``schema_id``, ``problem`` (null for a good
    message, else the first failed check of :data:`PROBLEMS`), ``error`` (text
    for a bad message) and one column per field of any version of the subject
    (or only ``fields``), in the widest type; fields the writer lacks are null.
    Every body is still checked in full.  Nothing fails the job: callers keep
    good messages with ``problem IS NULL``.
    """
    ensure_on_workers(topic.sparkSession)
    passthrough = list(passthrough)
    field_types = decoded_field_types(schemas)
    if fields is not None:
        unknown = set(fields) - set(field_types)
        if unknown:
            raise ValueError(f"no version of {schemas.subject} has fields {sorted(unknown)}")
        field_types = {n: t for n, t in field_types.items() if n in fields}
    sid = _schema_id_of_known(F.col("value"), schemas.ids)
    framed = topic.select(*passthrough, "value").select(
        *passthrough,
        "value",
        sid.alias("schema_id"),
    )
    problem = frame_problem(F.col("value"), F.col("schema_id"), schemas.ids)
    framed = framed.withColumn("problem", problem).withColumn("error", _problem_text(F.col("problem")))
    in_schema = framed.schema
    out_fields = [in_schema[c] for c in passthrough]
    out_fields += [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("problem", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
    for name, t in field_types.items():
        out_fields.append(T.StructField(name, SPARK_DATATYPES[t]))
    if keep_value:
        out_fields.append(T.StructField("value", T.BinaryType()))
    return framed.mapInArrow(
        _decoder(schemas.by_id, field_types, passthrough, keep_value), T.StructType(out_fields)
    )


def read_as(
    decoded: DataFrame,
    schemas: SubjectSchemas,
    reader: SchemaVersion | None = None,
    fields: tuple[str, ...] | None = None,
) -> list[Column]:
    """Columns that read decoded messages as ``reader`` (default: the latest version).

    Follows Avro schema resolution for flat records: fields are matched by name,
    writer values are promoted to the reader's type, and a reader field the
    writer lacks takes the reader's default.  ``fields`` limits the columns.
    """
    reader = reader or schemas.latest
    cols = []
    for f in reader.spec.fields:
        if fields is not None and f.name not in fields:
            continue
        lacking = []
        for v in schemas.versions:
            wf = v.spec.field(f.name)
            if wf is None:
                lacking.append(v.schema_id)
            elif f.type not in PROMOTIONS[wf.type]:
                raise UnsupportedSchema(
                    f"field {f.name}: version {v.version} writes {wf.type}, which cannot be read as {f.type}"
                )
        col = F.col(f.name).cast(SPARK_TYPES[f.type])
        if lacking:
            if not f.has_default:
                raise UnsupportedSchema(f"field {f.name} has no default but some writers lack it")
            col = F.when(F.col("schema_id").isin(lacking), F.lit(f.default).cast(SPARK_TYPES[f.type])).otherwise(col)
        cols.append(col.alias(f.name))
    return cols


def good_messages(
    topic: DataFrame,
    schemas: SubjectSchemas,
    passthrough: tuple[str, ...] = ("partition", "offset", "timestamp"),
    reader: SchemaVersion | None = None,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Good messages only, read as ``reader`` (default latest), with ``schema_id`` kept.

    ``fields`` limits the decoded columns to those a job uses.
    """
    decoded = decode_messages(topic, schemas, passthrough, fields=fields)
    good = decoded.filter(F.col("problem").isNull())
    return good.select(*passthrough, "schema_id", *read_as(good, schemas, reader, fields))


def spread(encoded: pa.Array, rows: np.ndarray, n: int) -> pa.Array:
    """A binary array of length ``n`` holding ``encoded[j]`` at ``rows[j]`` (ascending) and null elsewhere."""
    sub_off, data, _ = _binary_buffers(encoded)
    lengths = np.zeros(n, np.int64)
    lengths[rows] = sub_off[1:] - sub_off[:-1]
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    present = np.zeros(n, bool)
    present[rows] = True
    bitmap = pa.py_buffer(np.packbits(present, bitorder="little").tobytes())
    body = pa.py_buffer(data[int(sub_off[0]) : int(sub_off[-1])].tobytes())
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), n, [bitmap, pa.py_buffer(offsets.astype(np.int32)), body], null_count=-1)
    return pa.Array.from_buffers(pa.large_binary(), n, [bitmap, pa.py_buffer(offsets), body], null_count=-1).cast(pa.binary())


def _encoder(spec: RecordSpec, header: bytes, passthrough: list[str], skip: str | None):
    def encode_batches(batches):
        for batch in batches:
            n = batch.num_rows
            if skip is None:
                cols = {f.name: batch.column(f.name) for f in spec.fields}
                value = encode_records(spec, cols, header, n)
            else:
                keep = pc.invert(batch.column(skip).fill_null(True))
                idx = np.nonzero(np.asarray(keep.to_numpy(zero_copy_only=False), dtype=bool))[0]
                cols = {f.name: batch.column(f.name).take(pa.array(idx)) for f in spec.fields}
                value = spread(encode_records(spec, cols, header, len(idx)), idx, n)
            arrays = [batch.column(c) for c in passthrough] + [value]
            yield pa.RecordBatch.from_arrays(arrays, names=list(passthrough) + ["value"])

    return encode_batches


def encode_messages(
    df: DataFrame,
    version: SchemaVersion,
    passthrough: tuple[str, ...] = (),
    skip: str | None = None,
) -> DataFrame:
    """Frame and encode the record fields of ``df`` with ``version``: ``passthrough`` + ``value``.

    Field columns are cast to the schema's types first; a null in a field the
    schema does not allow fails the task rather than publishing a bad message.
    Rows where the boolean column ``skip`` is true are not encoded (null value).
    """
    ensure_on_workers(df.sparkSession)
    spec = version.spec
    passthrough = list(passthrough)
    fields = [F.col(f.name).cast(SPARK_TYPES[f.type]).alias(f.name) for f in spec.fields]
    extra = [skip] if skip and skip not in passthrough else []
    typed = df.select(*passthrough, *extra, *fields)
    out_schema = T.StructType([typed.schema[c] for c in passthrough] + [T.StructField("value", T.BinaryType())])
    return typed.mapInArrow(_encoder(spec, frame_header(version.schema_id), passthrough, skip), out_schema)
