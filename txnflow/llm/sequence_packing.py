"""Packing of tokenised documents into as few training sequences as possible.

Only the lengths matter for the plan, and there are at most as many of them as a
sequence has tokens. So Spark counts the pieces of each length, and a plan over
these counts says which lengths fill a sequence together and how often: the
largest piece first, then one, two or three pieces that fill the gap exactly,
else the best-fitting piece and again. Spark then numbers the pieces of each
length and deals them into the planned places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.byte_pair_encoding import WORD_PATTERN, BytePairVocabulary, _vocabulary_text
from txnflow.llm.staging import staged
from txnflow.operators.counts import rank_in_chunks
from txnflow.session import ensure_on_workers

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
#: Pieces of one length are numbered in so many independent parts.
_NUMBERING_PARTS = 1_024
#: Python's list of a text's ids is short-lived; batches go out after about so many tokens.
_BATCH_TOKENS = 2_000_000


def _pair(left: np.ndarray, gap: int) -> list[int] | None:
    """Two lengths that are left and add up to ``gap``, as unequal as possible."""
    some = left[: gap + 1] > 0
    for length in np.flatnonzero(some & some[::-1])[:2].tolist():
        if 2 * length != gap or left[length] > 1:
            return [length, gap - length]
    return None


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths that are left and add up to ``gap``, preferring few."""
    if left[gap]:
        return [gap]
    pair = _pair(left, gap)
    if pair:
        return pair
    some = (left[: gap + 1] > 0).astype(np.float32)
    pair_sums = np.convolve(some, some)[: gap + 1] > 0.5
    for length in np.flatnonzero((some > 0) & pair_sums[::-1])[::-1].tolist():
        rest = left.copy()
        rest[length] -= 1
        pair = _pair(rest, gap - length)
        if pair:
            return [length, *pair]
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length up to ``size``.

    Each entry (length, first, last, each, sequence, offset) places the pieces
    of a length numbered ``first`` to ``last`` - 1: ``each`` side by side from
    ``offset`` on in every sequence, starting with ``sequence``.

    An entry repeats one filling as often as the counts allow, which uses up a
    length. So there are at most as many fillings as lengths.
    """
    left = np.zeros(size + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(size + 1, dtype=np.int64)
    places, sequence = [], 0
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        filling, gap, rest = [largest], size - largest, left.copy()
        rest[largest] -= 1
        while gap and rest[1 : gap + 1].any():
            exact = _exact_fill(rest, gap)
            if exact:
                filling += exact
                break
            best = int(np.flatnonzero(rest[: gap + 1])[-1])
            filling.append(best)
            rest[best] -= 1
            gap -= best
        uses = Counter(filling)
        times = min(int(left[length]) // each for length, each in uses.items())
        offset = 0
        for length, each in uses.items():
            first = int(used[length])
            places.append((length, first, first + times * each, each, sequence, offset))
            used[length] += times * each
            left[length] -= times * each
            offset += length * each
        sequence += times
    return places


def _fast_encoder(vocabulary: BytePairVocabulary) -> tiktoken.Encoding:
    """The same vocabulary in the compiled encoder, which takes token ids as merge ranks."""
    special = set(vocabulary.special.values())
    ranks = {token: i for i, token in enumerate(vocabulary.token_bytes) if i not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.special)


def _cut(total: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; the first takes what full pieces leave over."""
    first = total % size or size
    starts = [0, *range(first, total, size)]
    return list(zip(starts, np.diff([*starts, total]).tolist()))


def document_pieces(
    docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT, with_ids: bool = True
) -> DataFrame:
    """Token ids of every whole text and one ``end`` id after them, in pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    (of little-endian 32-bit ids) and, ``with_ids``, the ``ids``. Only documents
    longer than ``size`` are cut. A null text counts as empty.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(_vocabulary_text(spark, vocabulary))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + (["ids"] if with_ids else [])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = BytePairVocabulary(shared.value)
        fast = _fast_encoder(exact)
        rows, held = [], 0

        def made() -> pa.RecordBatch:
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if with_ids:
                ends = np.cumsum([0, *(len(ids) for ids in columns[5])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[5]).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                try:
                    ids = np.array([*fast.encode(text or "", allowed_special="all"), end], dtype="<u4")
                except ValueError:
                    # The compiled pattern gives up on very long runs of white space.
                    ids = np.append(np.frombuffer(exact.encode([text])[0], dtype="<u4"), np.uint32(end)).astype("<u4")
                for piece, (start, length) in enumerate(_cut(len(ids), size)):
                    own = ids[start : start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), *([own] if with_ids else [])))
                held += len(ids)
                if held > _BATCH_TOKENS:
                    yield made()
                    rows, held = [], 0
        if rows:
            yield made()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT, with_ids: bool = True
) -> DataFrame:
    """All documents as pieces with their places in sequences of at most ``size`` tokens.

    Takes ``doc_id`` and ``text``. Returns the columns of :func:`document_pieces`
    with ``sequence_id`` and ``offset``. The pieces of a sequence lie side by
    side from 0 on. Repeated rows and rows without an id are packed like others;
    an empty table gives an empty result.
    """
    pieces = staged(document_pieces(docs, vocabulary, size, end, with_ids), "token-pieces")
    # At most one row per length, however many documents there are.
    counts = {r["length"]: r["count"] for r in pieces.where(F.col("length") < size).groupBy("length").count().collect()}
    places = plan_sequences(counts, size)
    planned = max((sequence + (last - first) // each for _, first, last, each, sequence, _ in places), default=0)
    full = pieces.where(F.col("length") == size).select(
        *pieces.columns, (F.monotonically_increasing_id() + planned).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    if not places:
        return full
    order = ["doc_id", "piece", "start", "ids_crc32"]
    part = F.pmod(F.xxhash64(*order), F.lit(_NUMBERING_PARTS))
    numbered = rank_in_chunks(pieces.where(F.col("length") < size), "length", order, part, out="number")
    plan = docs.sparkSession.createDataFrame(
        places, "length long, first long, last long, each long, first_sequence long, first_offset long"
    )
    own = F.col("number") - 1 - F.col("first")
    short = (
        numbered.join(F.broadcast(plan), "length")
        .where((F.col("number") > F.col("first")) & (F.col("number") <= F.col("last")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(own / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + own % F.col("each") * F.col("length")).alias("offset"),
        )
    )
    return full.unionByName(short)
