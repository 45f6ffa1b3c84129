"""Quality rules from text statistics and from lines that many documents of a host share.

Menus, notices and licence lines repeat across the documents of a host. Each
line is normalised and hashed, the distinct documents that hold it are counted
per host, and lines that stand in more than a share of them are removed. A
document that loses most of its words this way is rejected.

Copies of one document must not make their own text look like boilerplate, so
documents count as distinct only if their whole texts differ, apart from case,
white space and the values of digits. Pages that share most of their lines but
not all still count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.row_keys import content_key, same_row
from txnflow.llm.staging import staged
from txnflow.llm.text_blocks import LOWER, TextBlock, mix, range_hashes, text_blocks
from txnflow.session import ensure_on_workers

#: A line may stand in this share of a host's distinct documents ...
MAX_SHARE = 0.05
#: ... and always in this many, since fewer say little about a small host.
MAX_DOCUMENTS = 5
#: A document is depleted when less than this share of its words is left ...
MIN_SHARE_LEFT = 0.3
#: ... or fewer words than this.
MIN_WORDS = 10
#: Highest share (%) of words inside repeated five-word windows.
MAX_REPEATED_PERCENT = 20

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
#: Normalised lines ignore case and the values of digits.
_LINE_FOLD = LOWER.copy()
_LINE_FOLD[48:58] = 48

_SCAN_SCHEMA = (
    "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, whole long, key long, lines array<struct<line: long, words: long>>"
)


def _lines(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Byte range, row and word range of every line that has a word."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    ends = np.minimum(np.append(starts[1:], len(block.data)), len(block.data))
    # A line ends before its line feed; the last line of a text ends with the text.
    closed = (ends > starts) & (block.data[np.maximum(ends - 1, 0)] == 10 if len(block.data) else False)
    ends = ends - closed
    first, last = np.searchsorted(block.word_starts, starts), np.searchsorted(block.word_starts, ends)
    held = last > first
    rows = np.searchsorted(block.offsets, starts[held], side="right") - 1
    return starts[held], ends[held], rows, first[held], last[held]


def _later_equals(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _repeated_words(block: TextBlock, size: int = 5) -> np.ndarray:
    """Per text, the words inside word windows that occur twice or more in it."""
    first, rows = block.runs(size)
    if not len(first):
        return np.zeros(block.rows, dtype=np.int64)
    keys = mix(range_hashes(block.word_hashes(), first, first + size) + mix(rows.astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(block.rows, dtype=np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    hit = first[twice[at] == keys]
    edges = np.zeros(len(block.word_starts) + 1, dtype=np.int64)
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + size, -1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return sums[block.row_words[1:]] - sums[block.row_words[:-1]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            starts, ends, rows, first, last = _lines(block)
            row_keys = mix(rows.astype(np.uint64) + np.uint64(1))
            repeated = np.bincount(
                rows[_later_equals(block.byte_hashes(starts, ends) + row_keys)], minlength=block.rows
            )
            folded = block.word_hashes(_LINE_FOLD)
            whole = range_hashes(folded, block.row_words[:-1], block.row_words[1:])
            hashes = range_hashes(folded, first, last)
            # One entry for each distinct normalised line of a text, with the words of all its occurrences.
            order = np.lexsort((hashes, rows))
            hashes, rows, words = hashes[order], rows[order], (last - first)[order]
            fresh = np.ones(len(hashes), dtype=bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            at = np.flatnonzero(fresh)
            words = np.add.reduceat(words, at) if len(at) else words
            lines = pa.StructArray.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(words.astype(np.int64))], names=["line", "words"]
            )
            line_offsets = np.searchsorted(rows[at], np.arange(block.rows + 1)).astype(np.int32)
            part = batch.slice(block.first_row, block.rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array(np.diff(block.row_words).astype(np.int64)),
                    pa.array(block.counts_per_row(block.solid & ((block.data & 0xC0) != 0x80))),
                    pa.array(block.counts_per_row(_SYMBOLS[block.data])),
                    pa.array(repeated.astype(np.int64)),
                    pa.array(_repeated_words(block)),
                    pa.array(whole.view(np.int64)),
                    part.column(3),
                    pa.ListArray.from_arrays(pa.array(line_offsets), lines),
                ],
                names=[
                    "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "whole", "key", "lines",
                ],
            )


def judge_documents(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE
) -> DataFrame:
    """Judge every document by its own statistics and by the shared lines it loses.

    Takes ``doc_id``, ``text`` and ``source`` (the host). Returns one row per
    input row: ``doc_id``, the text statistics, ``base_failed``, ``kept``,
    ``words_removed``, ``removed_lines`` (hashes for :func:`keep_clean`) and
    ``key`` (a hash of source and text).

    A null or empty text has no words and fails. Documents with a null source
    form one host. Repeated rows are one document; rows that share only their
    id, or have none, are judged each by its own text.
    """
    ensure_on_workers(docs.sparkSession)
    narrow = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), "text",
        content_key("source", "text").alias("key"),
    )
    scanned = staged(narrow.mapInArrow(_scan, _SCAN_SCHEMA), "document-lines")
    lines = scanned.select("doc_id", "key", "host", "whole", F.inline("lines"))
    hosts = (
        scanned.where("n_words > 0")
        .groupBy("host")
        .agg((F.count_distinct("whole") * F.lit(max_share)).alias("limit"))
    )
    shared = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("whole").alias("documents"))
        .where(F.col("documents") > max_documents)
        .join(hosts, "host")
        .where(F.col("documents") > F.col("limit"))
        .select("host", "line")
    )
    removed = (
        lines.join(shared, ["host", "line"])
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.collect_set(F.struct("line", "words")).alias("removed"))
        .select(
            "_id",
            "_key",
            F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x.words).alias("words_removed"),
            F.col("removed.line").alias("removed_lines"),
        )
    )
    words_left = F.col("n_words") - F.col("words_removed")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        scanned.drop("lines", "whole", "host")
        .join(removed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
        .withColumn("words_removed", F.coalesce("words_removed", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (words_left >= MIN_WORDS)
            & (words_left >= MIN_SHARE_LEFT * F.col("n_words")),
        )
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "words_removed", "removed_lines", "key",
        )
    )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the second column (text) by the text without the lines hashed in the last column."""
    for batch in batches:
        texts, lists = batch.column(1).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
        for i, gone in enumerate(lists):
            if gone and texts[i]:
                parts = texts[i].split("\n")
                block = next(text_blocks(pa.array(["\n".join(parts)]), len(texts[i]) * 4 + 1))
                starts, _, _, first, last = _lines(block)
                hashes = range_hashes(block.word_hashes(_LINE_FOLD), first, last).view(np.int64)
                number = np.searchsorted(np.flatnonzero(block.data == 10), starts)
                drop = set(number[np.isin(hashes, gone)].tolist())
                texts[i] = "\n".join(x for k, x in enumerate(parts) if k not in drop)
        columns = [*batch.columns[:-1]]
        columns[1] = pa.array(texts, type=pa.string())
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])


def keep_clean(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """The documents that pass :func:`judge_documents`, without their shared lines.

    Keeps the columns of ``docs``; ``n_chars``, where present, follows the text.
    """
    verdicts = (
        judge_documents(docs, max_documents, max_share)
        .where("kept")
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.first("removed_lines", ignorenulls=True).alias("_removed"))
    )
    names = docs.columns
    ordered = ["doc_id", "text", *(c for c in names if c not in ("doc_id", "text"))]
    kept = docs.join(verdicts, same_row(docs, verdicts, "source", "text")).select(
        *[docs[c] for c in ordered], verdicts["_removed"]
    )
    schema = docs.select(*ordered).schema
    cleaned = kept.mapInArrow(_drop_lines, schema)
    if "n_chars" in names:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*names)
