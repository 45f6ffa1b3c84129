"""Removal of passages that repeat across documents, by sliding spans of sentences.

From every sentence of every text starts one span: several consecutive
sentences with enough words to make a chance repeat unlikely. Spans are hashed
and joined over the whole corpus. The first place of a span keeps it; sentences
covered by any later place are removed.

Sentences end at the marks of many scripts and at line breaks. In scripts without
spaces every character counts as a word. A sentence over twelve words is cut where
a word's hash is the lowest among its neighbours, so it counts as several, and
copies of it are cut alike even where they start at different words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.row_keys import content_key, same_row
from txnflow.llm.staging import staged
from txnflow.llm.text_blocks import LOWER, TextBlock, range_hashes, text_blocks
from txnflow.session import ensure_on_workers

#: A span has at least this many sentences ...
SPAN_SENTENCES = 2
#: ... and at least this many words.
SPAN_WORDS = 20
LONG_SENTENCE = 12
#: Among so many neighbouring words of a long sentence, the one of lowest hash opens a new part.
CUT_WINDOW = 8
#: A part without such a word, as in one word said many times, has this many.
LONGEST_PART = 24

_END_MARKS = np.array([int.from_bytes(mark.encode(), "big") for mark in ".!?؟۔।。！？．"], dtype=np.uint32)


def _split_unspaced(block: TextBlock) -> None:
    """Make every character of a script without spaces a word of its own."""
    data = block.data
    following = np.append(data[1:], np.uint8(0))[: len(data)]
    # Chinese and Japanese, Thai and Lao, Burmese and Khmer, full-width forms; then rare Chinese characters.
    three = ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (following >= 0xB8) & (following <= 0xBB))
    three |= (data == 0xE1) & np.isin(following, (0x80, 0x81, 0x82, 0x9E, 0x9F)) | (data == 0xEF) & np.isin(following, (0xBC, 0xBD))
    four = (data == 0xF0) & (following >= 0xA0)
    starts = np.flatnonzero(three | four)
    if not len(starts):
        return
    ends = starts + np.where(four[starts], 4, 3)
    solid = np.append(block.solid, False)
    block.word_starts = np.unique(np.concatenate([block.word_starts, starts, ends[solid[ends]]]))
    block.word_ends = np.unique(np.concatenate([block.word_ends, ends, starts[solid[starts - 1]]]))
    block.row_words = np.searchsorted(block.word_starts, block.offsets)


def _ends_sentence(block: TextBlock) -> np.ndarray:
    """Whether a word's last character is an end mark."""
    last = [np.where(block.word_ends > i, block.data[block.word_ends - 1 - i], 0).astype(np.uint32) for i in range(3)]
    sums = np.zeros(len(block.word_ends), dtype=np.uint32)
    found = np.zeros(len(block.word_ends), dtype=bool)
    for i, byte in enumerate(last):
        sums |= byte << np.uint32(8 * i)
        found |= np.isin(sums, _END_MARKS[(_END_MARKS >> np.uint32(8 * i) > 0) & (_END_MARKS >> np.uint32(8 * i) < 256)])
    return found


def _lowest_among_neighbours(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words that have the lowest hash in some window of their text; every window has one, unless words repeat."""
    chosen = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= CUT_WINDOW:
        lowest = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WINDOW).argmin(axis=1) + np.arange(len(hashes) - CUT_WINDOW + 1)
        chosen[lowest[rows[: len(lowest)] == rows[CUT_WINDOW - 1 :]]] = True
        chosen[1:] &= hashes[1:] != hashes[:-1]
    return chosen


def _sentences(block: TextBlock, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every sentence (with the word count appended), and the first sentence of each row."""
    words = len(block.word_starts)
    opens = np.zeros(words + 1, dtype=bool)
    opens[block.row_words] = True
    opens[1:] |= _ends_sentence(block)
    opens[np.searchsorted(block.word_starts, np.flatnonzero(block.data == 10))] = True
    first = np.flatnonzero(opens[:words])
    lengths = np.diff(np.append(first, words))
    opens[:words] |= np.repeat(lengths > LONG_SENTENCE, lengths) & _lowest_among_neighbours(hashes, block.word_rows())
    first = np.flatnonzero(opens[:words])
    place = np.arange(words) - np.repeat(first, np.diff(np.append(first, words)))
    first = np.flatnonzero(place % LONGEST_PART == 0)
    return np.append(first, words), np.searchsorted(first, block.row_words)


def _span_ends(first: np.ndarray) -> np.ndarray:
    """The sentence after the shortest long-enough span from each sentence (perhaps beyond its text)."""
    return np.maximum(np.arange(len(first) - 1) + SPAN_SENTENCES, np.searchsorted(first, first[:-1] + SPAN_WORDS))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(span, doc_id, key, place): the hash of the span from every sentence that has one."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            _split_unspaced(block)
            words = block.word_hashes(LOWER)
            first, row_sentences = _sentences(block, words)
            rows = np.repeat(np.arange(block.rows), np.diff(row_sentences))
            end = _span_ends(first)
            at = np.flatnonzero(end <= row_sentences[rows + 1])
            if len(at):
                hashes = range_hashes(words, first[at], first[end[at]])
                part = batch.slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        part.column(0).take(pa.array(rows[at])),
                        part.column(2).take(pa.array(rows[at])),
                        pa.array((at - row_sentences[rows[at]]).astype(np.int32)),
                    ],
                    names=["span", "doc_id", "key", "place"],
                )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, places) to the text without the spans from there, and the sentences and words removed."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        gone_sentences, gone_words = [0] * len(texts), [0] * len(texts)
        for i, places in enumerate(batch.column(2).to_pylist()):
            if not places or not texts[i]:
                continue
            block = next(text_blocks(pa.array([texts[i]]), 1 << 62))
            _split_unspaced(block)
            first, _ = _sentences(block, block.word_hashes(LOWER))
            edges = np.zeros(len(first), dtype=np.int64)
            np.add.at(edges, places, 1)
            np.add.at(edges, _span_ends(first)[places], -1)
            gone = np.cumsum(edges)[:-1] > 0
            # A removed sentence takes the white space after it along.
            starts = np.append(block.word_starts, len(block.data))[first]
            starts[0] = 0
            raw = block.data.tobytes()
            kept = np.flatnonzero(~gone)
            texts[i] = b"".join(raw[starts[k] : starts[k + 1]] for k in kept.tolist()).decode("utf-8")
            gone_sentences[i], gone_words[i] = int(gone.sum()), int(np.diff(first)[gone].sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(gone_sentences, pa.int64()), pa.array(gone_words, pa.int64())],
            names=["doc_id", "text", "sentences_removed", "words_removed"],
        )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Every document's text without the sentences of repeated spans.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, the remaining ``text``, ``sentences_removed`` and
    ``words_removed``. The first place of a span is the one with the smallest
    (doc_id, position).

    Null texts stay null and empty ones empty. Texts shorter than a span are
    never changed. Repeated rows (equal doc_id and text) count as one document
    and are treated alike; a doc_id with several texts stands for several
    documents. Rows without doc_id stay as they are.
    """
    ensure_on_workers(docs.sparkSession)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = staged(
        narrow.where("doc_id is not null")
        .select("doc_id", "text", content_key("text").alias("key"))
        .mapInArrow(_spans, "span long, doc_id long, key long, place int"),
        "sentence-spans",
    )
    # Most spans occur once; their places never travel beyond this count.
    repeated = spans.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span")
    places = staged(spans.join(repeated, "span"), "repeated-spans")
    where = F.struct("doc_id", "key", "place")
    first = places.groupBy("span").agg(F.min(where).alias("first"))
    later = (
        places.join(first, "span")
        .where(where != F.col("first"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.collect_set("place").alias("places"))
    )
    return (
        narrow.join(later, same_row(narrow, later, "text"), "left")
        .select("doc_id", "text", "places")
        .mapInArrow(_cut, "doc_id long, text string, sentences_removed long, words_removed long")
    )
