"""Ranked lexical search with an index stratified by document length.

The score of a document depends on how often it holds each term and on its
normaliser ``m``, which grows with its length. Documents of equal ``m`` form a
stratum, where the weight of an occurrence count is the same for all, so it is
computed once. Spark sorts the index by stratum and splits it. Each task bounds
what a stratum can score for an item by the greatest counts there, visits the
strata in the order of their bounds, and skips those that cannot reach the
item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.staging import staged
from txnflow.llm.text_blocks import TextBlock, text_blocks
from txnflow.session import ensure_on_workers

#: Items are ranked in blocks of about so many, or of so much text.
BLOCK_ITEMS = 256
BLOCK_CHARS = 200_000
#: The index leaves out terms that no item has, if the items have at most so many (16 MB of hashes).
MAX_LISTED_TERMS = 2_000_000
#: Cells of a task's table of terms and documents.
TABLE_CELLS = 4_000_000

#: Letters and digits in lower case, all other ASCII characters as spaces; bytes above ASCII stay.
_FOLD = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], dtype=np.uint8)
_FOLD[65:91] += 32


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, term hashes, where each row's terms start) for portions of the texts."""
    for raw in text_blocks(texts):
        block = TextBlock(_FOLD[raw.data], raw.offsets, raw.first_row)
        yield block.first_row, block.word_hashes().view(np.int64), block.row_words


def _index(docs: DataFrame, listed: np.ndarray | None) -> DataFrame:
    """(doc_id, size, terms, counts): how often each document holds each term, of those ``listed``."""
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, starts in _terms(batch.column(1)):
                size = np.diff(starts)
                rows = np.repeat(np.arange(len(size)), size)
                if shared.value is not None:
                    at = np.minimum(np.searchsorted(shared.value, terms), len(shared.value) - 1)
                    known = shared.value[at] == terms
                    rows, terms = rows[known], terms[known]
                order = np.lexsort((terms, rows))
                rows, terms = rows[order], terms[order]
                fresh = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[: len(rows)])
                counts = np.diff(np.append(fresh, len(rows)))
                ends = pa.array(np.searchsorted(rows[fresh], np.arange(len(size) + 1)).astype(np.int32))
                columns = [
                    batch.column(0).slice(first, len(size)),
                    pa.array(size),
                    pa.ListArray.from_arrays(ends, pa.array(terms[fresh])),
                    pa.ListArray.from_arrays(ends, pa.array(counts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "terms", "counts"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(index, "doc_id long, size long, terms array<long>, counts array<long>")
        .where("size > 0")
    )


class _BestDocuments:
    """The highest-scoring documents of every item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, count: int):
        self.count = count
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items
        #: A document must score at least this much to be taken.
        self.least = np.ones(items)

    def take(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids)
        best = np.lexsort((ids, -scores))[: self.count]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.count:
            self.least[item] = scores[best[-1]]


def _search_segment(
    best: _BestDocuments, weights: np.ndarray, terms: np.ndarray, docs: list[tuple[np.ndarray, ...]], norms: np.ndarray, ids: np.ndarray
) -> None:
    """Rank documents sorted by normaliser. ``weights`` has a row per item and a column per term in ``terms``."""
    table = np.zeros((len(terms), len(ids)))
    owner = np.repeat(np.arange(len(ids)), [len(held) for held, _ in docs])
    held, counts = (np.concatenate([d[i] for d in docs]) for i in range(2))
    at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
    known = terms[at] == held
    at, owner, counts = at[known], owner[known], counts[known]
    # One impact for each occurrence count within a stratum.
    kinds, kind = np.unique(np.column_stack([norms[owner], counts]), axis=0, return_inverse=True)
    impacts = 10**9 * kinds[:, 1] // (1000 * kinds[:, 1] + 12 * kinds[:, 0])
    table[at, owner] = impacts[kind.ravel()]
    starts = np.flatnonzero(np.append(True, norms[1:] != norms[:-1]))
    ends = np.append(starts[1:], len(ids))
    # All products and sums are whole numbers below 2 ** 53, so floating point keeps them exact.
    bounds = weights @ np.maximum.reduceat(table, starts, axis=1)
    for stratum in np.argsort(-bounds.max(axis=0), kind="stable"):
        items = np.flatnonzero(bounds[:, stratum] >= best.least)
        if not len(items):
            continue
        part = slice(starts[stratum], ends[stratum])
        scores = weights[items] @ table[:, part]
        for item, own in zip(items.tolist(), scores):
            enough = np.flatnonzero(own >= best.least[item])
            if len(enough):
                best.take(item, own[enough].astype(np.int64), ids[part][enough])


def _ranked_block(index: DataFrame, frequencies: DataFrame, items: pa.Table, documents: int, length: int, count: int) -> DataFrame:
    """The best documents of a block of items: (item, doc_id, score)."""
    spark = index.sparkSession
    owners, found = [], []
    for first, terms, starts in _terms(items.column("text")):
        owners.append(first + np.repeat(np.arange(len(starts) - 1), np.diff(starts)))
        found.append(terms)
    terms, at = np.unique(np.concatenate(found), return_inverse=True)
    asked = spark.createDataFrame(pa.table({"term": pa.array(terms)}))
    held = {r["term"]: r["docs"] for r in frequencies.join(F.broadcast(asked), "term").collect()}
    value = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in terms.tolist()])
    weights = np.zeros((items.num_rows, len(terms)))
    np.add.at(weights, (np.concatenate(owners), at), value[at])
    shared = spark.sparkContext.broadcast((terms, weights))
    segment = max(1, TABLE_CELLS // len(terms))
    missing_id = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = shared.value
        best = _BestDocuments(len(weights), count)
        for batch in batches:
            ids = batch.column(0).fill_null(missing_id).to_numpy(zero_copy_only=False)
            norms = batch.column(1).to_numpy(zero_copy_only=False)
            lists = [batch.column(i) for i in (2, 3)]
            for start in range(0, len(ids), segment):
                docs = [
                    tuple(column[i].values.to_numpy(zero_copy_only=False) for column in lists)
                    for i in range(start, min(start + segment, len(ids)))
                ]
                part = slice(start, start + segment)
                _search_segment(best, weights, terms, docs, norms[part], ids[part])
        sizes = [len(x) for x in best.ids]
        found = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(sizes)), sizes)),
                pa.array(found, mask=found == missing_id),
                pa.array(np.concatenate(best.scores)),
            ],
            names=["item", "doc_id", "score"],
        )

    # Documents of a stratum lie together; a large stratum is split over several tasks.
    norm = F.expr(f"75 + (25 * size * {documents}L) div {length}L")
    sorted_index = index.select("doc_id", norm.alias("norm"), "terms", "counts").where("size(terms) > 0")
    spread = F.xxhash64("doc_id", "counts")
    return (
        sorted_index.withColumn("spread", spread)
        .repartitionByRange("norm", "spread")
        .sortWithinPartitions("norm")
        .drop("spread")
        .mapInArrow(search, "item long, doc_id long, score long")
    )


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents that score highest for every item.

    Takes ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of
    ``items``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``,
    a whole number above 0; equal scores go to the smaller ``doc_id``.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII;
    A-Z count as a-z. Null and empty texts have none, and documents without
    terms don't count in any statistic. Repeated documents are ranked one by
    one, those without an id behind others of equal score. Rows that repeat an
    item give one result; an item_id with several texts gives one for each.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    asked = staged(items.select("item_id", "text").where("text is not null").distinct(), "search-items")
    sizes = asked.agg(F.count("*"), F.sum(F.char_length("text"))).first()
    blocks = max(math.ceil(sizes[0] / BLOCK_ITEMS), math.ceil((sizes[1] or 0) / BLOCK_CHARS))
    id_type = items.schema["item_id"].dataType.simpleString()
    nothing = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, terms, _ in _terms(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(terms))], names=["term"])

    terms = staged(asked.select("text").mapInArrow(hashes, "term long").distinct(), "search-terms")
    distinct = terms.count()
    if not distinct:
        return nothing
    listed = np.sort(terms.toArrow().column(0).to_numpy()) if distinct <= MAX_LISTED_TERMS else None
    index = staged(_index(docs, listed), "search-index")
    totals = index.agg(F.count("*"), F.sum("size")).first()
    if not totals[0]:
        return nothing
    frequencies = staged(index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs")), "term-documents")
    result = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows or not any(len(found) for _, found, _ in _terms(own.column("text"))):
            continue
        found = _ranked_block(index, frequencies, own, totals[0], totals[1], count)
        names = spark.createDataFrame(
            own.select(["item_id"]).append_column("item", pa.array(np.arange(own.num_rows)))
        )
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = ranked if result is None else result.unionByName(ranked)
    return nothing if result is None else result
