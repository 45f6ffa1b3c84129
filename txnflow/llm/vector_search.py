"""Approximate nearest neighbours by inner product, over shifted Hilbert curves.

Each curve projects the vectors to a few axes, shifts them and orders them by
their place on a Hilbert curve. Spark deals every curve's order into key ranges.
A query visits the ranges around its own place on each curve; the rows found
there are ranked by exact inner product, and the results of all curves merge.

How wide a window must be depends on the data. The defaults reach a recall
above 0.9 among the 20 nearest even for vectors spread evenly over a
64-dimensional sphere, where no order keeps neighbours close; there, windows
cover most of the table. Clustered vectors do with far smaller windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.hilbert import hilbert_positions
from txnflow.llm.text_blocks import mix
from txnflow.session import ensure_on_workers

CURVES = 12
#: Share of each curve's order that a query visits, at least.
WINDOW = 0.12
#: Rows of a key range, and queries that one task compares with it.
RANGE_ROWS = 4_096
TASK_QUERIES = 4_096
#: A curve has so many ranges at most; beyond, the rows of a range are split, which bounds the list of range borders.
MAX_RANGES = 1_024

_AXES = 6
_BITS = 7
_TIE_BITS = 20


def _projection(curve: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and shift of a curve. Curves take different axes of one rotation while it has any left."""
    axes = min(_AXES, dimensions)
    per_rotation = max(1, dimensions // axes)
    rotation = np.random.default_rng(curve // per_rotation).normal(size=(dimensions, dimensions))
    start = curve % per_rotation * axes
    shift = np.random.default_rng(1_000 + curve).random(axes)
    return np.linalg.qr(rotation)[0][:, start : start + axes], shift


def _curve_keys(ids: np.ndarray, points: np.ndarray, curve: int, spread: float) -> np.ndarray:
    """Keys in curve order; rows in one cell are told apart by a hash of their id."""
    axes, shift = _projection(curve, points.shape[1])
    # Four standard deviations to either side fill half the grid, the shift moves them within it.
    placed = np.clip((points @ axes) / (8 * spread) + 0.5, 0, 1) / 2 + shift / 2
    cells = np.minimum((placed * (1 << _BITS)).astype(np.int64), (1 << _BITS) - 1)
    ties = (mix(ids.astype(np.uint64)) >> np.uint64(64 - _TIE_BITS)).astype(np.int64)
    return (hilbert_positions(cells, _BITS) << _TIE_BITS) | ties


def _lifted(vectors: np.ndarray, longest: float, as_query: bool) -> np.ndarray:
    """Points whose distance falls as the inner product grows: one more coordinate evens out the lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    if as_query:
        return np.column_stack([vectors * (longest / lengths)[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - lengths**2, 0))])


def _matrix(vectors: pa.ListArray, rows: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    parts = vectors.flatten().to_numpy(zero_copy_only=False)
    return parts.reshape(rows, len(parts) // max(rows, 1)).astype(np.float64)


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1), batch.num_rows)


def _keys(batches: Iterator[pa.RecordBatch], longest: float, spread: float, curves: int):
    for batch in batches:
        if batch.num_rows:
            ids, vectors = _read(batch)
            points = _lifted(vectors, longest, False)
            for curve in range(curves):
                keys = _curve_keys(ids, points, curve, spread)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), curve, np.int32)), pa.array(keys)], names=["curve", "key"]
                )


def _least_scores(scores: np.ndarray, count: int) -> np.ndarray:
    """A score for each query (row) that at least ``count`` of its scores reach, and few others."""
    blocks = 4 * count
    if scores.shape[1] <= blocks:
        return np.full(len(scores), -np.inf)
    # The best scores of so many blocks belong to different rows, so the last place among them is no better than among all.
    even = scores[:, : scores.shape[1] // blocks * blocks].reshape(len(scores), -1, blocks)
    best = np.fmax.reduce(even, axis=1)
    return -np.partition(-best, count - 1, axis=1)[:, count - 1]


def _nearest(group: pa.Table, count: int) -> pa.Table:
    """For each query of one key range, its nearest rows there."""
    is_query = group["is_query"].to_numpy()
    queries, rows = group.filter(pa.array(is_query)), group.filter(pa.array(~is_query)).sort_by("vec_id")
    ids, asking = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    matrix, aims = (_matrix(x["vector"].combine_chunks(), len(x)) for x in (rows, queries))
    largest = np.abs(matrix).max(initial=0)
    found_ids, found_scores = [], []
    for start in range(0, len(queries) if len(rows) else 0, 512):
        asked, own = aims[start : start + 512], asking[start : start + 512]
        scores = asked @ matrix.T
        # A query is no neighbour of itself.
        first, behind = (np.searchsorted(ids, own, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < behind):
            scores[i, first[i] : behind[i]] = -np.inf
        # The last bits of a matrix product depend on its shape, so rows near the limit stay in and ...
        least = _least_scores(scores, count) - 1e-12 * np.abs(asked).sum(axis=1) * largest
        least = np.maximum(least, np.finfo(np.float64).min)
        for vector, reached, limit in zip(asked, scores, least):
            at = np.flatnonzero(reached >= limit)
            # ... scores are computed again in an order that is the same wherever two vectors meet.
            exact = (matrix[at] * vector).sum(axis=1)
            # Rows are sorted by id, so a stable order gives ties to the smaller id.
            best = np.argsort(-exact, kind="stable")[:count]
            found_ids.append(ids[at[best]])
            found_scores.append(exact[best])
    found = [len(x) for x in found_ids]
    return pa.table(
        {
            "query_id": np.repeat(asking[: len(found)], found),
            "vec_id": np.concatenate([ids[:0], *found_ids]),
            "score": np.concatenate([matrix[:0].ravel(), *found_scores]),
        }
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    count: int = 20,
    curves: int = CURVES,
    window: float = WINDOW,
) -> DataFrame:
    """The ``count`` nearest other rows of every row for which ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product of the original vectors in
    double precision; equal scores go to the smaller vec_id.

    Rows take no part if their vector is null, zero, holds a null or non-finite
    component, or has another length than most. Null ids take no part either.
    Repeated ids count once in a result. With fewer candidates than ``count``,
    all of them are returned.
    """
    spark = vectors.sparkSession
    ensure_on_workers(spark)
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    valid = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query"), squares.alias("squares")
    ).where(F.col("vec_id").isNotNull() & finite & (squares > 0))
    lengths = valid.groupBy(F.size("vector").alias("dimensions")).agg(
        F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max("squares").alias("longest")
    )
    facts = lengths.orderBy(F.desc("rows"), "dimensions").first()
    dimensions, rows, queries, longest = facts or (0, 0, 0, 0)
    valid, longest = valid.where(F.size("vector") == dimensions), math.sqrt(longest)
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    spread = longest / math.sqrt(dimensions)
    ranges = min(math.ceil(rows / RANGE_ROWS), MAX_RANGES)
    # A query meets every part of the ranges that it visits.
    parts = math.ceil(rows / ranges / RANGE_ROWS)
    reach = math.ceil(window * ranges / 2)
    slices = math.ceil(queries * min(1.0, (2 * reach + 1) / ranges) / TASK_QUERIES)

    read = partial(_keys, longest=longest, spread=spread, curves=curves)
    bounds: dict[int, np.ndarray] = {}
    if ranges > 1:
        cuts = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges)
        keys = valid.select("vec_id", "vector").mapInArrow(read, "curve int, key long")
        bounds = {r[0]: np.array(r[1]) for r in keys.groupBy("curve").agg(cuts).collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each row to its range on each curve, and each query to all ranges near its own place."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, plain = _read(batch)
            asks = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            points, aims = _lifted(plain, longest, False), _lifted(plain[asks], longest, True)
            for curve in range(curves):
                cut = bounds.get(curve, np.zeros(0, dtype=np.int64))
                at = np.searchsorted(cut, _curve_keys(ids, points, curve, spread))
                near = np.searchsorted(cut, _curve_keys(ids[asks], aims, curve, spread))
                # Windows keep their width at the ends of the order.
                first = np.clip(near - reach, 0, max(0, ranges - 2 * reach - 1))
                visited = min(2 * reach + 1, ranges)
                own_part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
                visits = (first[:, None] + np.arange(visited)).ravel()
                for flag, who, where, part in (
                    (
                        False,
                        np.repeat(np.arange(len(ids)), slices),
                        np.repeat(at * parts + own_part, slices),
                        np.tile(np.arange(slices), len(ids)),
                    ),
                    (
                        True,
                        np.repeat(asks, visited * parts),
                        (visits[:, None] * parts + np.arange(parts)).ravel(),
                        np.repeat(mix(ids[asks].astype(np.uint64)) % np.uint64(slices), visited * parts),
                    ),
                ):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(who), curve, np.int32)),
                            pa.array(where.astype(np.int32)),
                            pa.array(part.astype(np.int32)),
                            pa.array(np.full(len(who), flag)),
                            pa.array(ids[who]),
                            batch.column(1).take(pa.array(who)),
                        ],
                        names=["curve", "range", "slice", "is_query", "vec_id", "vector"],
                    )

    def search(group: pa.Table) -> pa.Table:
        return _nearest(group, count)

    kind = valid.schema["vector"].dataType.simpleString()
    dealt = valid.select("vec_id", "vector", "is_query").mapInArrow(
        deal, f"curve int, range int, slice int, is_query boolean, vec_id long, vector {kind}"
    )
    found = dealt.groupBy("curve", "range", "slice").applyInArrow(search, "query_id long, vec_id long, score double")
    # Dealt out ahead of the ranking, so that Spark does not sort in the tasks that search, too.
    found = found.withColumn("distance", -F.col("score")).repartition("query_id")
    best_first = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    best = found.withColumn("rank", F.dense_rank().over(best_first)).where(F.col("rank") <= count)
    # Several curves may have found the same neighbour. Its rows follow each other and share a rank; the first one stays.
    best = best.withColumn("before", F.lag("rank", 1, 0).over(best_first)).where("rank != before")
    return best.select("query_id", "rank", "vec_id", "score")
