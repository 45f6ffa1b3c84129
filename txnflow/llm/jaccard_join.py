"""Exact Jaccard similarity join of documents on word n-grams, with a count-vector R-tree.

The distinct word runs of a document are its set. Two documents link when
their sets overlap by at least a given share of their union; linked documents
form components. No link between different sets is lost:

1. Documents with equal sets become one node.
2. Sets that link differ in at most ``d`` elements, with ``d`` bounded by their
   sizes. Dealing the elements into more than ``d`` groups leaves some group
   equal in both, so only nodes that share a hashed group can link. A few groups
   more than needed are made, so that linked sets share several, and each node
   can do without its most common ones, which come from widespread passages.
   The tokens also fall into groups whose counts form a vector; the summed
   minima of two vectors bound their sets' overlap, which drops most nodes that
   share no more than a passage.
3. Connected candidates are indexed as points by such counts and packed into
   leaves by size. Each leaf is one task's work: the same bound on single points
   drops pairs, the rest are verified by exact overlap, and only links that
   connect something new leave the task. A few representatives visit all leaves
   of their size, so that the copies of one page come together in one round.
4. What that left apart is packed anew, each large class for itself, and leaves
   are compared pairwise, but never two of the same class. Leaves have bounding
   boxes: the summed minima of two boxes' upper corners bound the overlap of any
   two sets in them, which drops pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.row_keys import content_key, same_row
from txnflow.llm.staging import staged
from txnflow.llm.text_blocks import mix, shingles, text_blocks
from txnflow.session import ensure_on_workers
from txnflow.streaming.runner import with_conf

#: Coordinates of a point in the tree.
GROUPS = 32
#: The finer vector that screens candidates has at least so many coordinates, and one for every 4 to 8 elements.
FINE_GROUPS = 128
#: Candidates that share one hashed group are screened pair by pair up to this number, else all count as connected.
SCREENED_NODES = 256
#: Keys are matched in so many portions, one after the other, so that their shuffle takes only a part of its disk at a time.
KEY_PORTIONS = 3
#: Rows that one call screens, on average, and the counts it holds at once.
SCREENED_ROWS = 20_000
SCREENED_COUNTS = 1 << 24
#: A leaf holds points until their sets and a fixed charge per point reach this many elements.
LEAF_ELEMENTS = 2_000_000
POINT_CHARGE = 4_000

_NAMED_SCHEMA = (
    "doc_id long, n_shingles long, node long, fine binary, shared_even long, shared_odd long, key long"
)
_POINT_SCHEMA = "node long, part long, leaf string, size long, counts array<int>, elements binary"
#: The leaf of a candidate group that needs no other.
_ONLY_LEAF = "all"


def _set_key(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set (0 for an empty one)."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes), np.uint64(0))


def _group_counts(hashes: np.ndarray, offsets: np.ndarray, groups: int) -> np.ndarray:
    """How many elements of each set fall into each of ``groups`` (a power of two)."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = rows * groups + (hashes & np.uint64(groups - 1)).astype(np.int64)
    return np.bincount(places, minlength=(len(offsets) - 1) * groups).reshape(-1, groups)


def _fine_counts(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Group counts of each set in one byte each; longer sets have more groups, always a power of two."""
    sizes = np.diff(offsets)
    widths = 1 << np.floor(np.log2(np.maximum(sizes // 4, FINE_GROUPS))).astype(np.int64)
    starts = np.append(0, np.cumsum(widths))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = starts[rows] + (hashes & (widths[rows] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(places, minlength=starts[-1]), 255).astype(np.uint8).tobytes()
    return [counts[a:b] for a, b in zip(starts[:-1], starts[1:])]


def _name_sets(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, offsets = shingles(block, size)
            sizes = np.diff(offsets)
            bands = _bands(np.maximum(sizes, 1), threshold)
            own, following = (_dealing(bands + up, threshold)[1] for up in (0, 1))
            even = bands % 2 == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first_row, block.rows),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(_set_key(hashes, offsets).view(np.int64)),
                    pa.array(_fine_counts(hashes, offsets), pa.binary()),
                    pa.array(np.where(even, own, following)),
                    pa.array(np.where(even, following, own)),
                    batch.column(2).slice(block.first_row, block.rows),
                ],
                names=["doc_id", "n_shingles", "node", "fine", "shared_even", "shared_odd", "key"],
            )


def _bands(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Size class of each set: linked sets lie in the same or in neighbouring classes."""
    return np.floor(np.log(sizes) / -math.log(threshold) + 1e-9).astype(np.int64)


def _dealing(bands: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size class: its number of groups, how many of them linked sets share at least, and the room for empty ones."""
    largest = np.floor(threshold ** -(bands + 1.0) + 1e-6)
    differ = np.floor((1 - threshold) / (1 + threshold) * 2 * largest + 1e-6)
    shared = 1 + np.ceil(differ / 12)
    # Room for a few groups that are empty in both sets and so prove nothing.
    spare = np.ceil(differ / 64) + 1
    return tuple(x.astype(np.int64) for x in (differ + shared + spare, shared, spare))


def _group_keys(
    hashes: np.ndarray, offsets: np.ndarray, threshold: float, up: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashed element groups of each set for its own (0) or the next (1) size class, with their rows.

    The lowest bit of a key tells whether its class is odd.
    """
    sizes = np.diff(offsets)
    held = np.flatnonzero(sizes)
    bands = _bands(sizes[held], threshold) + up
    groups, spare_of = np.zeros((2, len(sizes)), dtype=np.int64)
    groups[held], _, spare_of[held] = _dealing(bands, threshold)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    # Sorted hashes are dealt by value, so that the elements of a group are neighbours.
    group = ((hashes >> np.uint64(32)) * groups[rows].astype(np.uint64)) >> np.uint64(32)
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (group[1:] != group[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(fresh)
    sums = np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), at) if len(at) else hashes[:0]
    band_of = np.zeros(len(sizes), dtype=np.uint64)
    band_of[held] = (bands + 1).astype(np.uint64)
    keys = mix(sums + mix((band_of[rows[at]] << np.uint64(40)) + group[at]))
    # A set with more empty groups than there is room for names them too.
    filled = np.bincount(rows[at], minlength=len(sizes))
    named = np.where(groups - filled > spare_of, groups, 0)
    begins = np.cumsum(named) - named
    empty = np.ones(named.sum(), dtype=bool)
    met = at[named[rows[at]] > 0]
    empty[begins[rows[met]] + group[met].astype(np.int64)] = False
    places = np.flatnonzero(empty)
    extra_rows = np.repeat(np.arange(len(sizes)), named)[places]
    extra = (band_of[extra_rows] << np.uint64(40)) + (places - begins[extra_rows]).astype(np.uint64)
    keys = np.concatenate([keys, mix(extra + np.uint64(1 << 60))])
    rows = np.concatenate([rows[at], extra_rows])
    odd = (band_of[rows] - np.uint64(1)) & np.uint64(1)
    return keys & ~np.uint64(1) | odd, rows


def _emit_keys(batches: Iterator[pa.RecordBatch], size: int, threshold: float, portion: int) -> Iterator[pa.RecordBatch]:
    """(key, node) rows of one portion of the keys; a set that this task has met before adds none."""
    known: set[int] = set()
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            hashes, offsets = shingles(block, size)
            nodes = _set_key(hashes, offsets)
            fresh = np.array([not (x in known or known.add(x)) for x in nodes.tolist()], dtype=bool)
            for up in (0, 1):
                keys, rows = _group_keys(hashes, offsets, threshold, up)
                # The lowest bit tells the size class.
                keep = fresh[rows] & ((keys >> np.uint64(1)) % np.uint64(KEY_PORTIONS) == portion)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[keep].view(np.int64)), pa.array(nodes[rows[keep]].view(np.int64))],
                    names=["key", "node"],
                )


def _points(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(node, part, leaf, text) to points with their elements; repeated rows in a task give one point."""
    known: set[int] = set()
    for batch in batches:
        fresh = [not (x in known or known.add(x)) for x in batch.column(0).to_pylist()]
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        for block in text_blocks(batch.column(3)):
            hashes, offsets = shingles(block, size)
            counts = _group_counts(hashes, offsets, GROUPS).astype(np.int32).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i).slice(block.first_row, block.rows) for i in range(3)),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(block.rows + 1, dtype=np.int32) * GROUPS, pa.array(counts)),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary()),
                ],
                names=["node", "part", "leaf", "size", "counts", "elements"],
            )


def _labels(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches, given which pairs of rows link."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(linked)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _folded(fine: list[bytes], width: int) -> np.ndarray:
    """Count vectors as rows of ``width`` groups; wider ones are added up."""
    counts = np.empty((len(fine), width), dtype=np.uint16)
    lengths = np.array([len(x) for x in fine])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        rows = np.frombuffer(b"".join(fine[i] for i in at), dtype=np.uint8)
        counts[at] = rows.reshape(len(at), -1, width).sum(axis=1, dtype=np.uint16)
    return counts


def _screen(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the nodes of each key whose counts allow a link."""
    members = members.sort_values("key", kind="stable")
    keys, nodes, sizes, fine = (members[c].to_numpy() for c in ("key", "node", "size", "fine"))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(starts, len(keys)))
    widths = np.minimum.reduceat([len(x) for x in fine], starts)
    # A count at its ceiling says nothing about what lies above it.
    unknown = np.array([b"\xff" in x for x in fine])
    left, right = [nodes[:0]], [nodes[:0]]

    def possible(a: np.ndarray, b: np.ndarray, bound: np.ndarray) -> np.ndarray:
        return (100 * bound >= percent * (sizes[a] + sizes[b] - bound)) | unknown[a] | unknown[b]

    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        portion = np.cumsum(counts[chosen]) * width // SCREENED_COUNTS
        for part in np.split(chosen, np.flatnonzero(np.diff(portion)) + 1):
            at = np.concatenate([np.arange(starts[k], starts[k] + counts[k]) for k in part])
            vectors = _folded([fine[i] for i in at], int(width))
            begins = np.cumsum(counts[part]) - counts[part]
            two = begins[counts[part] == 2]
            bound = np.minimum(vectors[two], vectors[two + 1]).sum(axis=1, dtype=np.int64)
            fits = possible(at[two], at[two + 1], bound)
            left.append(nodes[at[two[fits]]])
            right.append(nodes[at[two[fits] + 1]])
            for begin, count in zip(begins[counts[part] > 2], counts[part][counts[part] > 2]):
                rows, own = at[begin : begin + count], vectors[begin : begin + count]
                bound = np.stack([np.minimum(own, row).sum(axis=1, dtype=np.int64) for row in own])
                label = _labels(possible(rows[:, None], rows[None, :], bound))
                moved = np.flatnonzero(label != np.arange(count))
                left.append(nodes[rows[label[moved]]])
                right.append(nodes[rows[moved]])
    return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact overlap of each pair of sets, by products of membership columns."""
    elements = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    column = np.cumsum(np.append(0, elements[1:] != elements[:-1])) if len(elements) else owners
    shared = np.bincount(column)[column] > 1
    column, owners = column[shared], owners[shared]
    found = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        if b > a:
            member = np.zeros((len(sets), step), dtype=np.float32)
            member[owners[a:b], column[a:b] - low] = 1
            found += member @ member.T
    return np.rint(found).astype(np.int64)


def _verify(points: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of one pair of leaves, as one row for each point that has a smaller linked point."""
    nodes, sizes = points["node"].to_numpy(), points["size"].to_numpy()
    counts = np.stack(points["counts"].to_numpy())
    totals = sizes[:, None] + sizes[None, :]
    bound = np.zeros(totals.shape, dtype=np.int64)
    for i in range(GROUPS):
        bound += np.minimum(counts[:, i, None], counts[None, :, i])
    possible = 100 * bound >= percent * (totals - bound)
    np.fill_diagonal(possible, False)
    alive = np.flatnonzero(possible.any(axis=1))
    if not len(alive):
        return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
    overlap = _overlaps([np.frombuffer(x, dtype=np.uint64) for x in points["elements"].iloc[alive]])
    linked = 100 * overlap >= percent * (totals[np.ix_(alive, alive)] - overlap)
    label = _labels(linked)
    at = np.flatnonzero(label != np.arange(len(alive)))
    return pd.DataFrame({"a": nodes[alive[at]], "b": nodes[alive[label[at]]]})


def _leaf_pairs(points: DataFrame, percent: int) -> DataFrame:
    """Pairs of leaves of one candidate group whose boxes allow a new link (each leaf of several classes also with itself)."""
    boxes = points.groupBy("part", "leaf").agg(
        F.min("size").alias("low"),
        F.max("size").alias("high"),
        F.array(*[F.max(F.col("counts")[i]) for i in range(GROUPS)]).alias("corner"),
        F.first("class").alias("class"),
    )
    left = boxes.select("part", *[F.col(c).alias(f"{c}_a") for c in ("leaf", "low", "high", "corner", "class")])
    right = boxes.select("part", *[F.col(c).alias(f"{c}_b") for c in ("leaf", "low", "high", "corner", "class")])
    bound = F.aggregate(
        F.zip_with("corner_a", "corner_b", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda total, x: total + x
    )
    return (
        left.join(right, "part")
        .where("leaf_a <= leaf_b and (class_a != class_b or class_a = 0)")
        .where(100 * F.col("high_a") >= percent * F.col("low_b"))
        .where(100 * F.col("high_b") >= percent * F.col("low_a"))
        .where(100 * bound >= percent * (F.col("low_a") + F.col("low_b") - bound))
        .select("part", "leaf_a", "leaf_b")
    )


def _leaves(sets: DataFrame, threshold: float) -> DataFrame:
    """``sets`` (node, part, class, size) with ``leaf`` and ``band``: sets of one class and size class, in leaves of bounded size."""
    sets = sets.withColumn("band", F.floor(F.log("size") / -math.log(threshold) + F.lit(1e-9)))
    cells = sets.groupBy("part", "class", "band").agg(F.sum(F.col("size") + POINT_CHARGE).alias("filled"))
    parts = cells.groupBy("part").agg(F.sum("filled").alias("whole"))
    cells = cells.join(parts, "part").select(
        "part", "class", "band", "whole", F.ceil(F.col("filled") / LEAF_ELEMENTS).alias("leaves")
    )
    dealt = F.concat_ws(":", "class", "band", F.pmod(F.xxhash64("node"), F.col("leaves")))
    leaf = F.when(F.col("whole") <= LEAF_ELEMENTS, F.lit(_ONLY_LEAF)).otherwise(dealt)
    return sets.join(cells, ["part", "class", "band"]).withColumn("leaf", leaf).drop("whole", "leaves")


def _visits(placed: DataFrame) -> DataFrame:
    """(part, leaf, node): a representative of each size class for every leaf of that class and of the one below."""
    spread = placed.where(F.col("leaf") != _ONLY_LEAF)
    chosen = spread.groupBy("part", "band").agg(F.min(F.struct(F.xxhash64("node"), "node", "leaf")).alias("chosen"))
    chosen = chosen.select(
        "part", F.explode(F.array("band", F.col("band") - 1)).alias("band"), "chosen.node", F.col("chosen.leaf").alias("home")
    )
    leaves = spread.select("part", "band", "leaf").distinct()
    return leaves.join(chosen, ["part", "band"]).where("leaf != home").select("part", "leaf", "node")


def _classes(points: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Components of linked points (``node``, ``component``), for all points but the smallest of each."""

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        return _verify(group, percent)

    visitors = points.drop("leaf").join(_visits(placed), ["part", "node"]).select(*points.columns)
    near = points.unionByName(visitors).groupBy("part", "leaf").applyInPandas(verify, "a long, b long")
    classes = connected_components(near)
    spread = placed.where(F.col("leaf") != _ONLY_LEAF).select("part", "node", "size")
    if spread.isEmpty():
        return classes

    found = spread.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    weights = found.groupBy("part", "component").agg(F.sum(F.col("size") + POINT_CHARGE).alias("filled"))
    own = F.when(F.col("filled") > LEAF_ELEMENTS, F.col("component")).otherwise(F.lit(0))
    found = found.join(weights, ["part", "component"]).select("part", "node", "size", own.alias("class"))
    packed = staged(_leaves(found, percent / 100).select("part", "node", "leaf", "class"), "packed-classes")
    apart = points.drop("leaf").join(packed, ["part", "node"])
    pairs = staged(_leaf_pairs(apart, percent), "leaf-pairs")
    pairs = pairs.withColumn("leaf", F.explode(F.array_distinct(F.array("leaf_a", "leaf_b"))))
    links = (
        apart.join(pairs, ["part", "leaf"])
        .select("part", "leaf_a", "leaf_b", "node", "size", "counts", "elements")
        .groupBy("part", "leaf_a", "leaf_b")
        .applyInPandas(verify, "a long, b long")
    )
    return connected_components(links.unionByName(classes.toDF("a", "b")))


def _shared_keys(portions: list[DataFrame], vectors: DataFrame) -> DataFrame:
    """(key, node) rows that still bring together all nodes which may link."""
    first = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    shared = reduce(
        DataFrame.unionByName,
        [
            staged(keys.select("key", "node", first.alias("other")).where("node != other").distinct(), "shared-keys")
            for keys in portions
        ],
    )
    counts = shared.groupBy("key").agg(F.count("*").alias("n"), F.min("other").alias("other"))
    members = shared.join(counts.select("key", "n"), "key").select("key", "node", "n")
    members = members.unionByName(counts.select("key", F.col("other").alias("node"), "n"))

    # Linked nodes share several keys of one size class. The rarest of these stays if each node gives up
    # one key less than that number, the most common first.
    odd = F.col("key").bitwiseAND(F.lit(1))
    rank = F.row_number().over(Window.partitionBy("node", odd).orderBy(F.desc("n"), "key"))
    needed = F.when(odd == 1, F.col("shared_odd")).otherwise(F.col("shared_even"))
    members = (
        members.withColumn("rank", rank)
        .join(vectors.select("node", "shared_even", "shared_odd"), "node")
        .where(F.col("rank") >= needed)
        .select("key", "node")
    )
    members = staged(members, "rarer-keys")

    # Of the keys with the same nodes, one is enough.
    held = members.groupBy("key").agg(
        F.count("*").alias("n"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("all"),
    )
    chosen = held.where("n > 1").groupBy("n", "first", "last", "all").agg(F.min("key").alias("key"))
    return staged(members.join(chosen.select("key", "n", "first"), "key"), "candidate-keys")


def _candidates(keys: list[DataFrame], named: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all nodes which may link: nodes of one key whose counts allow it."""
    vectors = named.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("n_shingles", "fine", "shared_even", "shared_odd")]
    )
    shared = _shared_keys(keys, vectors)
    members = shared.where(F.col("n") < SCREENED_NODES)
    portions = math.ceil((members.count() + 1) / SCREENED_ROWS)

    def screen(group: pd.DataFrame) -> pd.DataFrame:
        return _screen(group, percent)

    screened = (
        members.join(vectors.select("node", F.col("n_shingles").alias("size"), "fine"), "node")
        .groupBy(F.pmod("key", F.lit(portions)).alias("portion"))
        .applyInPandas(screen, "a long, b long")
    )
    return screened.unionByName(
        shared.where(F.col("n") >= SCREENED_NODES).select(F.col("node").alias("a"), F.col("first").alias("b"))
    )


def _texts_of(holders: DataFrame, narrow: DataFrame) -> DataFrame:
    """(node, part, leaf, text): the text of the document that stands for each node."""
    # All holders have words. Spark filters the texts ahead of the join only if this table has a condition.
    named = holders.where("size > 0").select(
        "node", "part", "leaf", F.col("holder.doc_id").alias("_id"), F.col("holder.key").alias("_key")
    )
    return narrow.join(named, same_row(narrow, named, "text")).select("node", "part", "leaf", "text")


def _early_filter(rows: int) -> dict[str, str]:
    """Settings that let Spark drop what a join with so many rows cannot need before it is shuffled, by a Bloom filter.

    Spark does so by itself, but only for scans of many GB that meet a small table. It limits the filter's size.
    """
    settings = {
        "enabled": "true",
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "1t",
        "expectedNumItems": str(max(rows, 1_000)),
        "numBits": str(8 * max(rows, 1_000)),
    }
    return {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in settings.items()}


def _labelled_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per input row: ``doc_id``, ``key`` (hash of the text), ``n_shingles``, ``component`` (null without words)."""
    ensure_on_workers(docs.sparkSession)
    threshold = percent / 100
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", content_key("text").alias("key"))
    named = staged(
        narrow.mapInArrow(partial(_name_sets, size=size, threshold=threshold), _NAMED_SCHEMA),
        "named-sets",
    )
    keys = [
        narrow.select("text").mapInArrow(
            partial(_emit_keys, size=size, threshold=threshold, portion=portion), "key long, node long"
        )
        for portion in range(KEY_PORTIONS)
    ]
    parts = connected_components(_candidates(keys, named, percent))
    parts = parts.unionByName(parts.select(F.col("component").alias("node"), "component").distinct())

    # One document stands for each node; its text gives the point.
    holders = (
        named.select("node", "doc_id", "key", "n_shingles")
        .join(parts, "node")
        .groupBy("node", F.col("component").alias("part"))
        .agg(F.min(F.struct("doc_id", "key")).alias("holder"), F.first("n_shingles").alias("size"))
        .withColumn("class", F.lit(0).cast("long"))
    )
    holders = staged(_leaves(staged(holders, "holders"), threshold), "placed-holders")
    # Few documents are candidates, so most texts need not be shuffled.
    points = with_conf(
        docs.sparkSession,
        _early_filter(holders.count()),
        lambda: staged(_texts_of(holders, narrow).mapInArrow(partial(_points, size=size), _POINT_SCHEMA), "points"),
    )
    classes = _classes(points, holders, percent)
    labelled = named.select("doc_id", "key", "n_shingles", "node").join(classes, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    )
    return staged(labelled.drop("node"), "labelled-sets")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of each document under Jaccard similarity of its word runs.

    ``size`` is the length of a run in words, ``percent`` the least similarity.
    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest
    doc_id reachable by links, its own included).

    Null texts and texts without words have empty sets and link with nothing.
    Shorter texts have their whole word sequence as their only run. Equal sets
    always link. A null doc_id keeps a null component unless it links with
    other documents.
    """
    labelled = _labelled_sets(docs, size, percent)
    smallest = (
        labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest doc_id stays.

    A row without doc_id stays only if its component has no row with one.
    Repeated rows count as copies, so one of them stays. Texts without words
    are nobody's copies and all stay.
    """
    grouped = _labelled_sets(docs, size, percent).where("component is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    chosen = grouped.groupBy("component").agg(F.min(row).alias("chosen"))
    rows = grouped.join(chosen, "component").groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
    rows = rows.agg(F.first(row == F.col("chosen")).alias("stays"), F.count("*").alias("n"))
    rows = staged(rows.where("not stays or n > 1"), "copied-rows")
    copies, repeated = rows.where("not stays"), rows.where("stays")
    kept = docs.join(copies, same_row(docs, copies, "text"), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same_row(kept, repeated, "text"), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same_row(kept, repeated, "text"), "left_anti").unionByName(once)
