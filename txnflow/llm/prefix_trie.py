"""The prefix trie of conversations, and what sharing common beginnings would save.

Conversations that begin with the same turns share a path from the root. Each
node is one distinct sequence of first turns. Totals over subtrees are rolled
up in bands of depth: inside a band every node adds to the few nodes above it.
The nodes at the tops of bands form a smaller trie, which is rolled up in the
same way, and their finished totals then pass to the band above. A trie of any
depth so takes few rounds, and no node is copied to more than a band's height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.staging import staged
from txnflow.operators.counts import rank_in_chunks, running_sums
from txnflow.session import ensure_on_workers

#: Depths in a band: a node is copied to at most so many nodes above it.
BAND = 8
WORD = r"[^\x20\x09-\x0D]+"

#: Turns of one conversation are numbered and summed in chunks of 2 ** this many.
_CHUNK_BITS = 8
_SUMS = ("s0", "s1", "s2", "s3")
#: The node above all first turns.
_ROOT = "named_struct('a', 0L, 'b', 0L)"


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, first, second, words): each turn's place from 1, two hashes and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(text, role, F.lit(1)).alias("second"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    # Turns without a number come first, so their chunk is below all others.
    chunk = F.coalesce(F.shiftright("turn", _CHUNK_BITS), F.lit(-(2 ** (63 - _CHUNK_BITS)) - 1))
    return rank_in_chunks(said, "conv_id", ["turn", "first", "second"], chunk, out="depth")


def _node(sums: list[Column], depth: Column) -> Column:
    """128 bits that name a sequence of turns by the sums over its turns' hashes."""
    return F.struct(F.xxhash64(depth, *sums).alias("a"), F.xxhash64(*reversed(sums), depth).alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words): the nodes on each conversation's way down from the root."""
    numbered = _numbered(turns)
    halves = []
    for name in ("first", "second"):
        placed = F.xxhash64(name, "depth")
        halves += [placed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(placed, 32)]
    marked = numbered.select("conv_id", "depth", "words", *[h.alias(s) for h, s in zip(halves, _SUMS)])
    summed = running_sums(marked, ["conv_id"], "depth", F.shiftright("depth", _CHUNK_BITS), list(_SUMS))
    here = [F.col(f"{s}_so_far") for s in _SUMS]
    above = [h - F.col(s) for h, s in zip(here, _SUMS)]
    depth = F.col("depth")
    return summed.select(
        "conv_id",
        "depth",
        _node(here, depth).alias("node"),
        F.when(depth > 1, _node(above, depth - 1)).otherwise(F.expr(_ROOT)).alias("parent"),
        "words",
    )


def _pairs(path: DataFrame) -> DataFrame:
    """(node, above, passed): each node with itself and those above it in its band.

    The top of a band is also paired with all nodes of the band above on its
    way; these pairs are ``passed``. ``path`` holds conv_id, place (from 0) and node.
    """
    band = F.expr(f"place div {BAND}")
    member = F.struct("place", "node").alias("member")
    own = path.select("conv_id", band.alias("band"), member)
    next_top = path.where(f"place > 0 and place % {BAND} = 0").select("conv_id", (band - 1).alias("band"), member)
    lines = own.unionByName(next_top).groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("member")).alias("line"))
    each = lines.select("line", F.posexplode("line").alias("at", "member"))
    passed = F.col("at") == BAND
    return each.select(
        F.col("member.node").alias("node"),
        passed.alias("passed"),
        F.explode(F.slice("line", F.lit(1), F.least(F.col("at") + 1, F.lit(BAND)))).alias("upper"),
    ).select("node", F.col("upper.node").alias("above"), "passed").distinct()


def _subtree_sums(path: DataFrame, weights: DataFrame, height: int) -> DataFrame:
    """For every node of ``path``, the sum of each weight over its subtree, itself included."""
    names = [c for c in weights.columns if c != "node"]

    def added(pairs: DataFrame, values: DataFrame) -> DataFrame:
        return pairs.join(values, "node").groupBy(F.col("above").alias("node")).agg(*[F.sum(n).alias(n) for n in names])

    if height <= BAND:
        return added(_pairs(path), weights)
    pairs = staged(_pairs(path), "trie-pairs")
    in_band = staged(added(pairs.where("not passed"), weights), "trie-band-sums")
    tops = path.where(f"place % {BAND} = 0").select("conv_id", F.expr(f"place div {BAND}").alias("place"), "node")
    finished = staged(_subtree_sums(tops, in_band, -(-height // BAND)), "trie-top-sums")
    from_below = added(pairs.where("passed"), finished)
    return in_band.unionByName(from_below).groupBy("node").agg(*[F.sum(n).alias(n) for n in names])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, ends_sha256) from rows sorted by node and conversation, read as a stream."""
    current, digest = None, None

    def finished() -> pa.RecordBatch:
        columns = [pa.array([current[0]], pa.int64()), pa.array([current[1]], pa.int64()), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(a)]):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            node = (int(a[start]), int(b[start]))
            if node == current:
                digest.update(b"," + text)
                continue
            if current is not None:
                yield finished()
            current, digest = node, hashlib.sha256(text)
    if current is not None:
        yield finished()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may
    add conversations without turns by their ``conv_id``. Returns

    - ``conv_id``, the smallest conversation that passes or ends here, and ``depth``; both together name the node,
    - ``parent_conv_id``, null for the root,
    - ``n_convs``, the conversations that pass or end here, ``n_children``, and ``n_leaves``, the childless nodes below or here,
    - ``saved_tokens``: words that need no second reading if each node's last text is read once for all its
      conversations, summed over the node's subtree,
    - ``ends_sha256`` of the ids of the conversations that end here, in ascending order, joined by commas.

    Turns are ordered by number, those without a number first; equal numbers
    are ordered by a hash of their content, and repeated rows are turns of their
    own. A null role or text counts as empty. Rows without ``conv_id`` are
    ignored. Without any conversation there is no root either.
    """
    ensure_on_workers(turns.sparkSession)
    path = staged(_paths(turns), "trie-paths")
    # A node's parent, depth and words follow from the node, so they may be part of the key.
    nodes = staged(
        path.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        "trie-nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    grown = staged(
        nodes.join(children, "node", "left").select(
            nodes["*"],
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "trie-children",
    )
    height = nodes.agg(F.max("depth")).first()[0] or 0
    places = path.select("conv_id", (F.col("depth") - 1).alias("place"), "node")
    sums = _subtree_sums(places, grown.select("node", "n_leaves", "saved_tokens"), height)

    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    known = known.where("conv_id is not null").distinct()
    last = path.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = known.join(last, "conv_id", "left").select(F.coalesce("node", F.expr(_ROOT)).alias("node"), "conv_id")
    digests = (
        ends.select("node.a", "node.b", "conv_id")
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "conv_id")
        .mapInArrow(_digests, "a long, b long, ends_sha256 string")
        .select(F.struct("a", "b").alias("node"), "ends_sha256")
    )
    root = (
        known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .where("n_convs > 0")
        .join(
            grown.agg(
                F.count_if(F.col("depth") == 1).alias("n_children"),
                F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
                F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
            )
        )
        .select(
            F.expr(_ROOT).alias("node"),
            F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
            F.lit(0).cast("long").alias("depth"),
            "conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        )
    )
    whole = grown.drop("words", "n_leaves", "saved_tokens").join(sums, "node").select(*root.columns).unionByName(root)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        root.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    )
    return (
        whole.join(digests, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
