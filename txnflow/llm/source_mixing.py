"""Mixing of sources by temperature, in DataFrame expressions only.

A source's weight is its share of all words, raised to an exponent and
normalised. An exponent of 1 keeps the natural shares, 0 makes all sources
equal. The lowest exponent is found by bisection under which no source repeats
more often than allowed and the mixture's entropy stays within its target.

Weights become budgets of words. Without a given total, the total is the least
that reads every source whole, so mixing repeats documents but loses none. Each
source is dealt in blocks of documents; every pass over it takes its blocks in
another order, and the last pass stops when the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.staging import staged

#: A source may be seen so many times.
MAX_REPEATS = 2.0
#: Documents of a block, on average.
BLOCK_DOCUMENTS = 1_000
#: Exponents tried in each pass over the shares, and passes; they fix the exponent to 1 in 10**8.
TRIED = 21
PASSES = 6

_HASH_RANGE = 1 << 40


def _draw(*parts: Column | str) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(_HASH_RANGE))


def find_exponent(
    shares: DataFrame, max_repeats: float, target_entropy: float | None = None, total: float | None = None
) -> tuple[float, float]:
    """The lowest exponent from 0 to 1 that keeps both limits, and the factor that turns weights into passes.

    ``shares`` has a ``share`` for each source. A source is read
    ``share ** (exponent - 1) * factor`` times. ``total`` is the mixture's size
    in multiples of the corpus. ``target_entropy`` (nats) is the most the
    mixture may have; without it only repeats count. Entropy and repeats fall as the exponent grows, so the
    bounds close in on one value; only sums leave the executors. If even the
    natural shares (exponent 1) exceed a limit, they are the result.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / (TRIED - 1) for i in range(TRIED)]
        sums = (
            shares.where("share > 0")
            .agg(
                F.log(F.min("share")).alias("least"),
                F.log(F.max("share")).alias("most"),
                F.array(*[F.sum(F.pow("share", F.lit(a))) for a in tried]).alias("norm"),
                F.array(*[F.sum(F.pow("share", F.lit(a)) * F.log("share")) for a in tried]).alias("spread"),
            )
            .first()
        )
        if sums["least"] is None:
            return 1.0, 1.0

        def factor(i: int) -> float:
            return math.exp((1 - tried[i]) * sums["most"]) if total is None else total / sums["norm"][i]

        def fits(i: int) -> bool:
            norm = sums["norm"][i]
            repeats = math.exp((tried[i] - 1) * sums["least"]) * factor(i)
            entropy = math.log(norm) - tried[i] * sums["spread"][i] / norm
            return repeats <= max_repeats + 1e-9 and (target_entropy is None or entropy <= target_entropy + 1e-9)

        first = next((i for i in range(TRIED) if fits(i)), TRIED - 1)
        found = tried[first], factor(first)
        if first == 0:
            break
        low, high = tried[first - 1], tried[first]
    return found


def _mixture(
    docs: DataFrame,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixture with each row of ``docs`` whole in ``row``, see :func:`mix_sources`."""
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = _draw(F.lit(seed), "doc_id", source)
    slim = staged(docs.select(source.alias("_source"), draw.alias("_draw"), words.alias("_words")), "mixing-words")
    totals = slim.groupBy("_source").agg(F.sum("_words").alias("held"), F.count("*").alias("documents"))
    whole = totals.agg(F.sum("held"), F.sum("documents")).first()
    all_words, blocks = whole[0] or 0, max(1, math.ceil((whole[1] or 0) / BLOCK_DOCUMENTS))

    shares = totals.withColumn("share", F.col("held") / F.lit(max(all_words, 1)))
    exponent, factor = find_exponent(shares, max_repeats, target_entropy, total)
    repeats = F.pow("share", F.lit(exponent - 1)) * factor
    # The bisected exponent is a little off, so almost whole passes are whole.
    full = F.floor(F.col("repeats") + 1e-6)
    budgets = shares.select(
        "_source",
        F.when(F.col("share") > 0, repeats).otherwise(1.0).alias("repeats"),
        "held",
    ).select(
        "_source",
        full.alias("full"),
        (F.greatest(F.col("repeats") - full, F.lit(0.0)) * F.col("held")).alias("rest"),
    )

    # The last, partial pass takes whole blocks in its own order, then a part of one block.
    block = F.pmod(F.col("_draw"), F.lit(blocks)).alias("_block")
    inner = F.floor(F.col("_draw") / blocks).alias("_inner")
    dealt = slim.select("_source", block, inner, "_words")
    ordered = Window.partitionBy("_source").orderBy("order", "_block").rowsBetween(Window.unboundedPreceding, 0)
    taken = (
        dealt.groupBy("_source", "_block")
        .agg(F.sum("_words").alias("size"))
        .join(budgets, "_source")
        .withColumn("order", _draw(F.lit(seed), "_source", "_block", "full"))
        .withColumn("before", F.sum("size").over(ordered) - F.col("size"))
    )
    within = Window.partitionBy("_source", "_block").orderBy("_inner").rangeBetween(Window.unboundedPreceding, 0)
    edge = taken.where("before < rest and before + size > rest").select("_source", "_block", "before", "rest")
    cut = (
        dealt.join(edge, ["_source", "_block"])
        .withColumn("until", F.col("before") + F.sum("_words").over(within))
        .where("until <= rest")
        .groupBy("_source", "_block")
        .agg(F.max("_inner").alias("cut"))
    )
    plan = taken.join(cut, ["_source", "_block"], "left").select(
        "_source",
        "_block",
        "full",
        F.when(F.col("before") + F.col("size") <= F.col("rest"), F.lit(_HASH_RANGE)).otherwise(
            F.coalesce("cut", F.lit(-1))
        ).alias("_last"),
    )

    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        source.alias("_source"), draw.alias("_draw"), words.alias("n_words"),
    ).select("row", "_source", "n_words", block, inner)
    passes = F.col("full") + F.when(F.col("_inner") <= F.col("_last"), 1).otherwise(0)
    return (
        placed.join(plan, ["_source", "_block"])
        .withColumn("_passes", passes)
        .where("_passes > 0")
        .select(
            "row", "_source", "_block", "_inner", "n_words",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("_passes") - 1)).alias("_pass"),
        )
        .select(
            "row",
            F.col("_pass").alias("pass"),
            F.col("_block").alias("block"),
            F.struct(
                _draw(F.lit(seed), "_source", "_block", "_pass").alias("block_order"),
                _draw(F.lit(seed), "_inner", "_pass").alias("order"),
            ).alias("place"),
            "n_words",
        )
    )


def mix_sources(docs: DataFrame, **limits) -> DataFrame:
    """The mixture as the input's rows with ``pass``, ``block``, ``place`` and ``n_words``.

    Takes ``doc_id``, ``text`` and ``source``. ``limits`` are ``max_repeats``,
    ``target_entropy`` and ``total``, see :func:`find_exponent`, and ``seed``. A
    row appears once for each pass that takes it; order by ``pass``, ``place``
    to read the mixture in its shuffled order.

    A null source is a source of its own. Documents without words (null or
    empty texts) cost nothing and appear in each full pass. Rows with equal
    source and doc_id are always taken together. Sources whose documents have
    no words at all appear once. Input columns named like an added one give way to it.
    """
    added = ("pass", "block", "place", "n_words")
    mixed = _mixture(docs, **limits)
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of :func:`mix_sources` with exactly the columns of ``docs``."""
    return _mixture(docs, **limits).select(*[F.col("row")[c].alias(c) for c in docs.columns])
