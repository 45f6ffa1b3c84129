"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the three
before it. The models live side by side in sorted arrays of n-gram hashes, with
one column of log probabilities per language. A text gets the language with the
lowest cross-entropy per character. Limits learned on texts kept out of the
counts tell which texts fit no known language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.text_blocks import mix
from txnflow.session import ensure_on_workers

ORDER = 4
#: Models learn from about so many characters of each language.
SAMPLE_CHARS = 4_000_000
#: One in so many sampled texts calibrates scores instead of adding counts.
CALIBRATE_EVERY = 5
#: A short text's cross-entropy is drawn to its language's mean as by so many further characters.
PRIOR_CHARS = 50
#: Share of calibration texts that a language's limit accepts.
ACCEPTED = 0.995
UNKNOWN = "und"

_EDGE = 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_fold_table: np.ndarray | None = None


def _fold() -> np.ndarray:
    """Each character's code in lower case; a space for all that are no letters."""
    global _fold_table
    if _fold_table is None:
        table = np.full(0x110000, 32, dtype=np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _fold_table = table
    return _fold_table


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single spaces of all texts in one array, and where each text starts in it.

    Every text follows ORDER - 1 edge marks, so its first letter has a whole context.
    """
    edge = " " * (ORDER - 1)
    raw = (edge + edge.join(texts)).encode("utf-32-le", "surrogatepass")
    codes = _fold()[np.frombuffer(raw, dtype=np.uint32)]
    starts = np.cumsum([0, *(len(t) + ORDER - 1 for t in texts)])
    for i in range(ORDER - 1):
        codes[starts[:-1] + i] = _EDGE
    blank = codes == 32
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(blank[1:] & (blank[:-1] | (codes[:-1] == _EDGE)))
    places = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], places[starts]


def _gram_hashes(symbols: np.ndarray, order: int) -> np.ndarray:
    """The hash of the n-gram that ends at each place, from place ``order`` - 1 on."""
    count = len(symbols) - order + 1
    sums = np.zeros(max(count, 0), dtype=np.uint64)
    for i in range(order):
        sums = sums * _FACTOR + symbols[i : i + count]
    return mix(sums + np.uint64(order))


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(grams), dtype=np.uint64)
    for i in range(grams.shape[1]):
        sums = sums * _FACTOR + grams[:, i].astype(np.uint64)
    return mix(sums + np.uint64(grams.shape[1]))


class SortedHashes:
    """Sorted 64-bit hashes; their leading bits index where a search starts."""

    def __init__(self, keys: np.ndarray):
        bits = max(1, min(24, int(len(keys) * 4).bit_length()))
        self._shift = np.uint64(64 - bits)
        self._starts = np.searchsorted(keys >> self._shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
        self.keys = np.append(keys, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        at = self._starts[(wanted >> self._shift).astype(np.int64)]
        behind = np.flatnonzero(self.keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        return np.where((self.keys[at] == wanted) & (at < len(self.keys) - 1), at, -1)


@dataclass
class LanguageModels:
    """Models of several languages, and how to read their cross-entropies."""

    languages: list[str]
    grams: list[tuple[SortedHashes, np.ndarray]]
    contexts: list[tuple[SortedHashes, np.ndarray]]
    floor: float
    sharpness: float = 1.0
    means: np.ndarray | None = None
    limits: np.ndarray | None = None

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the characters scored."""
        symbols, starts = _symbols(texts)
        ends = np.arange(ORDER - 1, len(symbols))
        ends = ends[symbols[ends] != _EDGE]
        logs = np.zeros((len(ends), len(self.languages)), dtype=np.float32)
        open_rows = np.arange(len(ends))
        for order in range(ORDER, 0, -1):
            hashes = _gram_hashes(symbols, order)[ends[open_rows] - order + 1]
            table, values = self.grams[order - 1]
            at = table.find(hashes)
            logs[open_rows[at >= 0]] += values[at[at >= 0]]
            open_rows = open_rows[at < 0]
            if not len(open_rows):
                break
            if order > 1:
                table, values = self.contexts[order - 1]
                at = table.find(_gram_hashes(symbols, order - 1)[ends[open_rows] - order + 1])
                logs[open_rows[at >= 0]] += values[at[at >= 0]]
        else:
            logs[open_rows] += np.float32(self.floor)
        sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=np.float64)])
        rows = np.searchsorted(ends, starts)
        counts = np.diff(rows)
        return -(sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(counts, 1)[:, None], counts


def _train(languages: list[str], gram_codes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney models from the counts of the longest n-grams of each language."""
    width = len(languages)
    per_order: list[tuple[np.ndarray, np.ndarray]] = []
    for order in range(ORDER, 0, -1):
        hashes = _row_hashes(gram_codes)
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        table = np.zeros((len(first), width))
        np.add.at(table, (place, owner), counts)
        per_order.append((gram_codes[first], table))
        # A shorter n-gram counts once for each distinct letter before it.
        seen, language = np.nonzero(table)
        gram_codes, owner, counts = gram_codes[first][seen][:, 1:], language, np.ones(len(seen))
    letters = len(per_order[-1][0])
    lower_keys, lower = None, np.full((1, width), 1 / (letters + 1))
    grams, contexts = [], []
    for order, (codes, table) in enumerate(reversed(per_order), 1):
        keys = _row_hashes(codes)
        ranked = np.argsort(keys)
        codes, table, keys = codes[ranked], table[ranked], keys[ranked]
        once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        context_keys, context = np.unique(_row_hashes(codes[:, :-1]), return_inverse=True)
        totals, kinds = np.zeros((len(context_keys), width)), np.zeros((len(context_keys), width))
        np.add.at(totals, context, table)
        np.add.at(kinds, context, table > 0)
        weight = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
        below = lower[np.searchsorted(lower_keys, _row_hashes(codes[:, 1:]))] if order > 1 else lower
        own = np.maximum(table - discount, 0) / np.maximum(totals[context], 1)
        lower_keys, lower = keys, own + weight[context] * below
        grams.append((SortedHashes(keys), np.log(lower).astype(np.float32)))
        contexts.append((SortedHashes(context_keys), np.log(weight).astype(np.float32)))
    return LanguageModels(languages, grams, contexts, math.log(1 / (letters + 1)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): counts of the longest n-grams of each batch; a gram is the bytes of its codes."""
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(lang, []).append(text)
        for lang, texts in by_language.items():
            symbols, _ = _symbols(texts)
            if len(symbols) < ORDER:
                continue
            _, first, counts = np.unique(_gram_hashes(symbols, ORDER), return_index=True, return_counts=True)
            inside = symbols[first + ORDER - 1] != _EDGE
            first, counts = first[inside], counts[inside]
            windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(symbols, ORDER)[first])
            raw = pa.py_buffer(windows.astype("<u4").tobytes())
            size = len(first)
            grams = pa.Array.from_buffers(pa.binary(4 * ORDER), size, [None, raw]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size), grams, pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"]
            )


def learn_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels | None:
    """Models from ``doc_id``, ``text`` and ``lang``; rows with a null text or lang teach nothing.

    Each language gives about ``sample_chars`` characters at most, in whole
    texts picked by a hash of their id, so the model's size is bounded however
    large the table is. The text of smallest hash always adds counts, so no
    language is lost. Without any labelled text there are no models (None).
    """
    ensure_on_workers(labelled.sparkSession)

    def draw(*salt: Column) -> Column:
        """Evenly spread from 0 to 1."""
        return F.shiftrightunsigned(F.xxhash64("doc_id", *salt), 11) / F.lit(float(1 << 53))

    usable = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string"), "text", draw().alias("draw"), draw(F.lit("calibrate")).alias("second_draw")
    )
    sizes = usable.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars"), F.min("draw").alias("first"))
    shares = sizes.select("lang", "first", (F.lit(float(sample_chars)) / F.greatest("chars", F.lit(1))).alias("share"))
    sample = usable.join(F.broadcast(shares), "lang").where("draw < share or draw = first")
    calibrates = (F.col("second_draw") < 1 / CALIBRATE_EVERY) & (F.col("draw") > F.col("first"))
    counted = (
        sample.where(~calibrates)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram binary, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not counted.num_rows:
        return None
    names = counted.column("lang").to_pylist()
    languages = sorted(set(names))
    number = {name: i for i, name in enumerate(languages)}
    codes = np.frombuffer(b"".join(counted.column("gram").to_pylist()), dtype="<u4").reshape(-1, ORDER)
    models = _train(
        languages, codes, np.array([number[x] for x in names]), counted.column("n").to_numpy().astype(np.float64)
    )
    _calibrate(models, sample.where(calibrates).select("lang", "text").toArrow().to_pylist())
    return models


def _calibrate(models: LanguageModels, rows: list[dict]) -> None:
    """Set how sharply scores separate, and the highest cross-entropy of each language's texts."""
    number = {name: i for i, name in enumerate(models.languages)}
    rows = [r for r in rows if r["lang"] in number]
    width = len(models.languages)
    models.means, models.limits = np.full(width, np.inf), np.full(width, np.inf)
    if not rows:
        return
    entropies, counts = models.entropies([r["text"] for r in rows])
    truth = np.array([number[r["lang"]] for r in rows])
    entropies, truth, counts = entropies[counts > 0], truth[counts > 0], counts[counts > 0]
    if not len(truth):
        return
    losses = []
    for sharpness in (grid := 2.0 ** np.arange(-2, 8)):
        scores = _posterior(entropies, sharpness)
        losses.append(-np.log(np.maximum(scores[np.arange(len(truth)), truth], 1e-9)).mean())
    models.sharpness = float(grid[int(np.argmin(losses))])
    for i in range(width):
        own, size = entropies[truth == i, i], counts[truth == i]
        if len(own):
            models.means[i] = np.average(own, weights=size)
            models.limits[i] = np.quantile(_steadied(own, size, models.means[i]), ACCEPTED)


def _posterior(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def _steadied(entropy: np.ndarray, count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return (entropy * count + mean * PRIOR_CHARS) / (count + PRIOR_CHARS)


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The most likely language of every whole text.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (nats per
    character) and ``accepted`` (false where the text fits no learned language).

    A null text, or one without letters, gives ``und`` with score 0. Ties go to
    the language that sorts first. Repeated rows get equal results. Without
    models every text gives ``und``.
    """
    if models is None:
        return docs.select(
            F.col("doc_id").cast("long"),
            F.lit(UNKNOWN).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("cross_entropy"),
            F.lit(False).alias("accepted"),
        )
    ensure_on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array(known.languages, dtype=object)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < 500_000:
                    size += len(texts[end])
                    end += 1
                entropies, counts = known.entropies(texts[start:end])
                best = entropies.argmin(axis=1)
                rows = np.arange(end - start)
                lowest = entropies[rows, best]
                lettered = np.array([any(map(str.isalpha, t)) for t in texts[start:end]])
                fits = _steadied(lowest, counts, np.where(np.isfinite(known.means[best]), known.means[best], lowest))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                        pa.array(np.where(lettered, _posterior(entropies, known.sharpness)[rows, best], 0.0)),
                        pa.array(np.where(lettered, lowest, np.nan), from_pandas=True),
                        pa.array(lettered & (fits <= known.limits[best])),
                    ],
                    names=["doc_id", "lang_pred", "score", "cross_entropy", "accepted"],
                )
                start = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"
    )
