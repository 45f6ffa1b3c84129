"""Vectorised words and hashes of many texts at once.

The texts of an Arrow column lie one after another in one byte buffer. These
helpers find words and hash words, lines and word runs for a whole block of
texts with numpy, instead of text by text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table[:size]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, by prefix sums of a polynomial."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts]
    return mix(moved + (ends - starts).astype(np.uint64))


class TextBlock:
    """Some texts of a column: their bytes, and the byte ranges and rows of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.rows = len(offsets) - 1
        solid = ~_SPACE[data]
        opens = np.ones(len(data), dtype=bool)
        opens[1:] = ~solid[:-1]
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        closes = np.ones(len(data), dtype=bool)
        closes[:-1] = ~solid[1:]
        closes[offsets[1:][offsets[1:] > 0] - 1] = True
        self.solid = solid
        self.word_starts = np.flatnonzero(solid & opens)
        self.word_ends = np.flatnonzero(solid & closes) + 1
        #: Words of row r are those from row_words[r] up to row_words[r + 1].
        self.row_words = np.searchsorted(self.word_starts, offsets)

    def word_hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """A hash of each word; ``fold`` maps bytes first, for example to lower case."""
        data = self.data if fold is None else fold[self.data]
        return range_hashes(_BYTE_VALUES[data], self.word_starts, self.word_ends)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.data], starts, ends)

    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.row_words))

    def counts_per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and row of every run of ``size`` words inside one text."""
        rows = self.word_rows()
        if len(rows) < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        first = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :])
        return first, rows[first]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts in order, in blocks of about ``block_bytes``; a null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(texts))
        low, high = offsets[row], offsets[end]
        yield TextBlock(data[low:high], offsets[row : end + 1] - low, row)
        row = end


def shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word runs of each text, as (hashes, row offsets), sorted within a text.

    A-Z count as a-z. A text with fewer than ``size`` words has its whole word
    sequence as its only run; a text without words has none.
    """
    words = block.word_hashes(LOWER)
    first, rows = block.runs(size)
    counts = np.diff(block.row_words)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate([first, block.row_words[short]])
    ends = np.concatenate([first + size, block.row_words[short + 1]])
    rows = np.concatenate([rows, short])
    hashes = range_hashes(words, starts, ends)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[fresh], np.searchsorted(rows[fresh], np.arange(block.rows + 1))
