"""Byte-level BPE encoding and decoding with a given vocabulary, in numpy merge rounds.

Texts are split into words by the vocabulary's pattern. The symbols of all
words that a task has not met before lie in one flat array. Each round finds
the rank of every neighbouring pair by binary search over the sorted pair keys
and merges each word's pair of lowest rank, until no word has a known pair.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import ensure_on_workers

#: How byte-level BPE vocabularies of this family split text before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A task forgets its encoded words when they are this many, which bounds its memory.
CACHED_WORDS = 1_000_000
#: So many words are merged at once; their arrays fit the processor's cache.
MERGED_WORDS = 20_000
#: Texts are encoded in portions of about so many characters.
PORTION_CHARS = 4_000_000
_NO_RANK = np.int64(1 << 40)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """A byte-level BPE vocabulary from the text of its JSON file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids, merges = spec["model"]["vocab"], [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        if len({a + b for a, b in merges}) != len(merges):
            raise ValueError("two merges make one token; merging all equal pairs at once would not be exact")
        byte_of = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode("utf-8")
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = ids[char]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self._word = regex.compile(WORD_PATTERN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], _NO_RANK)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit integers."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done_ids, done_owners = [], []
        ranks = self._pair_ranks(symbols, owner)
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(lowest, sizes)
            # Words without a known pair are finished and leave the array.
            ended = lowest == _NO_RANK
            if ended.any():
                done_ids.append(symbols[ended])
                done_owners.append(owner[ended])
                symbols, owner, ranks, lowest = (x[~ended] for x in (symbols, owner, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # In a run of equal symbols, pairs overlap: every second one merges, from the left.
            chained = np.append(False, (at[1:] == at[:-1] + 1))
            run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self._made[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            # Only pairs beside a merged symbol have a new rank.
            stale = np.zeros(len(symbols), dtype=bool)
            stale[at] = True
            symbols, owner, ranks, stale = (x[keep] for x in (symbols, owner, ranks, stale))
            stale[:-1] |= stale[1:].copy()
            redo = np.flatnonzero(stale)
            after = np.minimum(redo + 1, len(symbols) - 1)
            fresh = self._ranks(symbols[redo], symbols[after])
            ranks[redo] = np.where((after > redo) & (owner[after] == owner[redo]), fresh, _NO_RANK)
        if not done_ids:
            return [b""] * len(words)
        ids, owners = np.concatenate(done_ids), np.concatenate(done_owners)
        ids = ids[np.argsort(owners, kind="stable")].astype("<u4")
        ends = np.cumsum(np.bincount(owners, minlength=len(words))) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), _NO_RANK)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self._ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        return ranks

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        split = []
        for text in texts:
            parts = self._special.split(text) if self._special and self._special.search(text) else [text]
            split.append([(k % 2, part if k % 2 else self._word.findall(part)) for k, part in enumerate(parts)])
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        cache = self._cache
        new = list({w for parts in split for is_special, part in parts if not is_special for w in part} - cache.keys())
        for start in range(0, len(new), MERGED_WORDS):
            part = new[start : start + MERGED_WORDS]
            cache.update(zip(part, self.merge_words([w.encode("utf-8") for w in part])))
        return [
            b"".join(
                self.special[part].to_bytes(4, "little") if is_special else b"".join(map(cache.__getitem__, part))
                for is_special, part in parts
            )
            for parts in split
        ]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit token ids; bytes that are not UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def _vocabulary_text(spark: SparkSession, path: str) -> str:
    """The vocabulary file, from the driver's disk or any store that Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def _portions(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PORTION_CHARS:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the path of the JSON file; its text, of fixed size, is
    broadcast. Strings of special tokens in a text become those tokens.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``n_tokens``, ``ids`` (array, if ``with_ids``), ``ids_sha256``
    (of the ids as little-endian 32-bit integers) and ``decoded_sha256`` (of
    the decoded text in UTF-8). A null text counts as empty.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    shared = spark.sparkContext.broadcast(_vocabulary_text(spark, vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BytePairVocabulary(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, portion in _portions(texts):
                encoded = known.encode(portion)
                columns = {
                    "doc_id": batch.column(0).slice(start, len(portion)),
                    "n_tokens": pa.array([len(x) // 4 for x in encoded], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in encoded]),
                    "decoded_sha256": pa.array(
                        [hashlib.sha256(known.decode(x).encode("utf-8")).hexdigest() for x in encoded]
                    ),
                }
                if with_ids:
                    values = np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)
                    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(encode, schema + (", ids array<int>" if with_ids else ""))
