"""Lexical search, sequence packing and the conversation trie, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm import lexical_search
from txnflow.llm.lexical_search import rank_documents
from txnflow.llm.prefix_trie import conversation_trie
from txnflow.llm.sequence_packing import pack_documents, plan_sequences

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _ranking(docs, items, count):
    held = [(i, Counter(_terms(text))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 100 - 25 + (25 * sum(c.values()) * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                for t in _terms(text)
                if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_ranking_equals_brute_force(spark, small, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 9)
        monkeypatch.setattr(lexical_search, "MAX_LISTED_TERMS", 10)
        monkeypatch.setattr(lexical_search, "TABLE_CELLS", 5_000)
    draw = random.Random(5)
    words = ["Über", "naïve", "x1", "42", "the", "THE", "日本", *(f"w{k}" for k in range(60))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 8, 8, 8, 300])))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " .,;\x7f\n"), (403, docs[0][1]), (404, "the-the_the " * 3000)]
    items = [(k, " ".join(draw.choices(words, k=6))) for k in range(20)] + [(90, None), (91, ""), (92, "unseen"), (93, "w1 w1 w1")]
    made = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = rank_documents(made, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, found)) == _ranking(docs, items, 7)
    stored = {t: [tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))}
    found = rank_documents(*[spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark")]).collect()
    assert sorted(map(tuple, found)) == _ranking(stored["documents"], stored["benchmark"], 20)


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b"), (1, "a b")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in rank_documents(docs, items).orderBy("rank").collect()] == [(1, None), (2, None), (3, 3)]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_plan_fills_sequences_and_wastes_little():
    draw = random.Random(1)
    for size, lengths in (
        (2048, [min(2047, int(draw.lognormvariate(6, 1)) + 1) for _ in range(5000)]),
        (100, [draw.randrange(1, 100) for _ in range(3000)]),
        (10, [3, 3, 3, 3, 5, 5, 7]),
        (8, [8 - 1] * 5 + [1] * 3),
        (64, [2] * 1000),
    ):
        counts = Counter(lengths)
        filled = defaultdict(list)
        for length, first, last, each, sequence, offset in plan_sequences(counts, size):
            assert first == len([1 for s in filled.values() for _, n, _ in s if n == length])
            for k in range(last - first):
                filled[sequence + k // each].append((offset + k % each * length, length, first + k))
        assert Counter(n for s in filled.values() for _, n, _ in s) == counts
        for places in filled.values():
            at = 0
            for offset, length, _ in sorted(places):
                assert offset == at
                at += length
            assert at <= size
        least = max(math.ceil(sum(lengths) / size), sum(2 * n > size for n in lengths))
        assert len(filled) <= least * 1.01 + 1


def test_packed_documents_hold_all_tokens(spark, small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = [(None, "no id"), (None, "no id"), (-1, None), (-2, ""), (-3, " " * 300_000), (-4, "a<|endoftext|>b \x1c\x85 c"), (-5, "日本語 " * 3000)]
    docs = stored.unionByName(spark.createDataFrame(odd, stored.schema)).withColumn("length", F.lit(1))
    found = pack_documents(docs, path).collect()
    texts = Counter((r.doc_id, r.text) for r in docs.collect())
    pieces = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        pieces[r.doc_id].append(r)
    for (doc_id, text), times in texts.items():
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        if doc_id is None:
            assert [r.ids for r in own] == [ids] * times
            continue
        assert [i for r in own for i in r.ids] == ids
        assert [r.piece for r in own] == list(range(len(own))) and [r.length for r in own[1:]] == [2048] * (len(own) - 1)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 2048) + 1
    assert pack_documents(docs.limit(0), path).count() == 0


def _trie(convs):
    """All nodes by brute force from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return {
        (
            min(m),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(m),
            len(children[node]),
            *totals[node],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    }


def test_trie_equals_brute_force(spark):
    draw = random.Random(11)
    convs = {c: [(draw.choice(["user", "assistant"]), draw.choice(["", "a b", "c"])) for _ in range(draw.randrange(0, 7))] for c in range(-40, 160)}
    # Made-up long conversations: shared for 700 turns, then apart.
    shared = [("user", f"turn {k}") for k in range(700)]
    convs |= {1000 + k: shared[: 100 * k] + [("assistant", f"{k} end")] * (30 * k) for k in range(8)}
    rows = [(c, k, *turn) for c, turns in convs.items() for k, turn in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    found = conversation_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _trie(convs)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "x"), (1, 5, "user", "x"), (None, 1, "user", "lost"), (2, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = _trie({1: [("", ""), ("user", "x"), ("user", "x")], 2: [("", "")]})
    assert set(map(tuple, conversation_trie(turns).collect())) == expected
    assert conversation_trie(turns.limit(0)).count() == 0
