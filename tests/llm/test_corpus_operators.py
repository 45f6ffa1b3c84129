"""Operators that compare rows across a table, against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from txnflow.llm import jaccard_join, vector_search
from txnflow.llm.components import connected_components
from txnflow.llm.hilbert import hilbert_positions
from txnflow.llm.jaccard_join import keep_one_of_each, similar_documents
from txnflow.llm.sentence_spans import remove_repeated_spans
from txnflow.llm.source_mixing import find_exponent, mix_sources
from txnflow.llm.staging import staged
from txnflow.llm.vector_search import nearest_vectors
from txnflow.streaming.runner import with_conf


def _roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
        runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), root) for i, root in _roots(sets, links).items()}


def test_connected_components(spark):
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(180)]
    nodes = {n for e in edges for n in e}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert {n: found.get(n, n) for n in nodes} == _roots(nodes, edges)


def test_similar_documents_equal_brute_force(spark, small):
    draw = random.Random(7)
    # Near copies around the threshold, small sets, repeats, and texts without words.
    base = [[f"v{draw.randrange(10_000)}" for _ in range(n)] for n in (3, 8, 30, 31, 120, 400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "  \n", 3: "solo", 4: "Solo"}
    for words in base:
        for _ in range(25):
            changed = list(words)
            for _ in range(draw.randrange(1 + len(words) // 30)):
                changed[draw.randrange(len(changed))] = f"n{draw.randrange(10_000)}"
            texts[len(texts)] = " ".join(changed)
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("size", F.lit("clash"))
    stored = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    for docs, size, percent in ((made, 4, 85), (made, 5, 80), (stored, 4, 85)):
        expected = _components({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}, size, percent)
        found = similar_documents(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    kept = {r.doc_id for r in keep_one_of_each(made).collect()}
    assert kept == {root for _, root in _components(texts, 5, 80).values()}
    assert similar_documents(made.limit(0)).count() == 0


def test_texts_without_candidates_are_dropped_before_the_join(spark, monkeypatch):
    plans = []

    def noted(df, label):
        if label == "points":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return staged(df, label)

    monkeypatch.setattr(jaccard_join, "staged", noted)
    draw = random.Random(5)
    long = " ".join(f"w{draw.randrange(900)}" for _ in range(60))
    # Null and repeated ids, a repeated row, and rows without words.
    rows = [(1, long), (None, f"{long} more"), (3, f"{long} end"), (3, "other words"), (3, "other words"), (4, None), (5, " ")]
    rows += [(i, " ".join(f"w{draw.randrange(900)}" for _ in range(20))) for i in range(10, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, lambda: similar_documents(docs, 4, 85).collect())
    assert "might_contain" in plans[0]
    runs = lambda text: max(1, len(text.split()) - 3) if text and text.strip() else 0
    expected = [(i, runs(text), 1 if text and text.startswith(long) else i) for i, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_every_key_falls_into_one_portion():
    # Made-up texts of many sizes.
    texts = pa.array([" ".join(f"w{i * j % 97}" for j in range(i)) for i in range(400)])
    portions = []
    for portion in range(jaccard_join.KEY_PORTIONS):
        batches = jaccard_join._emit_keys(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), 4, 0.85, portion)
        portions.append({key for batch in batches for key in batch.column(0).to_pylist()})
    whole = set().union(*portions)
    assert len(whole) == sum(map(len, portions)) and max(map(len, portions)) < 0.5 * len(whole)


def test_copies_spread_over_many_leaves_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF_ELEMENTS", 2_500)
    monkeypatch.setattr(jaccard_join, "POINT_CHARGE", 10)
    pairs_of_leaves = []

    def counted(points, percent, pairs=jaccard_join._leaf_pairs):
        found = pairs(points, percent)
        pairs_of_leaves.append((points.select("part", "leaf").distinct().count(), found.count()))
        return found

    monkeypatch.setattr(jaccard_join, "_leaf_pairs", counted)
    draw = random.Random(11)
    page = [f"v{draw.randrange(10_000)}" for _ in range(200)]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[draw.randrange(len(words))] = f"n{draw.randrange(10_000)}"
        return words

    close = {i: " ".join(edited(page, 1 + i % 2)) for i in range(300)}
    found = similar_documents(spark.createDataFrame(list(close.items()), "doc_id long, text string"), 4, 85).collect()
    assert {r.component_id for r in found} == {0}
    # All copies came together in the first round: many leaves, and none is compared with another.
    assert pairs_of_leaves[0][0] > 10 and pairs_of_leaves[0][1] == 0

    # A chain of drifting copies, copies too far apart to link, and sizes that differ.
    texts, words = {}, page
    for i in range(60):
        words = edited(words, 3)
        texts[i] = " ".join(words)
    for i in range(60, 260):
        texts[i] = " ".join(edited(page, draw.randrange(12))[: draw.randrange(150, 201)])
    found = similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 4, 85)
    assert pairs_of_leaves[1][1] > 0


def test_repeated_passages_stay_only_where_they_come_first(spark):
    draw = random.Random(11)

    def prose(words: int) -> str:
        return " ".join(f"w{draw.randrange(10**6)}" + ("." if k % 9 == 8 else "") for k in range(words))

    passage, own = prose(60) + ".", [prose(90) + "." for _ in range(6)]
    rows = [(i, f"{text} {passage} {prose(40)}.") for i, text in enumerate(own)]
    rows += [(50, own[0]), (60, None), (61, ""), (62, "Short one."), (63, prose(300).replace(".", ""))]
    found = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert found[0].text == texts[0]
    for i in range(1, 6):
        assert own[i] in found[i].text and found[i].words_removed == 60
        assert passage[30:60] not in found[i].text
    assert found[50].text == ""
    assert all(found[i].text == texts[i] for i in (60, 61, 62, 63))


def test_mixture_keeps_every_document_and_its_weights(spark):
    sizes = {"big": 900, "mid": 90, "tiny": 30}
    rows = [(i, "w " * 20, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(5000, None, "mid"), (5001, "a b", None)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repeats=3.0)
    seen, words = defaultdict(int), defaultdict(int)
    for row in mixed.collect():
        seen[row.doc_id] += 1
        words[row.source] += row.n_words
    assert set(seen) == {r[0] for r in rows} | {5000, 5001} and max(seen.values()) == seen[5001] == 3
    assert words["big"] == 18_000 and 1.1 < words["mid"] / 1_800 < words["tiny"] / 600 < 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_exponent_meets_the_target_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    table = spark.createDataFrame([(s,) for s in shares], "share double")
    exponent, _ = find_exponent(table, 1e9, target_entropy=1.0, total=1.0)
    weights = np.array(shares) ** exponent
    weights /= weights.sum()
    assert math.isclose(-(weights * np.log(weights)).sum(), 1.0, abs_tol=1e-6)
    assert find_exponent(table, 1e9)[0] == 0.0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = hilbert_positions(grid, 3)
    assert sorted(places) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1).max() == 1


def test_nearest_vectors_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(9_000, 16)).astype(np.float32)
    vectors[7], vectors[11] = vectors[5], 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(20_000, None), (20_020, [1.0, None] + [0.0] * 14), (20_040, [float("nan")] * 16), (20_060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    exact = vectors.astype(np.float64)
    hits = 0
    assert set(found) == set(range(0, 9_000, 20))
    for query, pairs in found.items():
        scores = exact @ exact[query]
        scores[[query, 11]] = -np.inf
        hits += len({i for i, _ in pairs} & set(np.argsort(-scores, kind="stable")[:20].tolist()))
        assert len(pairs) == 20 and np.allclose([s for _, s in pairs], [scores[i] for i, _ in pairs], atol=1e-12)
    assert hits / 20 / len(found) > 0.9
    few = nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in few] == [1, 2]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_windows_that_leave_most_rows_out_keep_the_recall(spark, monkeypatch):
    # 100 ranges, as a table of 400,000 rows has; a query visits 13 of them on each curve.
    monkeypatch.setattr(vector_search, "RANGE_ROWS", 100)
    vectors = np.random.default_rng(3).normal(size=(10_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for row in nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        found[row.query_id].add(row.vec_id)
    scores = vectors @ vectors[::50].T
    hits = 0
    for k, query in enumerate(range(0, 10_000, 50)):
        scores[query, k] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores[:, k])[:20].tolist()))
    assert 0.9 < hits / 20 / 200 < 1


def test_linked_sets_share_as_many_groups_as_promised():
    rng = np.random.default_rng(5)
    for size in [1, 2, 5, 9, 40, 300, 3000]:
        for _ in range(20):
            pool = np.unique(rng.integers(0, 1 << 63, size * 2, dtype=np.uint64))
            union = rng.permutation(pool)[:size]
            cut = size // 5
            left = rng.integers(0, cut + 1)
            # At most a fifth of the union lies outside the overlap.
            sets = [np.sort(union[left:]), np.sort(np.concatenate([union[:left], union[cut:]]))]
            hashes, offsets = np.concatenate(sets), np.array([0, len(sets[0]), sum(map(len, sets))])
            bands = jaccard_join._bands(np.diff(offsets), 0.8)
            keys = {}
            for up in (0, 1):
                found, rows = jaccard_join._group_keys(hashes, offsets, 0.8, up)
                for row in (0, 1):
                    keys[row, bands[row] + up] = set(found[rows == row].tolist())
            band = max(bands)
            promised = jaccard_join._dealing(np.array([band]), 0.8)[1][0]
            assert len(keys[0, band] & keys[1, band]) >= promised
