"""Word search, window packing and centroid clustering against plain computations."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.bpe import encode_texts, read_vocabulary
from patronage.llm.centroids import cluster_vectors
from patronage.llm.lexical_search import SearchSettings, rank_documents
from patronage.llm.packing import PackingSettings, deal_to_steps, fill_windows, pack_documents
from patronage.llm.tokens import token_ids
from tests.conftest import sf_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores_in_turn(documents, query):
    """Every document's score for one query text, one document after another."""
    counts = [(i, Counter(terms(text))) for i, text in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    found = []
    for i, count in counts:
        score = 0
        for term in terms(query):
            if count[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(1 for _, c in counts if term in c) + 1)))
                m = 100 - 75 + (75 * count.total() * n) // total
                score += weight * ((1_000_000_000 * count[term]) // (1000 * count[term] + 8 * m))
        if score and i is not None:
            found.append((-score, i))
    return [(i, -score) for score, i in sorted(found)]


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(pass_queries=3, block_documents=7, block_postings=50)])
def test_ranked_documents_equal_scores_in_turn(spark, settings):
    draw = np.random.default_rng(8)
    words = [f"W{i}" for i in range(60)] + ["é", "漢字", "x-y", "Ñ"]
    share = 1 / np.arange(1, len(words) + 1)
    made_up = [(i, " ".join(draw.choice(words, draw.integers(0, 60), p=share / share.sum()))) for i in range(300)]
    made_up += [(1000 - i, made_up[5][1]) for i in range(20)]  # copies tie, and the smallest ids rank
    made_up += [(2000, None), (2001, ""), (2002, " .,;"), (None, made_up[7][1]), (2003, "w1 " * 40_000)]
    queries = [(i, text) for i, text in made_up[:12]] + [(5, "w1 W1 é"), (None, "x"), (90, None), (91, "absent words")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in made_up], "doc_id long, text string, id int, length int").repartition(3)
    got = defaultdict(list)
    for r in rank_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), settings=settings).orderBy("rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    want = defaultdict(list)
    for item, text in queries:
        want[item] += [(rank, i, score) for rank, (i, score) in enumerate(scores_in_turn(made_up, text)[:10], 1)]
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items() if v}


def test_ranked_documents_of_a_data_folder(spark):
    docs, items = (spark.read.parquet(os.path.join(sf_dir("odd"), f"{name}.parquet")) for name in ("documents", "benchmark"))
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    some = items.orderBy("item_id").limit(3)
    got = [(r.item_id, r.doc_id, r.score) for r in rank_documents(docs, some).orderBy("item_id", "rank").collect()]
    assert got == [(item.item_id, *best) for item in some.collect() for best in scores_in_turn(texts, item.text)[:10]]


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_windows_hold_every_token_once_and_are_full():
    draw = np.random.default_rng(2)
    settings = PackingSettings()
    for count in (0, 1, 2, 30, 3000):
        lengths = np.minimum(draw.lognormal(5.5, 1.5, count).astype(int) + 1, 50_000).tolist()
        windows = fill_windows(lengths, settings)
        runs = defaultdict(list)
        for window in windows:
            size = sum(length for _, _, length in window)
            assert size <= 2048 and size & (size - 1) == 0
            for document, start, length in window:
                runs[document].append((start, length))
        for document, total in enumerate(lengths):
            at = 0
            for start, length in sorted(runs[document]):
                assert start == at and length > 0
                at += length
            assert at == total
        if count == 3000:  # most documents that fit a window stay whole
            short = [d for d, n in enumerate(lengths) if n <= 2048]
            assert sum(len(runs[d]) == 1 for d in short) > 0.7 * len(short)
            sizes = [sum(p[2] for p in w) for w in windows]
            steps = Counter()
            for size, step in zip(sizes, deal_to_steps(sizes, settings.step_tokens)):
                steps[step] += size
            assert len(steps) > 1 and max(steps.values()) - min(steps.values()) <= 2048


def test_packed_pieces_rebuild_their_documents(spark):
    rows = [(i, list(range(i, i + n)), "x") for i, n in enumerate([0, 1, 5000, 2047, 2048, 300, 40, 40, 700])]
    rows += [(100, None, "x"), (None, [7, 8], "x"), (3, [9], "x")]
    table = spark.createDataFrame(rows, "doc_id long, token_ids array<int>, start string").repartition(2)
    pieces = pack_documents(table, settings=PackingSettings(pack_tokens=3000)).collect()
    windows, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, len(p.token_ids), p.window))
        parts[p.doc_id, p.doc_tokens].append((p.start, p.token_ids))
    for window in windows.values():
        ends = np.cumsum([length for _, length, _ in sorted(window)]).tolist()
        assert [offset for offset, _, _ in sorted(window)] == [0, *ends[:-1]]
        assert {size for _, _, size in window} == {ends[-1]}
    got = {key: [t for _, ids in sorted(found) for t in ids] for key, found in parts.items()}
    assert got == {(i, len(ids or []) + 1): [*(ids or []), 1] for i, ids, _ in rows}
    assert pack_documents(table.limit(0)).count() == 0


def test_token_ids_equal_those_of_the_automaton(spark):
    texts = [None, "", " " * 300_000 + "x", "it's 12!\n\n é漢😀 <|endoftext|>", "a" * 10_000, "word " * 10_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    table = table.union(spark.read.parquet(os.path.join(sf_dir("odd"), "documents.parquet")).select("doc_id", "text", "lang"))
    want = encode_texts(table.drop("ids"), read_vocabulary())
    assert sorted(map(tuple, token_ids(table, read_vocabulary()).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def clusters_in_turn(vectors, count, rounds):
    """Lloyd's algorithm with Python integers, one vector after another."""
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centroids = [whole[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def test_clusters_equal_distances_in_turn(spark):
    draw = np.random.default_rng(6)
    vectors = [(i, draw.integers(-2, 3, 8).astype(float).tolist()) for i in range(400)]  # few values, so many distances tie
    vectors += [(500 + i, vectors[0][1]) for i in range(50)] + [(600, [30_000.5] * 8), (601, [-0.001] * 8)]
    strange = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8, [1.0], [1e300] * 8]
    rows = [(i, v, 0) for i, v in [*vectors, *((900 + i, v) for i, v in enumerate(strange))]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = cluster_vectors(table, clusters=12, dimensions=8)
    want, centroids = clusters_in_turn(vectors, 12, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == want
    assert found.centroids.tolist() == centroids
    few = cluster_vectors(table.where(F.col("vec_id") < 3), dimensions=8)
    assert {(r.cluster, r.distance) for r in few.assigned.collect()} == {(0, 0), (1, 0), (2, 0)}
    assert cluster_vectors(table.limit(0), dimensions=8).assigned.count() == 0
