"""Vector links, components and the fixity audit on small made-up tables."""

import math
import random

import numpy as np

from patronage.llm.components import connected_components
from patronage.llm.fixity import locate_damage, merkle_tree
from patronage.llm.near_vectors import ForestSettings, near_duplicate_vectors


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + draw.normal(size=16) * 0.05).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(30)]  # equal rows
    strange = [None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0]]
    table = spark.createDataFrame([*vectors, *((3000 + i, v) for i, v in enumerate(strange))], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, settings=ForestSettings(leaf_rows=200, block_rows=50)).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = near.sum(axis=1) - 1
    links = np.array([got[i].n_links for i, _ in vectors])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert all(got[3000 + i].n_links == 0 and got[3000 + i].kept for i in range(len(strange)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    draw = np.random.default_rng(6)
    rows = []
    for length, n in ((16, 900), (24, 600), (5, 40)):
        centres = draw.normal(size=(n // 4, length))
        rows += [(centres[i % len(centres)] + 0.05 * draw.normal(size=length)).tolist() for i in range(n)]
    rows = [np.array(rows[i], dtype=np.float32) for i in draw.permutation(len(rows))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, settings=ForestSettings(leaf_rows=100)).collect()}
    for length in (16, 24, 5):
        ids = [i for i, v in enumerate(rows) if len(v) == length]
        unit = np.array([rows[i] for i in ids], dtype=np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
        links = np.array([got[i] for i in ids])
        assert (links <= want).all() and links.sum() >= 0.9 * want.sum() > 0


def test_links_of_a_large_alike_group_survive_deep_trees(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=64)
    alike = np.sqrt(0.92) * centre / np.linalg.norm(centre) + np.sqrt(0.08 / 64) * draw.normal(size=(1500, 64))
    vectors = np.concatenate([alike, draw.normal(size=(3000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table, settings=ForestSettings(leaf_rows=8))  # trees of depth 10
    want = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    assert 0.9 * want <= sum(r.n_links for r in found.collect()) <= want


def test_audit_finds_each_damaged_record(spark):
    draw = random.Random(5)
    rows, offset = [], 0
    for i in range(3000):  # made-up records of two archives
        content = "x" * draw.randint(0, 900) + str(i)
        rows.append(("a" if i % 3 else "b", offset, content))
        offset += len(content)
    rows += [(None, None, None), (None, None, None)]
    copy = [(a, o, "damaged" if i == 17 else c) for i, (a, o, c) in enumerate(rows) if i != 2000] + [("c", 5, "new")]
    schema = "archive string, offset long, content string"
    original, replica = (merkle_tree(spark.createDataFrame(table, schema)) for table in (rows, copy))
    got = {(r.archive, r.offset, r.status) for r in locate_damage(original, replica).collect()}
    assert got == {(rows[17][0], rows[17][1], "changed"), (rows[2000][0], rows[2000][1], "missing"), ("c", 5, "extra")}
    assert locate_damage(original, original).count() == 0
