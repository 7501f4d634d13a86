"""Near-duplicate vectors by a forest of random projections.

Each tree splits the vectors again and again at a random direction, until a
leaf is expected to hold about ``leaf_rows``.  Vectors close to a split go to
both sides (spill), and many trees make it unlikely that two near vectors never
share a leaf.  Where many pairs are near, a split would part them whatever its
direction, so such a node stays whole and becomes a leaf of any size.  Leaves
are compared whole, by matrix products; a leaf that many alike vectors fill is
cut into blocks, and each pair of blocks is one task's work.

A pair that meets in several leaves is counted in the first of them only, so
link counts are exact for the pairs found, and no pair ever leaves its task:
each block returns one row per vector.

Only vectors of equal length can be near, so each length has a forest of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.near_text import spanning_links
from patronage.llm.tables import with_python, written


@dataclass(frozen=True)
class ForestSettings:
    """Splits are placed by the medians of at most ``sample_rows`` vectors; every vector is indexed.

    A node is not split if ``alike`` or more of its sampled pairs are near:
    comparing it whole then costs at most ``1 / alike`` comparisons a link.
    """

    trees: int = 8
    leaf_rows: int = 500
    block_rows: int = 1000
    spill: float = 0.01
    sample_rows: int = 20_000
    alike: float = 0.25
    seed: int = 11


@dataclass(frozen=True)
class ProjectionTree:
    """One direction per level, and one threshold for each node of the level; all rows are below an infinite one."""

    directions: np.ndarray
    thresholds: tuple[np.ndarray, ...]

    def leaves(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they reach; a row close to a split reaches both sides."""
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for level, cuts in enumerate(self.thresholds):
            away = (vectors @ self.directions[level])[rows] - cuts[nodes]
            left, right = away < spill, away >= -spill
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


# a length with few vectors needs no split: all of them share one leaf
WHOLE = ProjectionTree(np.zeros((0, 0)), ())


def near_share(vectors: np.ndarray, least: float) -> float:
    """Share of pairs whose cosine is ``least`` or more, among the first vectors; 0 for too few to tell."""
    n = min(len(vectors), 64)
    if n < 8:
        return 0.0
    return (np.count_nonzero(vectors[:n] @ vectors[:n].T >= least) - n) / (n * (n - 1))


def grow_tree(sample: np.ndarray, depth: int, random: np.random.Generator, least: float, alike: float) -> ProjectionTree:
    """Split the sample, which is in random order, at its medians.

    A node that no sampled vector reaches splits at 0, and one where the share
    ``alike`` of all pairs is near does not split.
    """
    directions = random.normal(size=(depth, sample.shape[1]))
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    nodes, thresholds = np.zeros(len(sample), dtype=np.int64), []
    whole = np.zeros(1, dtype=bool)
    for level in range(depth):
        along = sample @ directions[level]
        order, members = np.lexsort((along, nodes)), np.argsort(nodes, kind="stable")
        first = np.searchsorted(nodes[order], np.arange(2**level + 1))
        cuts = np.zeros(2**level)
        filled = np.flatnonzero(np.diff(first))
        cuts[filled] = along[order][(first[filled] + first[filled + 1]) // 2]
        for node in filled[~whole[filled]]:
            whole[node] = near_share(sample[members[first[node] : first[node + 1]][:64]], least) >= alike
        cuts[whole] = np.inf
        thresholds.append(cuts)
        nodes = 2 * nodes + (along >= cuts[nodes])
        whole = np.repeat(whole, 2)
    return ProjectionTree(directions, tuple(thresholds))


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.stack([np.asarray(v, dtype=np.float64) for v in column.to_numpy(zero_copy_only=False)])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(forests: dict[int, list[ProjectionTree]], trees: int, spill: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors, rows, leaves = _unit(part.column("vector")), [], []
                for number, tree in enumerate(forests.get(int(length), [WHOLE])):
                    row, leaf = tree.leaves(vectors, spill)
                    rows.append(row)
                    leaves.append(leaf * trees + number)
                rows, leaves = np.concatenate(rows), np.concatenate(leaves)
                order = np.lexsort((leaves // trees, leaves % trees, rows))
                ends = np.searchsorted(rows[order], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(leaves[order]))], names=[*part.schema.names, "leaves"])

    return run


def _compare(trees: int, least: float):
    def links(key: tuple, table: pa.Table) -> pa.Table:
        _, leaf, low, high = (k.as_py() for k in key)
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        vectors = _unit(table.column("vector").combine_chunks())
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        # an earlier leaf of both, in the order of trees, has counted the pair
        lists = table.column("leaves").combine_chunks()
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), lists.value_lengths().to_numpy())
        earlier = (values % trees < leaf % trees) | ((values % trees == leaf % trees) & (values < leaf))
        _, column = np.unique(values[earlier], return_inverse=True)
        met = np.zeros((len(nodes), int(column.max(initial=-1)) + 1), dtype=np.float32)
        met[owner[earlier], column] = 1
        new = near & (met @ met.T == 0)
        if low != high:  # pairs inside a block belong to the group of that block alone
            new &= block[:, None] != block[None, :]
        _, root = spanning_links(near)
        return pa.table({"node": nodes, "links": new @ copies, "root": nodes[root]})

    return links


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``least`` or more.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links reach, its
    own included) and ``kept`` (whether that is its own).

    Null and zero vectors and those with null or non-finite components link
    with nothing.  Vectors of different lengths are never near.  Equal
    vectors are compared once and count as often as they occur.
    """
    key = vectors.schema[id_col].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # single-precision vectors stay so on disk; every comparison is in double precision
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    rows = written(rows.select("id", F.when(usable, F.col("vector")).alias("vector")).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("vector").alias("vector"))
    nodes = written(nodes)

    forests = {}
    for length, count in nodes.groupBy(F.size("vector")).count().where(F.col("count") > settings.leaf_rows).collect():
        sample = nodes.where(F.size("vector") == length).orderBy("node").limit(settings.sample_rows).select("vector").toArrow().column("vector").combine_chunks()
        depth, random = int(np.ceil(np.log2(count / settings.leaf_rows))), np.random.default_rng(settings.seed)
        forests[length] = [grow_tree(_unit(sample), depth, random, least, settings.alike) for _ in range(settings.trees)]
    place = _place(forests, settings.trees, settings.spill)
    places = with_python(nodes).mapInArrow(place, f"node long, copies long, first_id {key}, vector {kind}, leaves array<long>")
    entries = written(places.select("node", "copies", "vector", "leaves")).withColumn("leaf", F.explode("leaves")).withColumn("length", F.size("vector"))
    blocks = entries.groupBy("length", "leaf").agg(F.ceil(F.count("*") / settings.block_rows).alias("blocks"))
    placed = entries.join(blocks, ["length", "leaf"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("length", "leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "vector", "leaves", "block")
    found = written(pairs.groupBy("length", "leaf", "low", "high").applyInArrow(_compare(settings.trees, least), "node long, links long, root long"))

    counts = found.groupBy("node").agg(F.sum("links").alias("others"))
    groups = connected_components(found, "node", "root").withColumnRenamed("component", "group").join(nodes.select("node", "first_id"), "node")
    first = groups.groupBy("group").agg(F.min("first_id").alias("group_id"))
    known = nodes.select("node", "copies", "first_id").join(counts, "node", "left").join(groups.join(first, "group").select("node", "group_id"), "node", "left")
    out = rows.select("id", "node").join(known, "node", "left")
    links = F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "first_id", "id"))
    out = out.select(F.col("id").alias(id_col), links.alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
