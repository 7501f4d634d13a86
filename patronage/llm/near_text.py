"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct shingles, runs of a few words.  Each of
the sketch's registers keeps the minimum of an exponentially distributed hash over the
set, on a truncated scale of exponentially spaced values, so sketches of
parts merge by the larger register and equal registers are as likely as the
sets are similar.

1. Bands of registers are compared through Spark: sets that share all
   registers of a band become candidates of the smallest set among them.
2. All candidates of one set form a group, which holds every two sets that
   share a band.  Groups are cut into blocks of bounded size; each pair of
   blocks is one task's work.
3. Inside a task the registers give the most likely similarity of every pair
   at once.  Pairs that may reach the threshold are compared on their full
   sets.  Only enough links to connect the block leave the task.
4. The links' connected components are the duplicate groups.

Equal sets are one candidate, however many documents hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.tables import with_python, written
from patronage.llm.words import Words, range_hashes, word_slices


@dataclass(frozen=True)
class SketchSettings:
    """Register scale and banding.

    With 48 bands of 7 registers a pair of similarity 0.8 shares no band with
    probability 1.2e-5, and one of similarity 0.3 shares one with 0.01.
    """

    bands: int = 48
    band_registers: int = 7
    base: float = 1.001
    rate: float = 20.0
    top: int = 65534
    block_sets: int = 400
    block_shingles: int = 2_000_000

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


_random = np.random.Generator(np.random.PCG64(77))
_MULTIPLY = _random.integers(0, 2**31, 4096, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _random.integers(0, 2**32, 4096, dtype=np.uint32)


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and their bounds.

    A text of fewer than ``size`` words has one shingle, all its words; one
    without words has none.
    """
    counts = np.diff(w.first)
    starts = np.flatnonzero(np.arange(len(w.hashes)) + size <= np.repeat(w.first[1:], counts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = np.concatenate([starts, w.first[short]])
    end = np.concatenate([starts + size, w.first[short + 1]])
    text = np.concatenate([w.text_of_word()[starts], short])
    hashes = range_hashes(w.hashes, begin, end)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(w.rows) + 1))


def sketch(hashes: np.ndarray, bounds: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """SetSketch registers, one row per set; empty sets have zeros.

    The smallest of a set's exponential hashes belongs to its smallest
    uniform hash, so only that one is turned into a register value.
    """
    least = np.full((settings.registers, len(bounds) - 1), 2**32 - 1, dtype=np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(settings.registers):
            least[i, filled] = np.minimum.reduceat(short * _MULTIPLY[i] + _ADD[i], bounds[filled])
    exponential = -np.log1p(-(least.T + 0.5) / 2**32) / settings.rate
    registers = np.floor(1 - np.log(exponential) / np.log(settings.base))
    registers[np.diff(bounds) == 0] = 0
    return np.clip(registers, 0, settings.top + 1).astype(np.uint16)


def likely_similarity(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of all pairs, given their registers and set sizes.

    For a base near 1, the left register is larger with probability u - v*J,
    smaller with v - u*J and equal with J, where u and v are the shares of
    the two sizes in their sum; the likelihood's maximum solves a quadratic.
    """
    n, m = registers.shape
    larger = np.zeros((n, n), dtype=np.int32)
    for column in registers.T:
        larger += column[:, None] > column[None, :]
    smaller = larger.T
    equal = m - larger - smaller
    u = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    v = 1 - u
    b = u**2 * (equal + smaller) + v**2 * (equal + larger)
    return (b - np.sqrt(np.maximum(0, b**2 - 4 * (u * v) ** 2 * m * equal))) / (2 * u * v * m)


def common_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    _, column = np.unique(number[shared], return_inverse=True)
    owner = owner[shared]
    common = np.diag(np.diff(bounds)).astype(np.float64)
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [at, at + step])
        has = np.zeros((n, step), dtype=np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        part = has @ has.T
        np.fill_diagonal(part, 0)
        common += part
    return common


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row of a symmetric link matrix, and the first row that it can reach."""
    n = len(linked)
    label, before = np.arange(n), None
    linked = linked | np.eye(n, dtype=bool)
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], n).min(axis=1)
        label = label[label]
    return np.arange(n), label


def _signatures(settings: SketchSettings, shingle_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_slices(batch.column("text"), lower=True):
                hashes, bounds = shingle_sets(w, shingle_words)
                sizes, n = np.diff(bounds), len(w.rows)
                keys = sketch(hashes, bounds, settings).astype(np.uint64).reshape(-1)
                starts = np.arange(0, len(keys), settings.band_registers)
                bands = range_hashes(keys, starts, starts + settings.band_registers)
                bands += np.tile(np.arange(settings.bands, dtype=np.uint64), n)  # bands never meet each other
                lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * settings.bands, pa.array(bands.view(np.int64)))
                whole = pa.array(range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64), mask=sizes == 0)
                ids = batch.column("id").take(pa.array(w.rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), whole, lists], names=["id", "n_shingles", "node", "bands"])

    return read


def _confirm(settings: SketchSettings, percent: int, shingle_words: int):
    def links(table: pa.Table) -> pa.Table:
        parts = [(shingle_sets(w, shingle_words), w) for w in word_slices(table.column("text"), lower=True)]
        sets = [h[b[i] : b[i + 1]] for (h, b), _ in parts for i in range(len(b) - 1)]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        hashes, sizes = np.concatenate(sets), np.diff(bounds)
        nodes = range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
        # six deviations of the estimate below the threshold
        least = percent / 100 - 6 * np.sqrt(percent / 100 * (1 - percent / 100) / settings.registers)
        maybe = likely_similarity(sketch(hashes, bounds, settings), sizes) >= least
        np.fill_diagonal(maybe, False)
        live = np.flatnonzero(maybe.any(axis=1))
        if not len(live):
            return pa.table({"a": nodes[:0], "b": nodes[:0]})
        live_bounds = np.concatenate([[0], np.cumsum(sizes[live])])
        common = common_counts(np.concatenate([sets[i] for i in live]), live_bounds)
        union = sizes[live][:, None] + sizes[live][None, :] - common
        row, root = spanning_links(maybe[np.ix_(live, live)] & (100 * common >= percent * union))
        return pa.table({"a": nodes[live][row], "b": nodes[live][root]})

    return links


def near_duplicate_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    shingle_words: int = 5,
    settings: SketchSettings = SketchSettings(),
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    A shingle is a run of ``shingle_words`` words, compared with A-Z in lower
    case; a shorter text is one shingle.  Returns one row per row of
    ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included) and ``kept`` (whether that is its own).

    Null texts and texts without words have no shingles and link with
    nothing.  A row without an id takes part in no group: its
    ``component_id`` is null and it is kept.  Rows that repeat an id and a
    text belong to the same group.
    """
    rows = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = docs.schema[id_col].dataType.simpleString()
    signatures = written(rows.mapInArrow(_signatures(settings, shingle_words), f"id {key}, n_shingles long, node long, bands array<long>"))
    sets = written(
        signatures.where("node is not null and id is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    )
    entries = sets.select("node", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    candidates = entries.join(leaders, "band").select("leader", "node").distinct()

    # equal blocks of each group, and one group of rows for each pair of blocks
    members = written(candidates.join(sets.select("node", "id", "n_shingles"), "node"))
    blocks = members.groupBy("leader").agg(
        F.ceil(F.greatest(F.count("*") / settings.block_sets, F.sum("n_shingles") / settings.block_shingles)).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    placed = members.join(blocks, "leader").select("id", "leader", "blocks", block.alias("own"))
    pairs = (
        # the groups grow with the corpus, so they are never broadcast
        rows.join(placed.hint("merge"), "id")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 or own != other")
        .select("text", "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = pairs.groupBy("leader", "low", "high").applyInArrow(_confirm(settings, percent, shingle_words), "a long, b long")
    groups = connected_components(links).withColumnRenamed("component", "group").join(sets.select("node", "id"), "node")
    first = groups.groupBy("group").agg(F.min("id").alias("group_id"))
    found = sets.select("node", F.col("id").alias("first_id")).join(groups.join(first, "group").select("node", "group_id"), "node", "left")
    out = signatures.select("id", "n_shingles", "node").join(found, "node", "left")
    out = out.withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("group_id", "first_id", "id")))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))

