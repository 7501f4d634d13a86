"""Ranked search for words, by intervals of documents that range maxima bound.

Every task holds blocks of documents.  In a block each word has a posting list
with the documents that hold it and the word's impact on their scores, and a
sparse table over the list finds the largest impact in any range of documents at
once.  The sum of these maxima over the words of a query bounds all scores in an
interval of documents.  A query starts with the whole block, takes the intervals
with the highest bounds, scores the document of the largest impact in each and
goes on with what lies left and right of it, until no bound reaches the best
documents found.  These carry over to the task's next blocks, so later blocks are
mostly skipped.  The result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.tables import with_python, written

# letters, digits and all that is not ASCII stay, A-Z become lower case, the rest parts terms
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order; null has none."""
    return text.translate(_FOLD).split() if text else []


@dataclass(frozen=True)
class SearchSettings:
    """Queries are searched ``pass_queries`` at a time; each pass reads all documents.

    ``block_postings`` and ``block_documents`` bound what a task holds at once.
    ``length_share`` is how much a document's length damps its scores, in hundredths.
    """

    pass_queries: int = 2000
    block_postings: int = 500_000
    block_documents: int = 20_000
    length_share: int = 75


@dataclass(frozen=True)
class Query:
    """Numbers of a query's terms and how often each occurs."""

    terms: np.ndarray
    repeats: np.ndarray


class Block:
    """Posting lists of some documents, one after another, and range maxima over them."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.size = ids[order], len(ids)
        keys = term * self.size + place[document]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.impact = np.append(impact[order], 0)
        longest = int(np.bincount(term).max(initial=1))
        peaks = [np.arange(len(self.keys), dtype=np.int32)]
        for level in range(longest.bit_length() - 1):
            left, right = peaks[-1], np.roll(peaks[-1], -(1 << level))
            peaks.append(np.where(self.impact[right] > self.impact[left], right, left))
        self.peaks = np.stack(peaks)  # [k, i]: where the largest impact of i .. i + 2**k - 1 stands
        self.levels = np.frexp(np.arange(longest + 1))[1] - 1

    def peak(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest impact of each range of postings stands; an empty range gives the end, of impact 0."""
        level = self.levels[high - low]
        left = self.peaks[level, low]
        right = self.peaks[level, np.maximum(high - (1 << np.maximum(level, 0)), 0)]
        best = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(high > low, best, len(self.keys) - 1)


@dataclass
class Ranking:
    """The best documents of a query so far: highest scores first, then smallest ids."""

    count: int
    scores: np.ndarray
    ids: np.ndarray

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores[scores > 0]]), np.concatenate([self.ids, ids[scores > 0]])
        best = np.lexsort((ids, -scores))[: self.count]
        self.scores, self.ids = scores[best], ids[best]

    def may_enter(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        """Whether documents with scores up to ``bounds`` and ids from ``least_ids`` on could still rank."""
        if len(self.scores) < self.count:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (least_ids < self.ids[-1]))


def search_block(block: Block, query: Query, ranking: Ranking) -> None:
    """Add the block's best documents for a query to its ranking."""
    base = query.terms * block.size
    low, high = np.searchsorted(block.keys, base), np.searchsorted(block.keys, base + block.size)
    used = high > low
    base, repeats, low, high = base[used], query.repeats[used], low[used][None, :], high[used][None, :]
    first = np.zeros(1, dtype=np.int64)  # the first document of each interval
    wave = max(1, 4096 // max(1, len(base)))
    bounds, split = _bound(block, base, repeats, low, high)
    while len(bounds):
        open_ = ranking.may_enter(bounds, block.ids[first])
        low, high, first, bounds, split = low[open_], high[open_], first[open_], bounds[open_], split[open_]
        take = max(wave, len(bounds) // 4)
        order = np.argpartition(-bounds, take) if len(bounds) > take else np.arange(len(bounds))
        best, rest = order[:take], order[take:]
        wanted = base + split[best, None]
        middle = np.searchsorted(block.keys, wanted)
        found = block.keys[middle] == wanted
        ranking.add((block.impact[middle] * found) @ repeats, block.ids[split[best]])
        new_low, new_high = np.concatenate([low[best], middle + found]), np.concatenate([middle, high[best]])
        new_first = np.concatenate([first[best], np.minimum(split[best] + 1, block.size - 1)])
        new_bounds, new_split = _bound(block, base, repeats, new_low, new_high)
        low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
        first = np.concatenate([first[rest], new_first])
        bounds, split = np.concatenate([bounds[rest], new_bounds]), np.concatenate([split[rest], new_split])


def _bound(block: Block, base: np.ndarray, repeats: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest score that each interval allows, and its document with the largest impact."""
    if not len(base):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    peaks = block.peak(low, high)
    parts = block.impact[peaks] * repeats
    largest = parts.argmax(axis=1)
    split = block.keys[peaks[np.arange(len(peaks)), largest]] - base[largest]
    return parts.sum(axis=1), np.clip(split, 0, block.size - 1)


def _count_terms(vocabulary: dict[bytes, int]):
    """Length of every document, and counts of the terms that queries ask for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(text)
                found = Counter(filter(vocabulary.__contains__, words))
                lengths.append(len(words))
                terms.extend(map(vocabulary.__getitem__, found))
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), *lists], names=["id", "length", "terms", "counts"])

    return run


def _search(queries: list[Query], weights: np.ndarray, documents: int, total: int, count: int, settings: SearchSettings):
    """The best documents of each query among those of a task."""

    def block_of(batches: list[pa.RecordBatch]) -> Block:
        table = pa.Table.from_batches(batches).combine_chunks()
        lengths = table.column("length").to_numpy()
        document = np.repeat(np.arange(len(table)), table.column("terms").combine_chunks().value_lengths().to_numpy())
        term, times = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        share = settings.length_share
        damping = 100 - share + (share * lengths * documents) // total
        impact = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damping[document]))
        return Block(table.column("id").to_numpy(), document, term, impact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(count, np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

        def search(held: list[pa.RecordBatch]) -> None:
            block = block_of(held)
            for query, ranking in zip(queries, rankings):
                search_block(block, query, ranking)

        held, postings, rows = [], 0, 0
        for batch in batches:
            held.append(batch)
            postings, rows = postings + len(batch.column("terms").flatten()), rows + len(batch)
            if postings >= settings.block_postings or rows >= settings.block_documents:
                search(held)
                held, postings, rows = [], 0, 0
        if rows:
            search(held)
        number = np.repeat(np.arange(len(queries)), [len(r.ids) for r in rankings])
        ids, scores = ([getattr(r, c) for r in rankings] for c in ("ids", "scores"))
        yield pa.RecordBatch.from_pydict({"query": number, "id": np.concatenate(ids), "score": np.concatenate(scores)})

    return run


def _search_pass(docs: DataFrame, texts: list[bytes | None], count: int, settings: SearchSettings) -> DataFrame:
    """(query, id, score): candidates of every query, the best of each task; ``query`` counts the texts from 0."""
    words = [Counter(terms_of(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    counted = written(docs.mapInArrow(_count_terms(vocabulary), "id long, length long, terms array<int>, counts array<int>"))
    size = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([floor(1000 * log((2 * size[0] + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)
    queries = [Query(np.array([vocabulary[t] for t in w], dtype=np.int64), np.array([*w.values()], dtype=np.int64)) for w in words]
    search = _search(queries, weights, size[0], max(1, size[1]), count, settings)
    return counted.where("id is not null and size(terms) > 0").mapInArrow(search, "query long, id long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    count: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """The ``count`` documents with the highest scores for each query text, over all documents.

    A score sums, over the query's terms with repeats, the term's weight (more
    for rare terms) times its damped count in the document (less for long
    documents); all in integers.  Returns the query's id, ``rank`` from 1, the
    document's id and ``score``.  Only scores above 0 rank; equal scores rank by
    ascending id.

    Every row of ``queries`` is a query of its own, also with a null or repeated
    id; one without terms finds nothing.  Null and empty documents match nothing.
    Documents without an id count in the statistics but can't be ranked;
    ids must be integers.  Rows that repeat an id rank separately.
    """
    texts = with_python(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = written(queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"), F.monotonically_increasing_id().alias("row")))
    passes = max(1, ceil(asked.count() / settings.pass_queries))
    found = []
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == number).orderBy("row").toArrow()
        names = docs.sparkSession.createDataFrame(block.select(["query_id", "row"]).append_column("query", pa.array(range(len(block)), pa.int64())))
        best = _search_pass(texts, block.column("text").cast(pa.binary()).to_pylist(), count, settings)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count)
        found.append(ranked.join(F.broadcast(names), "query").select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
        if passes > 1:
            found[-1] = written(found[-1])
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
