"""Packing documents into training windows of several lengths, without padding.

Window lengths are powers of two, the tiers.  What a document has beyond whole
windows of the longest tier goes to the shortest tier that holds it.  Tiers are
packed from the longest down: a window takes one document of its own tier, and
its gap is filled from the documents left, the longest that fit first.  When none
fits, one is cut to close the gap, and its rest goes back to its own, shorter
tier.  So windows are full, most documents stay whole, and only the last window of
a task may fall short; that one is cut into shorter powers of two.

The windows of a task are then dealt to step groups, longest first and always to
the group with the fewest tokens, so that training steps do equal work.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python

# (document, start, length) of a run of tokens
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PackingSettings:
    """``longest`` and ``shortest`` are the tiers' limits, both powers of two.

    Documents are packed together until they hold ``pack_tokens``; step groups
    hold about ``step_tokens`` each.
    """

    longest: int = 2048
    shortest: int = 256
    pack_tokens: int = 4_000_000
    step_tokens: int = 65_536
    end_id: int = 1


def fill_windows(lengths: list[int], settings: PackingSettings) -> list[list[Piece]]:
    """Cut documents of the given lengths into windows; each holds a power of two of tokens in all."""
    windows: list[list[Piece]] = []
    left: list[Piece] = []  # as (length, document, start), shortest first
    for document, length in enumerate(lengths):
        whole = length - length % settings.longest
        windows.extend([(document, start, settings.longest)] for start in range(0, whole, settings.longest))
        if length > whole:
            left.append((length - whole, document, whole))
    left.sort()
    while left:
        length, document, start = left.pop()
        size = max(settings.shortest, 1 << (length - 1).bit_length())
        window, gap = [(document, start, length)], size - length
        while gap and left:
            at = bisect_right(left, gap, key=_length) - 1
            if at >= 0:
                length, document, start = left.pop(at)
            else:
                rest, document, start = left.pop(0)
                length = gap
                insort(left, (rest - gap, document, start + gap))
            window.append((document, start, length))
            gap -= length
        windows.extend(_powers_of_two(window, size - gap) if gap else [window])
    return windows


def _length(piece: Piece) -> int:
    return piece[0]


def _powers_of_two(window: list[Piece], tokens: int) -> list[list[Piece]]:
    """Cut the pieces of a window that is not full at the binary digits of its length."""
    ends = [tokens & -(1 << bit) for bit in range(tokens.bit_length() - 1, -1, -1) if tokens >> bit & 1]
    out: list[list[Piece]] = [[] for _ in ends]
    at = 0
    for document, start, length in window:
        while length:
            number = bisect_right(ends, at)
            part = min(length, ends[number] - at)
            out[number].append((document, start, part))
            at, start, length = at + part, start + part, length - part
    return out


def deal_to_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """The step group of each window, so that groups hold about as many tokens each."""
    loads = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    heapify(loads)
    out = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=lambda w: -sizes[w]):
        load, step = loads[0]
        out[window] = step
        heapreplace(loads, (load + sizes[window], step))
    return out


def pack_documents(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Pack every document's token ids, with ``end_id`` behind them, into windows.

    Returns one row per piece of a document: its id, ``start`` (tokens of the
    document before it), ``token_ids``, ``doc_tokens`` (of the document, the end
    included), ``sequence_id``, ``offset`` (in that window), ``window`` (tokens of
    the window, always a power of two) and ``step_group``.  Pieces of one document
    may stand in different windows; each token is in exactly one piece.

    Documents are packed with others of the same task, so nothing is shuffled;
    window numbers depend on how the table is split over tasks.  Null and empty
    documents consist of the end alone.  Null and repeated ids are packed row by row.
    """
    key = tokens.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = step = TaskContext.get().partitionId() << 36
        ids, documents, held = [], [], 0
        for batch in batches:
            for row in range(len(batch)):
                value = batch.column("ids")[row]
                found = value.values.to_numpy() if value.is_valid else np.zeros(0, np.int32)
                documents.append(np.append(found, np.int32(settings.end_id)))
                ids.append(batch.column("id")[row])
                held += len(documents[-1])
                if held >= settings.pack_tokens:
                    packed, sequence, step = _pack(ids, documents, sequence, step, settings)
                    yield from packed
                    ids, documents, held = [], [], 0
        if documents:
            yield from _pack(ids, documents, sequence, step, settings)[0]

    source = with_python(tokens).select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    schema = f"id {key}, start long, token_ids array<int>, doc_tokens long, sequence_id long, offset long, window long, step_group long"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _pack(
    ids: list[pa.Scalar], documents: list[np.ndarray], sequence: int, step: int, settings: PackingSettings
) -> tuple[Iterator[pa.RecordBatch], int, int]:
    """The pieces of some documents, and the next free numbers of a window and a step group."""
    windows = fill_windows([len(d) for d in documents], settings)
    sizes = [sum(length for _, _, length in w) for w in windows]
    steps = deal_to_steps(sizes, settings.step_tokens)
    order = sorted(range(len(windows)), key=steps.__getitem__)

    def batches() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(order), 256):
            rows, parts = [], []
            for number, window in enumerate(order[at : at + 256], sequence + at):
                offset = 0
                for document, start, length in windows[window]:
                    parts.append(documents[document][start : start + length])
                    rows.append((document, start, len(documents[document]), number, offset, sizes[window], step + steps[window]))
                    offset += length
            document, *columns = zip(*rows)
            start, *rest = (pa.array(c, pa.int64()) for c in columns)
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts), pa.int32()))
            names = ["id", "start", "token_ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
            yield pa.RecordBatch.from_arrays([pa.array([ids[d] for d in document], ids[0].type), start, lists, *rest], names=names)

    return batches(), sequence + len(windows), step + max(steps) + 1
