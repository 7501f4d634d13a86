"""Removal of long word sequences that occurred earlier in the corpus.

The corpus is read as a de Bruijn graph whose edges are token k-mers: every
``window`` consecutive words of a document.  An edge met twice is a repeated
passage.  The graph is never written out edge by edge:

1. Inside each document, neighbouring k-mers that share a minimiser (the
   smallest hash among the shorter word runs inside them) compact into one
   path piece.  Equal k-mers have equal minimisers wherever they stand, so
   all copies of an edge meet under the same minimiser.
2. Spark aggregates equal pieces to their first source coordinate and joins
   them with the minimisers under which more than one piece stands.  Without
   such a branch a piece repeats as a whole or not at all.
3. Only the first copies of branching pieces are opened into single k-mers,
   each again aggregated to its first source coordinate.
4. The coordinates go back to the documents, where every k-mer that is not
   the first of its kind is marked, so neighbouring pieces join into long
   spans, and the words under them are cut.

Every aggregate combines before the shuffle and keeps one coordinate per key,
so a passage shared by a third of all documents costs no more than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python
from patronage.llm.words import Words, range_hashes, sliding_min, word_slices


class Pieces(NamedTuple):
    """Path pieces of one slice of texts; windows are numbered by their first word."""

    start: np.ndarray  # first window of each piece
    size: np.ndarray  # its number of windows
    anchor: np.ndarray  # the minimiser they share
    content: np.ndarray  # hash of all windows of the piece
    text: np.ndarray  # index of the text each piece belongs to
    windows: np.ndarray  # hash of the window at each word, 0 where none starts


def path_pieces(w: Words, window: int) -> Pieces:
    """Compact the k-mers of each text into runs with a common minimiser.

    A run also ends at ``slack`` windows and before a window that it already
    holds, so that no piece repeats inside itself.
    """
    n, width = len(w.hashes) - window + 1, max(1, window // 2 - 2)
    slack = window - width + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return Pieces(none, none, none.astype(np.uint64), none.astype(np.uint64), none, none.astype(np.uint64))
    at = np.arange(n)
    text = w.text_of_word()
    inside = np.flatnonzero(text[:n] == text[window - 1 :])
    windows = np.zeros(n, dtype=np.uint64)
    windows[inside] = range_hashes(w.hashes, inside, inside + window)
    runs = np.arange(n + slack - 1)
    anchors = sliding_min(range_hashes(w.hashes, runs, runs + width), slack)[inside]
    kept, owner = windows[inside], text[inside]
    cut = np.ones(len(inside), dtype=bool)
    cut[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    for lag in range(1, slack):
        cut[lag:] |= kept[lag:] == kept[: len(kept) - lag] if lag < len(kept) else False
    at = np.arange(len(inside))
    cut |= (at - np.maximum.accumulate(np.where(cut, at, 0))) % slack == 0
    first = np.flatnonzero(cut)
    size = np.diff(np.append(first, len(inside)))
    return Pieces(inside[first], size, anchors[first], range_hashes(kept, first, first + size), owner[first], windows)


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Index of the first row of each combination of keys, in row order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return np.sort(order[new])


def _emit(ids: pa.Array, w: Words, text: np.ndarray, word: np.ndarray, keys: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of keys with their source coordinate: document id and word number."""
    arrays = [pa.array(k.view(np.int64)) for k in keys]
    place = pa.array((word - w.first[text]).astype(np.int32))
    return pa.RecordBatch.from_arrays([*arrays, ids.take(pa.array(w.rows[text])), place], names=["anchor", "content", "id", "word"])


def _read_pieces(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches):
        for batch in batches:
            for w in word_slices(batch.column("text")):
                p = path_pieces(w, window)
                one = _first_of_each(p.text, p.anchor, p.content)
                yield _emit(batch.column("id"), w, p.text[one], p.start[one], [p.anchor[one], p.content[one]])

    return read


def _marks(column: pa.Array, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column over the texts of a slice to (global word index, value)."""
    lists = column.slice(int(w.rows[0]), len(w.rows))
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(w.first[:-1], sizes), values


def _piece_marks(column: pa.Array, w: Words, p: Pieces) -> np.ndarray:
    """Per piece: 0 seen before, 1 the first of its kind, 2 the same but on a branch."""
    offset, coded = _marks(column, w)
    mark = np.zeros(len(w.hashes) + 1, dtype=np.int8)
    mark[np.minimum(offset + coded // 2, len(w.hashes))] = 1 + coded % 2
    return mark[p.start]


def _windows_of(p: Pieces, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the chosen pieces, and the piece it belongs to."""
    size = p.size[which]
    piece = np.repeat(which, size)
    return p.start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size), piece


def _open_branches(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches):
        for batch in batches:
            for w in word_slices(batch.column("text")):
                p = path_pieces(w, window)
                word, piece = _windows_of(p, np.flatnonzero(_piece_marks(batch.column("pieces"), w, p) == 2))
                one = _first_of_each(p.text[piece], p.anchor[piece], p.windows[word])
                word, piece = word[one], piece[one]
                yield _emit(batch.column("id"), w, p.text[piece], word, [p.anchor[piece], p.windows[word]])

    return read


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches):
        for batch in batches:
            known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            for w in word_slices(batch.column("text")):
                p = path_pieces(w, window)
                n = len(w.hashes)
                word, _ = _windows_of(p, np.flatnonzero(_piece_marks(batch.column("pieces"), w, p) != 1))
                seen = np.zeros(n + 1, dtype=np.int64)
                seen[word] = 1
                offset, first = _marks(batch.column("windows"), w)
                seen[np.minimum(offset + first, n)] = 0
                seen[:n][~known[w.rows][w.text_of_word()]] = 0
                word = np.flatnonzero(seen[:n])
                edge = np.zeros(n + 1, dtype=np.int64)
                edge[word] += 1
                edge[word + window] -= 1
                gone = np.cumsum(edge)[:n] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(w.rows)),
                        pa.array(np.diff(w.first)),
                        pa.array(removed),
                        join_words(w, ~gone),
                    ],
                    names=["id", "n_words", "n_removed", "kept_text"],
                )

    return read


def join_words(w: Words, keep: np.ndarray) -> pa.Array:
    """The chosen words of each text, joined by single spaces."""
    starts, ends, text = w.starts[keep], w.ends[keep], w.text_of_word()[keep]
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    edge = np.zeros(len(w.data) + 2, dtype=np.int8)
    edge[starts] += 1
    stops = ends + ~last  # the white space after a word stands for the joining space
    np.subtract.at(edge, stops, 1)
    data = np.append(w.data, np.uint8(32))
    data[ends[~last]] = 32
    sizes = np.zeros(len(w.rows), dtype=np.int64)
    np.add.at(sizes, text, stops - starts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Cut every word that lies in ``window`` words whose sequence also starts earlier.

    "Earlier" means in a document with a smaller id, or further up in the same
    document; windows are judged on the texts as given.  Returns one row per
    row of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the
    other words joined by one space).

    A null text has no words.  Rows without an id are kept whole and count as
    nobody's earlier copy.  Rows that repeat an id share its coordinates, so
    equal rows with the same id keep the same words.
    """
    key = docs.schema[id_col].dataType.simpleString()
    rows = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    place = f"anchor long, content long, id {key}, word int"

    def first_places(places: DataFrame) -> DataFrame:
        return places.where("anchor is not null").groupBy("anchor", "content").agg(F.min_by("word", "id").alias("word"), F.min("id").alias("id"))

    pieces = first_places(rows.where("id is not null").mapInArrow(_read_pieces(window), place))
    # every column of the pieces is used here too, so that Spark shuffles them once for both sides of the join
    anchors = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.max("word").alias("word"), F.max("id").alias("id"))
    branching = anchors.where("n > 1 and word >= 0 and id is not null").select("anchor", F.lit(1).alias("branch"))
    coded = (F.col("word") * 2 + F.coalesce("branch", F.lit(0))).alias("code")
    firsts = pieces.join(branching, "anchor", "left").select("id", coded).groupBy("id").agg(F.collect_list("code").alias("pieces"))
    marked = rows.join(firsts, "id", "left").select("id", "text", "pieces")
    opened = first_places(marked.mapInArrow(_open_branches(window), place))
    windows = opened.groupBy("id").agg(F.collect_list("word").alias("windows"))
    cut = marked.join(windows, "id", "left").select("id", "text", "pieces", "windows")
    out = cut.mapInArrow(_cut(window), f"id {key}, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)
