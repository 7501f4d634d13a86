"""Text quality by a generalised additive model with pairwise interactions.

The score's log-odds are a sum of lookup tables: one per feature and one per
chosen pair of features, each indexed by the feature's bin.  The tables grow
by boosting: the features take turns, and each turn adds a shallow tree that
sees one feature (later, one pair) and a small step of what is still
unexplained.  Scoring looks up one bin in every table and adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python
from patronage.llm.words import Words, range_hashes, word_slices

FEATURES = (
    "log_words",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "signs",
    "exclamations",
    "bars",
    "distinct_words",
    "distinct_pairs",
    "same_as_previous",
    "line_breaks",
)


@dataclass(frozen=True)
class FitSettings:
    """How the tables are learned; at most ``max_rows`` labelled texts are used."""

    max_rows: int = 20_000
    bins: int = 32
    rounds: int = 300
    pair_rounds: int = 100
    pairs: int = 6
    step: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges per feature, and the tables of features and of feature pairs."""

    edges: tuple[np.ndarray, ...]
    base: float
    tables: tuple[np.ndarray, ...]
    pairs: tuple[tuple[int, int], ...]
    pair_tables: tuple[np.ndarray, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        bins = to_bins(features, self.edges)
        total = np.full(len(features), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def to_bins(features: np.ndarray, edges: tuple[np.ndarray, ...]) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)], axis=1)


def _class_table(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chars.encode())] = 1
    return table


_UPPER = _class_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _class_table("0123456789")
_BREAK = _class_table("\n")
_SHOUT = _class_table("!")
_BAR = _class_table("|")
_SIGN = _class_table("#*$%&<>~^=_{}[]\\@+/")
_LETTER = _class_table("abcdefghijklmnopqrstuvwxyz") + _UPPER
_LETTER[128:] = 1


def text_features(w: Words) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    n, words = len(w.rows), np.diff(w.first)
    text = w.text_of_word()
    size = np.maximum(1, np.bincount(text, w.ends - w.starts, n))

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[w.data])])
        return (sums[w.bounds[1:]] - sums[w.bounds[:-1]]) / size

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, owner))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        return np.bincount(owner[order][new], minlength=n) / np.maximum(1, np.bincount(owner, minlength=n))

    left = np.flatnonzero(text[1:] == text[:-1])
    pairs = range_hashes(w.hashes, left, left + 2)
    same = np.bincount(text[left], w.hashes[left] == w.hashes[left + 1], n)
    columns = [np.log1p(words), size / np.maximum(1, words)]
    columns += [share(t) for t in (_LETTER, _UPPER, _DIGIT, _SIGN, _SHOUT, _BAR)]
    columns += [distinct(w.hashes, text), distinct(pairs, text[left]), same / np.maximum(1, words), share(_BREAK)]
    return np.where(words[:, None] > 0, np.stack(columns, axis=1), 0.0)


def _best_cut(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best single cut of a histogram."""
    if len(gradient) < 2:
        return 0.0, len(gradient)
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (h[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + ridge) - g[-1] ** 2 / (h[-1] + ridge)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree_1d(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Leaf value of each bin in a tree of depth two."""
    out, n = np.zeros(len(gradient)), len(gradient)
    _, middle = _best_cut(gradient, weight, ridge)
    for low, high in ((0, middle), (middle, n)):
        gain, cut = _best_cut(gradient[low:high], weight[low:high], ridge)
        for a, b in ((low, low + cut), (low + cut, high)) if gain > 0 else ((low, high),):
            out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + ridge)
    return out


def _tree_2d(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and cells of the best tree that cuts the rows once and each side's columns once."""
    best = (-1.0, np.zeros_like(gradient))
    for row in range(1, len(gradient)):
        gain, out = 0.0, np.zeros_like(gradient)
        for side in (slice(0, row), slice(row, None)):
            g, h = gradient[side].sum(axis=0), weight[side].sum(axis=0)
            _, cut = _best_cut(g, h, ridge)
            for part in (slice(0, cut), slice(cut, None)):
                total, mass = g[part].sum(), h[part].sum() + ridge
                out[side, part] = total / mass
                gain += total**2 / mass
        if gain > best[0]:
            best = (gain, out)
    return best


def fit_additive_model(features: np.ndarray, labels: np.ndarray, settings: FitSettings = FitSettings()) -> AdditiveModel:
    """Boost the lookup tables on rows of features with labels 0 and 1."""
    wanted = np.append(np.linspace(0, 1, settings.bins + 1)[1:-1], 0.99)
    # the least value, often zero, has a bin of its own
    edges = tuple(np.unique(np.append(np.quantile(c, wanted), c[c > c.min()].min(initial=c.max()))) if len(c) else c for c in features.T)
    bins = to_bins(features, edges)
    sizes = [len(e) + 1 for e in edges]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate / (1 - rate)))
    total = np.full(len(labels), base)
    tables = [np.zeros(s) for s in sizes]

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(settings.rounds):
        for i, size in enumerate(sizes):
            g, h = unexplained()
            step = settings.step * _tree_1d(np.bincount(bins[:, i], g, size), np.bincount(bins[:, i], h, size), settings.ridge)
            tables[i] += step
            total += step[bins[:, i]]

    def tree(i: int, j: int) -> tuple[float, np.ndarray]:
        cell, shape = bins[:, i] * sizes[j] + bins[:, j], (sizes[i], sizes[j])
        g, h = unexplained()
        return _tree_2d(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, h)), settings.ridge)

    gains = {pair: tree(*pair)[0] for pair in combinations(range(len(sizes)), 2)}
    pairs = tuple(sorted(gains, key=gains.get, reverse=True)[: settings.pairs])
    pair_tables = [np.zeros((sizes[i], sizes[j])) for i, j in pairs]
    for _ in range(settings.pair_rounds):
        for (i, j), table in zip(pairs, pair_tables):
            step = settings.step * tree(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return AdditiveModel(edges, base, tuple(tables), pairs, tuple(pair_tables))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", settings: FitSettings = FitSettings()) -> AdditiveModel:
    """Fit the model on labelled texts.

    If more than ``settings.max_rows`` rows have a label, those with the
    smallest hash of their id are used.  Rows with a null id or label are
    left out; a null text counts as empty.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(settings.max_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_slices(batch.column("text")):
                rows = pa.array(text_features(w).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(w.rows)), rows], names=["label", "features"])

    texts = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("label", "text")
    rows = texts.mapInArrow(measure, "label double, features array<double>").collect()
    rows.sort()
    features = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([r["label"] for r in rows]), settings)


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of each row; null texts score as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in word_slices(batch.column("text")):
                score = pa.array(model.score(text_features(w)))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(w.rows)), score], names=["id", "score"])

    key = docs.schema[id_col].dataType.simpleString()
    rows = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {key}, score double").withColumnRenamed("id", id_col)
