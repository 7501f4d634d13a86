"""Language proportions of documents by expectation-maximisation.

A document is taken as a mixture: each of its character trigrams comes from
one of the learned languages.  Expectation-maximisation finds the proportions
that make its trigrams most likely.  A language joins the mixture only if it
raises the likelihood by more than a penalty that grows with the logarithm of
the document's length, so most documents end with one language.

The model is a table of trigram frequencies per language, counted over all
labelled texts.  Trigrams are hashed to a fixed number of buckets, so the
table's size depends on the number of languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python

BUCKET_BITS = 16
_PART_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Probability of each trigram bucket (rows) in each language (columns)."""

    languages: tuple[str, ...]
    probability: np.ndarray
    prior: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter, as one lookup table."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigram_buckets(text: str) -> np.ndarray:
    """Bucket of each trigram of lower-case letters; other characters count as one blank."""
    text, found = f" {text.lower()} ", []
    after_letter, codes = True, np.zeros(0, dtype=np.uint32)
    for at in range(0, len(text), _PART_CHARS):  # parts bound the memory; the last two characters go on to the next
        part = np.frombuffer(text[at : at + _PART_CHARS].encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = _letters()[part]
        keep = letter | np.concatenate([[after_letter], letter[:-1]])
        after_letter = letter[-1]
        codes = np.concatenate([codes[-2:], np.where(letter, part, np.uint32(32))[keep]])
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        found.append((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams per language over all rows with a text and a language.

    Tasks send one row per language and bucket that they saw; the driver
    receives at most 65,536 sums per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                total = sums.setdefault(lang.as_py(), np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                np.add.at(total, trigram_buckets(text.as_py()), 1)
        for lang, total in sums.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)), pa.array(total[bucket])], names=["lang", "bucket", "n"]
            )

    rows = with_python(labelled).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((1 << BUCKET_BITS, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    total = table.sum(axis=0)
    used = max(1, int((table.sum(axis=1) > 0).sum()))
    return LanguageModel(languages, (table + smoothing) / (total + smoothing * used), total / max(1.0, total.sum()))


def mixture(model: LanguageModel, counts: np.ndarray, chance: np.ndarray, penalty: float) -> np.ndarray:
    """Proportion of each language in a document.

    ``counts`` has the number of each distinct trigram, ``chance`` its
    probability per language.  Starting from the best single language, the
    language that most improves the mixture is tried next.
    """
    n = counts.sum()
    alone = counts @ np.log(chance) + np.log(np.maximum(model.prior, 1e-12))
    chosen = [int(np.argmax(alone))]
    share, likelihood = np.ones(1), counts @ np.log(chance[:, chosen[0]])
    while len(chosen) < len(model.languages):
        gain = (counts / (chance[:, chosen] @ share)) @ chance / n
        gain[chosen] = 0
        new = int(np.argmax(gain))
        if gain[new] <= 1:
            break
        tried = chance[:, [*chosen, new]]
        part = np.append(share * 0.8, 0.2)
        for _ in range(50):  # expectation: who wrote each trigram; maximisation: their shares
            before, part = part, part * ((counts / (tried @ part)) @ tried) / n
            if np.abs(part - before).max() < 1e-3:
                break
        better = counts @ np.log(tried @ part)
        if better - likelihood <= penalty * np.log(n + 1):
            break
        chosen, share, likelihood = [*chosen, new], part, better
    out = np.zeros(len(model.languages))
    out[chosen] = share
    return out


def infer_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 3.0) -> DataFrame:
    """Per row of ``docs``: the id, ``lang_pred``, ``score`` and ``proportions``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``proportions`` maps every language of the mixture to its share.
    A null text, a text without letters and an untrained model give ``und``,
    0 and an empty map.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[str, float, list[tuple[str, float]]]] = []
            for value in batch.column("text"):
                text = value.as_py()
                buckets = trigram_buckets(text) if text else np.zeros(0, dtype=np.uint32)
                if not len(buckets) or not model.languages or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0, []))
                    continue
                counts = np.bincount(buckets, minlength=1 << BUCKET_BITS)
                seen = np.flatnonzero(counts > 0)
                share = mixture(model, counts[seen].astype(float), model.probability[seen], penalty)
                best = int(np.argmax(share))
                out.append((model.languages[best], float(min(1.0, share[best])), [(model.languages[i], float(share[i])) for i in np.flatnonzero(share)]))
            langs, scores, parts = zip(*out) if out else ((), (), ())
            shares = pa.array(parts, pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), shares], names=["id", "lang_pred", "score", "proportions"]
            )

    key = docs.schema[id_col].dataType.simpleString()
    rows = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {key}, lang_pred string, score double, proportions map<string,double>").withColumnRenamed("id", id_col)
