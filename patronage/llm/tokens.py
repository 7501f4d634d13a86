"""Token ids of whole texts by the tiktoken library, for jobs that only need the ids.

The ids equal those of ``bpe.encode_texts`` on the same vocabulary, at about a
third of its time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.bpe import WORDS, Vocabulary, automaton
from patronage.llm.tables import with_python


class TextEncoder:
    """A tiktoken encoding of a byte-level vocabulary whose ids follow its merge order."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        merged = [new for _, _, new in vocabulary.merges]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        special = dict(vocabulary.special)
        ranks = {label: i for i, label in enumerate(vocabulary.labels) if i not in special.values()}
        self.vocabulary = vocabulary
        self.encoding = tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:  # a run of white space too long for its regular expressions
            return automaton(self.vocabulary).encode(text)


def token_ids(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """(id, token ids) of each whole text; null and empty texts have none."""
    key = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(t.as_py() or "") for t in part.column("text")]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))], names=["id", "ids"])

    source = with_python(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {key}, ids array<int>").toDF(id_col, ids_col)
