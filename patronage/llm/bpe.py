"""Byte-pair encoding by a deterministic automaton, and decoding from its arcs.

The automaton reads tokens: its state is the last token read, and an arc
exists for every token that may follow in a valid encoding.  It starts with
one arc per byte between the byte states.  Each merge ``u v -> w``, in rank
order, then adds one gadget:

* the arc ``v`` leaves state ``u``, since the pair may no longer stand;
* every state that still has an arc ``u`` gets an arc ``w``;
* the new state ``w`` copies the arcs that state ``v`` had before.

Written out, tens of thousands of states with as many arcs each would not
fit.  A state therefore keeps the step at which it copied another one, and an
arc is looked up through these steps and then entered in the transition
table.  A pre-split word has exactly one path through the automaton; it is
found by taking the longest arcs first.  Decoding joins the bytes on the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python

# contractions, letters, digits, other signs (each with a leading blank), white space
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# a blank before white space or the end belongs to what follows it; a word begins at any other blank
_LOOSE_BLANK = re.compile(r" (?=\s|$)")
_SEAM = re.compile(r" (?=\S)")
_CACHED = 500_000
_CACHED_CHARS = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merges in rank order as (left, right, merged) ids, and special strings."""

    labels: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    special: tuple[tuple[str, int], ...]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer file in JSON form.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    ids, to_byte = dict(spec["model"]["vocab"]), byte_characters()
    special = tuple((t["content"], t["id"]) for t in spec["added_tokens"])
    labels = [b""] * (1 + max([*ids.values(), *(i for _, i in special)]))
    for token, i in ids.items():
        labels[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
    for text, i in special:
        labels[i] = text.encode()
    pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    return Vocabulary(tuple(labels), tuple((ids[a], ids[b], ids[a + b]) for a, b in pairs), special)


@dataclass
class TokenAutomaton:
    """The compiled merges of a vocabulary."""

    vocabulary: Vocabulary
    token: dict[bytes, int] = field(default_factory=dict)
    parts: dict[int, tuple[int, int]] = field(default_factory=dict)
    made: dict[int, int] = field(default_factory=dict)  # the step that added a token's state and arcs
    cut: dict[tuple[int, int], int] = field(default_factory=dict)  # the step that removed an arc from a state
    table: dict[int, bool] = field(default_factory=dict)
    shorter: dict[int, int | None] = field(default_factory=dict)  # the longest token that a token begins with
    reach: dict[bytes, int] = field(default_factory=dict)  # length of the longest token by its first bytes
    words: dict[str, bytes] = field(default_factory=dict)
    chunks: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        labels = self.vocabulary.labels
        merged = {new for _, _, new in self.vocabulary.merges}
        special = {i for _, i in self.vocabulary.special}
        for i, label in enumerate(labels):
            if len(label) == 1 and i not in merged and i not in special:
                self.token[label], self.made[i] = i, 0
        for step, (left, right, new) in enumerate(self.vocabulary.merges, 1):
            if new in self.made or left not in self.made or right not in self.made:
                raise ValueError(f"merge {step} makes a token twice or uses one that no earlier merge made")
            self.cut[left, right], self.parts[new], self.made[new] = step, (left, right), step
            self.token[labels[new]] = new
        for label, i in self.token.items():
            self.shorter[i] = next((self.token[label[:n]] for n in range(len(label) - 1, 0, -1) if label[:n] in self.token), None)
            for n in (1, 2, 3):
                self.reach[label[:n]] = max(self.reach.get(label[:n], 0), len(label))

    def _look_up(self, state: int, token: int, step: int) -> bool:
        made, cut, parts = self.made, self.cut, self.parts
        while cut.get((state, token), step + 1) > step:
            if made[token] and made[token] >= made[state]:
                step, token = made[token], parts[token][0]  # added beside the arc of its left part
            elif made[state]:
                step, state = made[state] - 1, parts[state][1]  # copied from the state of its right part
            else:
                return True
        return False

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state`` once all gadgets are in place."""
        if len(self.table) >= 2_000_000:
            self.table.clear()
        known = self.table[state << 32 | token] = self._look_up(state, token, len(self.cut))
        return known

    def path(self, word: bytes) -> list[int]:
        """The arcs of the only path that spells a pre-split word."""
        get, reach, known, labels = self.token.get, self.reach.get, self.table.get, self.vocabulary.labels
        token = get(word)
        if token is not None:
            return [token]
        taken: list[int] = []
        dead = set()  # places from which no path reaches the end
        at, n, token = 0, len(word), None
        while at < n:
            if token is None:  # the longest arc from here; later tries take the next shorter one
                end = min(at + (reach(word[at : at + 3]) or reach(word[at : at + 2]) or 1), n)
                while (token := get(word[at:end])) is None:
                    end -= 1
            else:
                end = at + len(labels[token])
            if end not in dead:
                if not taken:
                    allowed = True
                elif (allowed := known(taken[-1] << 32 | token)) is None:
                    allowed = self.has_arc(taken[-1], token)
                if allowed:
                    taken.append(token)
                    at, token = end, None
                    continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                token = taken.pop()
                at -= len(labels[token])
                token = self.shorter[token]
        return taken

    def _remember(self, cache: dict[str, bytes], text: str, packed: bytes) -> bytes:
        if len(text) <= _CACHED_CHARS:
            if len(cache) >= _CACHED:
                cache.clear()
            cache[text] = packed
        return packed

    def _word(self, word: str) -> bytes:
        """Token ids of a pre-split word as packed 32-bit integers."""
        return self._remember(self.words, word, np.array(self.path(word.encode()), dtype=np.int32).tobytes())

    def _chunk(self, chunk: str) -> bytes:
        """Packed token ids of a blank and what follows it up to the next word's blank."""
        get, word = self.words.get, self._word
        return self._remember(self.chunks, chunk, b"".join([get(w) or word(w) for w in WORDS.findall(" " + chunk)]))

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed token ids of a text without special strings, in parts."""
        chunks = _SEAM.split(text) if _LOOSE_BLANK.search(text) else text.split(" ")
        yield from ((self.words.get(w) or self._word(w)) for w in WORDS.findall(chunks[0]))
        get, chunk = self.chunks.get, self._chunk
        yield b"".join([get(c) or chunk(c) for c in chunks[1:]])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special strings become their own ids."""
        special = dict(self.vocabulary.special)
        if not any(s in text for s in special):
            return np.frombuffer(b"".join(self._plain(text)), dtype=np.int32)
        parts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text)
        packed = ([np.int32(special[p]).tobytes()] if p in special else self._plain(p) for p in parts)
        return np.frombuffer(b"".join(chain.from_iterable(packed)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text on a path's arcs; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.labels.__getitem__, ids)).decode("utf-8", "replace")


_compiled: dict[int, TokenAutomaton] = {}


def automaton(vocabulary: Vocabulary) -> TokenAutomaton:
    """The automaton of a vocabulary, compiled once in each Python process."""
    key = hash(vocabulary)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenAutomaton(vocabulary)
    return _compiled[key]


def _table(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace the text column by the token ids of each whole text.

    A null or empty text has no tokens.  All other columns are kept; one that
    is already called ``ids_col`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [machine.encode(t.as_py() or "") for t in part.column(text_col)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield _table(part.select(rest), ids_col, lists)

    source = with_python(docs).select(*[F.col(f"`{c}`") for c in rest], text_col)
    return source.mapInArrow(run, source.drop(text_col).withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's token ids spell; null ids give an empty text."""
    kept = [c for c in tokens.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [machine.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column(ids_col)]
                yield _table(part, text_col, pa.array(texts, pa.string()))

    source = with_python(tokens).select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, source.withColumn(text_col, F.lit(None).cast("string")).schema)
