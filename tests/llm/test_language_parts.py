"""A long text read in parts has the trigrams of the whole text."""

import random

import numpy as np

from patronage.llm import language


def test_parts_leave_no_seam(monkeypatch):
    draw = random.Random(4)
    texts = ["", " ", "a", "...", "ab", "É. x", *("".join(draw.choices("abÄß .,7\n", k=draw.randint(1, 80))) for _ in range(200))]
    whole = [language.trigram_buckets(text) for text in texts]
    for size in (1, 2, 7):
        monkeypatch.setattr(language, "_PART_CHARS", size)
        assert all(np.array_equal(language.trigram_buckets(text), want) for text, want in zip(texts, whole))
    assert [len(w) for w in whole[:5]] == [0, 0, 1, 0, 2]
