"""The stages of the corpus pipeline on small made-up documents."""

import os
import uuid

import pytest

import corpus_pipeline
from patronage.llm.bpe import automaton, read_vocabulary

GOOD = [" ".join(f"{topic}{i}" for i in range(40)) for topic in ("river", "stone", "cloud")]
# the last columns have names that the stages use inside
SCHEMA = "doc_id long, source string, lang string, text string, n_chars long, row long, row_key string, document int, file string, key int"


@pytest.fixture
def saved(spark, tmp_path):
    """Writes rows as a table of documents and reads it back."""

    def save(rows):
        path = os.path.join(tmp_path, uuid.uuid4().hex)
        spark.createDataFrame([(*row, 1, "x", 2, "y", 3) for row in rows], SCHEMA).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return save


def _texts(stage, spark, saved, rows):
    docs = saved([(i, "s", "en", text, len(text)) for i, text in rows])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert all((r.row, r.row_key, r.document, r.file, r.key) == (1, "x", 2, "y", 3) for r in kept.collect())
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_quality_judges_each_row_whatever_its_id(spark, saved):
    rows = [(None, GOOD[0]), (None, "too short"), (1, GOOD[1]), (1, "too short"), (2, "too short")]
    assert _texts(corpus_pipeline.keep_good_documents, spark, saved, rows) == sorted([(None, GOOD[0]), (1, GOOD[1])], key=str)


def test_one_row_of_each_group_stays_whatever_its_id(spark, saved):
    rows = [(None, GOOD[0]), (None, GOOD[0]), (1, GOOD[1]), (1, GOOD[1]), (1, GOOD[2]), (None, GOOD[2]), (0, GOOD[2] + " more")]
    want = [(None, GOOD[0]), (1, GOOD[1]), (0, GOOD[2] + " more")]
    assert _texts(corpus_pipeline.keep_one_of_each_group, spark, saved, rows) == sorted(want, key=str)


def test_texts_that_share_most_word_pairs_but_few_longer_runs_stay(spark, saved):
    words = [f"w{i}" for i in range(100)]
    changed = [f"new{i}" if i % 20 == 10 else word for i, word in enumerate(words)]  # 89 of 109 pairs are common, and 71 of 121 runs of five
    assert len(_texts(corpus_pipeline.keep_one_of_each_group, spark, saved, [(0, " ".join(words)), (1, " ".join(changed))])) == 2


def test_personal_data_is_masked_in_every_row(spark, saved):
    rows = [(1, "write to a@b.example"), (1, "write to a@b.example"), (None, "nothing here"), (2, "")]
    want = [(1, "write to <EMAIL>"), (1, "write to <EMAIL>"), (None, "nothing here"), (2, "")]
    assert _texts(corpus_pipeline.hide_personal_data, spark, saved, rows) == sorted(want, key=str)


def test_mix_gives_each_source_its_share(spark, saved):
    docs = saved([(i if i % 7 else None, "ab"[i % 2], "en", "one two three four", 18) for i in range(400)] + [(900, None, None, None, None)])
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        words[r.source] = words.get(r.source, 0) + len(r.text.split())
    # 1600 words in all, shared 5 to 2 among sources of 800 words; the third source is empty
    assert set(words) == {"a", "b"} and abs(words["a"] - 1600 * 5 / 7) < 30 and abs(words["b"] - 1600 * 2 / 7) < 30


def test_run_keeps_good_documents_once_and_encodes_them(spark, tmp_path):
    def text(i):
        return " ".join(f"{word}{i * 7 + k * k}" for k, word in enumerate(["river", "stone", "cloud", "light"] * 10))

    rows = [(i, "ab"[i % 2], "en", f"{text(i)} a{i}@b.example", 1) for i in range(60)]
    rows += [(100 + i, source, lang, t, 1) for i, (_, source, lang, t, _) in enumerate(rows[:20])]  # copies
    rows += [(200 + i, "a", "en", t, 1) for i, t in enumerate([None, "", "too short", "same " * 50])]
    spark.createDataFrame([(*row, 1, "x", 2, "y", 3) for row in rows], SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    machine = automaton(read_vocabulary())
    found = {r.doc_id: machine.decode(r.token_ids) for r in tokens}
    assert found and set(found) <= set(range(60))
    whole = {i: t.replace(f"a{i}@b.example", "<EMAIL>") for i, _, _, t, _ in rows[:60]}
    assert sum(t != whole[i] for i, t in found.items()) <= 2  # a source's budget may end inside one document


def test_stages_take_empty_tables(spark, saved):
    docs = saved([])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").count() == 0
    assert corpus_pipeline.encode(spark, docs, "").count() == 0
