"""Corpus operators against plain computations, on small made-up rows and on a data folder with odd rows."""

import os
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import bpe, language, mixing, near_text, personal_data, quality_model, quality_rules, repeats
from patronage.llm.words import word_slices
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node int, size int"

# made-up texts: empty, blank, tied, repeated, long and in odd characters; node and size clash with inner names
_run = " ".join(f"w{i}" for i in range(40))
TEXTS = [
    None, "", " \n\t", "one", "One", _run, f"x {_run} y", _run, " ".join(["same"] * 60), "é 漢 😀 <|endoftext|>  it's 12!\n\n a",
    f"{_run}\n{_run.upper()}", "word " * 50_000, "mail a.b@c.example or +1 (437) 555-0689", "a  b   c \r\n d",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, _run, None, None, 1, 2)], SCHEMA).cache()


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(os.path.join(sf_dir("odd"), "documents.parquet"))


def words(text):
    return WORD.findall(text or "")


def test_repeated_spans_equal_a_scan_in_order(docs, odd):
    for table in (docs, odd):
        seen, want = set(), {}
        for doc_id, text in sorted((r.doc_id, r.text or "") for r in table.where("doc_id is not null").select("doc_id", "text").collect()):
            found, gone = words(text), set()
            for i in range(len(found) - 19):
                window = tuple(found[i : i + 20])
                gone |= set(range(i, i + 20)) if window in seen else set()
                seen.add(window)
            want[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
        got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeated_spans(table).collect()}
        assert got.pop(None, (40, 0, _run)) == (40, 0, _run)  # a row without an id is kept whole
        assert got == want


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, odd, size):
    def shingles(text):
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    for table in (docs, odd.limit(400)):
        table = table.cache()
        sets = {r.doc_id: shingles(r.text) for r in table.where("doc_id is not null").collect()}
        root = {i: i for i in sets}

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                a, b = sorted((find(a), find(b)))
                root[b] = a
        got = {r.doc_id: tuple(r)[1:] for r in near_text.near_duplicate_documents(table, shingle_words=size).collect()}
        alone = (41 - size, None, True)
        assert got.pop(None, alone) == alone
        assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_tokens_equal_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, vocabulary = tokenizers.Tokenizer.from_file(path), bpe.read_vocabulary(path)
    for row in bpe.decode_tokens(bpe.encode_texts(docs.withColumn("raw", F.col("text")), vocabulary), vocabulary).collect():
        ids = known.encode(row.raw or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, known.decode(ids, skip_special_tokens=False))


def test_text_statistics_equal_plain_counts(docs, odd):
    for table in (docs, odd):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        for row in quality_rules.judge_quality(table).collect():
            text, found = texts[row.doc_id], words(texts[row.doc_id])
            lines = [line for line in text.split("\n") if words(line)]
            runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
            times = Counter(runs)
            repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
            want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
            assert tuple(row)[1:6] == want
            assert row.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
            assert not (row.base_failed and row.kept)


def test_mix_meets_every_budget(docs, odd):
    for table in (docs, odd):
        mixed = mixing.mix_sources(table).collect()
        assert len(mixed) == table.count()
        assert all(0 <= r.taken <= 3 * r.size for r in mixed)
        taken = Counter()
        for r in mixed:
            taken[r.source, r.source_size, r.target] += r.taken
        assert all(abs(n - target) <= 1 for (_, _, target), n in taken.items())
        assert abs(sum(t for _, _, t in taken) - sum(r.size for r in mixed)) < 1e-3
        again = mixing.mix_sources(table.repartition(7)).collect()
        assert sorted(map(str, again)) == sorted(map(str, mixed))
        shown = mixing.mixed_documents(table)
        assert shown.columns == table.columns
        assert sum(len(words(r.text)) for r in shown.collect()) == sum(r.taken for r in mixed)


def test_personal_data_equals_the_plain_patterns(spark, docs):
    # made-up personal data; the card number is a public test number
    texts = ["x@y.zz a@b@c.d 1.2.3.4.5 256.1.1.1 4111 1111-1111 1111 +1 (437) 555-0689", "GB82 WEST 1234 5698 7654 32", "é 😀 q@r.st.", ".@a.b%c@d.e 010.0.0.255"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def real(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in turned) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in found.split(".") if p.isdigit()), "phone": 10 <= len(digits) <= 15}[kind]

    found = {r.doc_id: r for r in personal_data.personal_data(table).collect()}
    for doc_id, text in table.collect():
        want = [(m.start(), kind, m.end()) for kind, p in plain.items() for m in re.finditer(p, text or "") if real(kind, m[0])]
        assert [(s.start, s.kind, s.end) for s in found[doc_id].spans if s.kind in plain] == sorted(want, key=lambda s: (s[0], list(plain).index(s[1])))
    assert [s.kind for s in found[101].spans] == ["iban"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[12] == "mail <EMAIL> or <PHONE>" and masked[0] is None


def test_spans_of_a_text_with_very_many_numbers(spark):
    # made-up text; the matches fill many blocks, and every hundredth is an address
    parts = ["1.2.3.4" if i % 100 == 0 else "é12" for i in range(100_000)]
    text = ",".join(parts)
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.personal_data(table).first().spans
    assert [s.start for s in spans] == [m.start() for m in re.finditer(r"1\.2\.3\.4", text)]
    assert personal_data.mask_personal_data(table).first().text == text.replace("1.2.3.4", "<IP>")


def test_account_numbers_end_at_their_country_s_length(spark):
    # made-up texts around the example numbers of the standard
    numbers = ["GB82WEST12345698765432", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947", "MT84MALT011000012345MTLCAST001S"]
    texts = [(number, f"{before}{number}{after}") for number in numbers for before in ("", "to ") for after in ("", " Please pay", " 2024", " A 1 B", ", X")]
    texts += [(None, "GB82WEST12345698765432X"), (None, "GB82WEST12345698765433 Please"), (None, "GB82WEST1234569876543 2024")]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, number string, text string")
    spans = personal_data.find_personal_data(F.col("text"))
    for row in table.select("number", "text", spans.alias("spans")).collect():
        assert [row.text[s.start : s.end] for s in row.spans if s.kind == "iban"] == ([row.number] if row.number else []), row.text


def test_small_groups_are_judged_within_their_language(spark):
    # made-up words: short ones in two large sources, and languages of long words in small ones
    def text(i, length):
        return " ".join(f"{i * 31 + k:x}".rjust(length + (i + k) % 3, "abcdefghijklmnopqrstuvwxyz"[(i + k) % 26]) for k in range(30 + i % 50))

    rows = [("aa", f"s{i % 2}", text(i, 5)) for i in range(600)]
    rows += [("bb", f"s{i % 3}", text(i, 18)) for i in range(150)]  # enough only when its sources are joined
    rows += [("cc", "s0", text(i, 18)) for i in range(99)] + [("cc", "s1", "too short")]
    rows += [("aa", "s2", text(i, 5)) for i in range(20)] + [("aa", "s2", text(7, 60))]  # judged with the large sources
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    got = {r.doc_id: r for r in quality_rules.judge_quality(table).collect()}
    assert len(got) == len(rows)
    assert [i for i in got if not got[i].kept] == [i for i in got if rows[i][2] == "too short" or i == len(rows) - 1]
    assert all((got[i].distance is None) == (rows[i][0] == "cc") for i in got)


def test_held_out_languages_and_quality(spark, docs):
    folder = sf_dir("0.1")
    table, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(table.where(~held))
    right = language.infer_languages(table.where(held), model).join(table.select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd_rows = {r.doc_id: (r.lang_pred, r.score) for r in language.infer_languages(docs, model).collect()}
    assert odd_rows[0] == odd_rows[1] == odd_rows[2] == ("und", 0.0)

    quality = quality_model.learn_quality(table, labels.where(~held))
    scored = quality_model.score_quality(table, quality).where(held).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.98
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, quality).collect())


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    vocabulary = bpe.read_vocabulary()
    model = language.learn_languages(none)
    quality = quality_model.learn_quality(none, none.withColumn("quality", F.lit(1)))
    for result in (
        repeats.remove_repeated_spans(none), near_text.near_duplicate_documents(none), bpe.encode_texts(none, vocabulary), quality_rules.judge_quality(none),
        mixing.mix_sources(none), personal_data.mask_personal_data(none), language.infer_languages(none, model), quality_model.score_quality(none, quality),
    ):
        assert result.count() == 0


def test_hashes_do_not_depend_on_the_slice():
    texts = pa.array(TEXTS)
    whole = [h for w in word_slices(texts) for h in w.hashes.tolist()]
    assert whole == [h for w in word_slices(texts, slice_bytes=1) for h in w.hashes.tolist()]
    assert len(whole) == sum(len(words(t)) for t in TEXTS)
