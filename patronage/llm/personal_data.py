"""Personal data in texts: proposed by patterns, confirmed by checks, scored by context.

A pattern proposes spans of each kind.  Checks then drop those that cannot be
real: card numbers by Luhn's digit sum, bank accounts (IBAN), which end at
their country's length, by their remainder modulo 97, addresses and phone numbers by their digits.  Words near
a span raise its score, and kinds that a pattern alone cannot tell, such as
access keys, count only with such words.

Everything is a column expression; a text is read once per kind, and only if
it has a character that the kind needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
LIST_BLOCK = 256
PIECE_CHARS = 512

#: Countries by the length of their account numbers (IBAN), blanks left out.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_address(found: Column) -> Column:
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(10, 15)


def _is_account(found: Column) -> Column:
    """Country and check digits go last, letters count 10 to 35; the whole number leaves 1 modulo 97."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(char == "", rest).when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(turned, F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``needs`` is a pattern that every text with it contains."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column]
    score: float
    context: str


# Runs are matched possessively, and an email or number starts only where its run of characters does
# (or where the last match ended), so each text is read in linear time.  The matches are those of the
# plain patterns, e.g. [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ for emails.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda found: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_address, 0.6, "address|server|host|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, 0.7, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone, 0.7, "phone|call|tel|fax|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", _is_account, 0.7, "iban|account|bank"),
    Kind("key", r"(?<![A-Za-z0-9])[A-Za-z0-9]{24,}+", "[A-Za-z0-9]{24}", lambda found: found.rlike("[0-9]"), 0.3, "token|secret|passw|api.?key"),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column) -> Column:
    """The text in pieces of equal length, so that a place in it is found without reading all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def _cut(pieces: Column, begin: Column, length: Column) -> Column:
    """``length`` characters from the place ``begin`` on, or as many as there are."""
    first = F.floor(begin / PIECE_CHARS).cast("int")
    count = F.floor((begin + length) / PIECE_CHARS).cast("int") - first + 1
    return F.array_join(F.slice(pieces, first + 1, count), "").substr(begin % PIECE_CHARS + 1, length)


def _blocks(items: Column) -> Column:
    """An array in blocks; a running list is copied at each step, so none may grow with the text."""
    starts = F.sequence(F.lit(0), F.floor(F.size(items) / LIST_BLOCK).cast("int"))
    return F.transform(starts, lambda number: F.slice(items, number * LIST_BLOCK + 1, F.lit(LIST_BLOCK)))


def _confirmed(text: Column, kind: Kind) -> Column:
    """Start and end (exclusive, in code points) of each match that passes the kind's check, leftmost first, none overlapping.

    The strings between the matches give their places: first within a block of
    matches, then moved by the length of all blocks before it.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.zip_with(F.split(text, kind.pattern, -1), matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        spans = F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        passed = F.when(kind.check(part["found"]), spans).otherwise(done["spans"])
        return F.when(part["found"].isNull(), done).otherwise(F.struct(end.alias("at"), passed.alias("spans")))

    def placed(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + block["at"])))

        def move(block: Column, by: Column) -> Column:
            return F.transform(block["spans"], lambda span: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end")))

        return F.flatten(F.zip_with(blocks, F.slice(ends, F.lit(1), F.size(blocks)), move))

    local = F.transform(_with(parts, _blocks), lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
    return _with(local, placed)


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind whose score reaches the least one."""

    def scored(match: Column, pieces: Column) -> Column:
        begin = F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.concat_ws(" ", _cut(pieces, begin, match["start"] - begin), _cut(pieces, match["end"], F.lit(CONTEXT_CHARS)))
        bonus = F.when(near.rlike(f"(?i){kind.context}"), 0.3).otherwise(0.0)
        score = F.least(F.lit(1.0), F.lit(kind.score) + bonus)
        return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))

    spans = _with(_pieces(text), lambda pieces: F.transform(_confirmed(text, kind), lambda match: scored(match, pieces)))
    return F.filter(spans, lambda span: span["score"] >= LEAST_SCORE).cast(f"array<{SPAN}>")


def find_personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Array of spans in order of start, then of kind; empty for a null or empty text.

    Each span has ``start`` and ``end`` (exclusive, in code points), ``kind``,
    the kind's ``rank`` and a ``score`` from 0 to 1.
    """
    empty = F.array().cast(f"array<{SPAN}>")
    found = [F.when(text.rlike(kind.needs), _spans_of(text, rank, kind)).otherwise(empty) for rank, kind in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become the first one."""

    def parts_of(pieces: Column, block: Column, begin: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            clean = _cut(pieces, done["at"], span["start"] - done["at"])
            parts = F.concat(done["parts"], F.array(clean, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
            new = F.when(span["start"] < done["at"], done["parts"]).otherwise(parts)
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), new.alias("parts"))

        return F.aggregate(block, F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts")), step, lambda done: F.array_join(done["parts"], ""))

    def whole(pieces: Column, blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.coalesce(F.array_max(block["end"]), F.lit(0)))
        masks = F.transform(blocks, lambda block, i: parts_of(pieces, block, F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0))))
        return F.concat(F.array_join(masks, ""), text.substr(F.array_max(ends) + 1, F.length(text)))

    done = _with(_pieces(text), lambda pieces: _with(_blocks(spans), lambda blocks: whole(pieces, blocks)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``spans`` of personal data of each row of ``docs``."""
    return docs.select(F.col(id_col), find_personal_data(F.col(text_col)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text column; null texts stay null."""
    rows = docs.select(F.struct("*").alias("doc"), find_personal_data(F.col(text_col)).alias("spans"))
    text = masked(F.col("doc").getField(text_col), F.col("spans"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
