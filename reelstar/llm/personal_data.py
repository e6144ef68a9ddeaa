r"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

Everything here is a DataFrame expression, and no row leaves its partition.
The kinds, in their order, are

* ``email``, ``ip`` (four parts of at most 255), ``card`` (12 to 19 digits that
  pass the Luhn check) and ``phone`` (``+`` and 9 to 15 digits).  A match that
  passes its check is always reported; words around it change only its score.
* ``iban`` (bank accounts that pass the mod-97 check) and ``ssn`` (3-2-4 digits).
  They are reported when their score reaches ``LEAST_SCORE``.  A number of the
  form of an ``ssn`` needs a word such as "social security" nearby to get there.

Matches of one kind never overlap and are found from left to right; those of
different kinds may overlap.  Positions count code points.  A null or empty
text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
NEARBY = 40

#: Matches whose places are added up together, so that a text with a million matches takes time in proportion.
_TOGETHER = 1000

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


class Kind(NamedTuple):
    """One kind of personal data.

    ``hint`` is a pattern that every text with a match contains.  ``words``
    near a match raise its score by 0.3, and ``against`` lower it by as much.
    """

    name: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float
    words: str
    against: str
    certain: bool = True


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)


def _is_iban(match: Column) -> Column:
    """The account number after its country and check digits, then these, as one number: 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    letter = F.lit(ord("A") - 10)
    remainder = F.aggregate(
        moved, F.lit(0), lambda r, c: F.when(c >= "A", (r * 100 + F.ascii(c) - letter) % 97).otherwise((r * 10 + F.ascii(c) - ord("0")) % 97)
    )
    return F.length(plain).between(15, 34) & (remainder == 1)


# Possessive repeats and the tests for what stands before a match keep the time
# for a text in proportion to its length; they find the same matches as greedy ones.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", lambda m: F.lit(True), 0.7, "e-?mail|contact|write to|address", "example|noreply|no-reply",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, r"\bip\b|host|server|client|login", "version|release|section|chapter",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9][ -]?[0-9]", _is_card, 0.7, "card|visa|credit|debit|payment", "isbn|order|invoice|tracking|serial",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax|whatsapp", "score|offset|utc|gmt",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}", _is_iban, 0.8, "iban|account|bank|transfer", "serial|part number", certain=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]{3}-[0-9]{2}-", lambda m: F.lit(True), 0.3, "ssn|social security|taxpayer", "part|model|order", certain=False,
    ),
)


def _placed(matches: Column) -> Column:
    """Spans of the confirmed matches, each ``(gap, size, score)`` after the match before; a null score is none.

    The lengths are added up in two levels, within blocks and over blocks.
    """
    none = F.array().cast(f"array<{_SPAN}>")

    def span(start: Column, end: Column, x: Column) -> Column:
        return F.struct(start.alias("start"), x["rank"].alias("rank"), end.alias("end"), x["kind"].alias("kind"), x["score"].alias("score"))

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        end = start + x["size"]
        more = F.when(x["score"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(span(start, end, x))))
        return F.struct(end.alias("at"), more.alias("spans"))

    def append(so_far: Column, block: Column) -> Column:
        at = so_far["at"]
        moved = F.transform(block["spans"], lambda s: span(s["start"] + at, s["end"] + at, s))
        return F.struct((at + block["at"]).alias("at"), F.concat(so_far["parts"], F.array(moved)).alias("parts"))

    starts = F.sequence(F.lit(1), F.size(matches), F.lit(_TOGETHER))
    blocks = F.transform(
        starts, lambda i: F.aggregate(F.slice(matches, i, F.lit(_TOGETHER)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    )
    parts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("parts")), append)
    return F.when(F.size(matches) > 0, F.flatten(parts["parts"])).otherwise(none)


def _matches(text: Column, between: Column, kind: Kind, rank: int) -> Column:
    """Every match of a kind's pattern: the characters since the last one, its length and its score if confirmed.

    ``between`` holds the texts around the matches.  It must be a column of its
    own, for an expression would be computed anew for each match.
    """

    def scored(match: Column, i: Column) -> Column:
        around = F.lower(F.concat_ws(" ", F.right(F.get(between, i), F.lit(NEARBY)), F.left(F.get(between, i + 1), F.lit(NEARBY))))
        nearby = F.when(around.rlike(kind.words), 0.3).otherwise(0.0) - F.when(around.rlike(kind.against), 0.3).otherwise(0.0)
        score = F.round(F.least(F.lit(kind.score) + nearby, F.lit(1.0)), 2)
        return score if kind.certain else F.when(score >= LEAST_SCORE, score)

    return F.transform(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda match, i: F.struct(
            F.char_length(F.get(between, i)).alias("gap"),
            F.char_length(match).alias("size"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            F.when(kind.confirms(match), scored(match, i)).alias("score"),
        ),
    )


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, and ``spans`` ordered by start and kind.

    A span has ``start``, ``rank`` (place of its kind in ``KINDS``), ``end``
    (exclusive), ``kind`` and ``score`` (0 to 1).  Other columns are not
    returned, and rows that repeat a key each have their own result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast(f"array<{_SPAN}>")
    for rank, kind in enumerate(KINDS):
        between = F.col(f"between{rank}")
        rows = rows.withColumn(f"between{rank}", F.when(F.col("text").rlike(kind.hint), F.split("text", kind.pattern, -1)))
        rows = rows.withColumn(f"matches{rank}", F.when(F.size(between) > 1, _matches(F.col("text"), between, kind, rank)))
    spans = [F.when(F.col(f"matches{i}").isNull(), none).otherwise(_placed(F.col(f"matches{i}"))) for i in range(len(KINDS))]
    return rows.select(F.col("key").alias(key), F.sort_array(F.concat(*spans)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
