"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built-in SQL functions.  Quantifiers are possessive and a run is only
entered at its start, so the time for a text grows with its length, whatever it holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of a text of at most 19 digits pass the Luhn check."""
    digits = F.lpad(_digits(match), 19, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    places = [F.substring(doubled if i % 2 == 0 else digits, i, 1).cast("int") for i in range(1, 20)]
    return reduce(lambda x, y: x + y, places) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether a bank account number gives 1 modulo 97: four leading characters last, letters as 10 to 35."""
    plain = F.upper(F.replace(match, F.lit(" "), F.lit("")))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = lambda c: F.when(c <= "9", F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c <= "9", 10).otherwise(100) + code(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


def _small_parts(match: Column) -> Column:
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _has_digits(least: int, most: int):
    return lambda match: F.length(_digits(match)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  Spans need the sure score: `score`, plus 0.3 if a context word stands near."""

    name: str
    hint: str
    pattern: str
    valid: object
    score: float
    context: str = ""


SURE = 0.6
PART = 1000

#: Countries by how many characters follow the two check digits of their account numbers.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, codes in IBAN_LENGTHS.items())

KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        r"e-?mail|contact|correo|courriel",
    ),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.7, r"\bip\b|address|server|host"),
    Kind(
        "card",
        "",
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: _has_digits(16, 19)(match) & passes_luhn(match),
        0.8,
        r"card|visa|master|karte|tarjeta|carte",
    ),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(8, 15), 0.7, r"phone|tel|call|mobile|fax|anruf"),
    Kind(
        "iban",
        "",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])",
        passes_mod_97,
        0.8,
        r"iban|account|konto|cuenta|compte|bank",
    ),
    Kind(
        "short_card",
        "",
        r"(?<![0-9])(?<![0-9][ -])3[4-7][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?![ -]?[0-9])",
        passes_luhn,
        0.4,
        r"card|amex|express|diners|karte|tarjeta|carte",
    ),
    Kind("ssn", "-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda match: F.lit(True), 0.4, r"ssn|social security"),
)


def _matches(text: Column, gaps: Column, kind: Kind) -> Column:
    """The matches of a kind, each with the `gap` of text before it; the gaps are those between all matches."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.when(F.size(gaps) > 1, F.slice(found, 1, F.size(gaps) - 1)).otherwise(F.slice(found, 1, 0))


def _spans(found: Column, kind: Kind) -> Column:
    """Valid matches of a kind as an array of (kind, start, end, score), in characters from 0.

    The lengths of gaps and matches add up to positions, and the last 40 characters before a match are its
    context.  Spans gather in parts of `PART` matches, so that long lists are not copied for each match.
    """
    span = "struct<start: int, end: int, near: boolean>"
    none = F.array().cast(f"array<{span}>")

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["gap"])
        end = start + F.length(one["match"])
        before = lambda: F.right(F.concat(state["before"], one["gap"]), F.lit(40))
        own = F.struct(start.alias("start"), end.alias("end"), F.lower(before()).rlike(kind.context).alias("near")).cast(span)
        kept = F.when(kind.valid(one["match"]), F.array_append(state["spans"], own)).otherwise(state["spans"])
        return F.struct(end.alias("at"), F.right(F.concat(before(), one["match"]), F.lit(40)).alias("before"), kept.alias("spans"))

    def next_part(state: Column, part: Column) -> Column:
        last = state["last"]
        start = F.struct(last["at"].alias("at"), last["before"].alias("before"), none.alias("spans"))
        own = F.aggregate(F.slice(found, part * PART + 1, F.lit(PART)), start, add)
        return F.struct(own.alias("last"), F.array_append(state["parts"], last["spans"]).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("spans"))
    start = F.struct(first.alias("last"), F.array().cast(f"array<array<{span}>>").alias("parts"))
    parts = F.sequence(F.lit(0), F.floor(F.size(found) / PART).cast("int"))
    spans = F.aggregate(parts, start, next_part, lambda state: F.flatten(F.array_append(state["parts"], state["last"]["spans"])))
    score = lambda s: F.least(F.lit(kind.score) + F.when(s["near"], 0.3).otherwise(0.0), F.lit(1.0))
    scored = F.transform(
        spans, lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score(s).alias("score"))
    )
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    return F.when(F.size(found) > 0, F.filter(scored, lambda s: s["score"] >= SURE)).otherwise(empty)


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """`docs` with `spans`: an array of (kind, start, end, score) of the personal data in `text`.

    Positions are in characters, the end excluded; spans stand by kind as given, then by start.
    Spans of one kind don't overlap; those of different kinds may.  Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    gaps = {f"_{kind.name}_gaps": F.when(F.instr(text, kind.hint) > 0, F.split(text, kind.pattern, -1)) for kind in kinds}
    matches = {f"_{kind.name}": _matches(text, F.col(f"_{kind.name}_gaps"), kind) for kind in kinds}
    found = docs.withColumns(gaps).withColumns(matches).withColumn("spans", F.concat(*[_spans(F.col(f"_{kind.name}"), kind) for kind in kinds]))
    return found.drop(*gaps, *matches)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    add = lambda state, s: F.when(
        s["start"] >= state["at"],
        F.struct(
            s["end"].alias("at"),
            F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
        ),
    ).otherwise(state)
    return F.aggregate(order, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
