"""Find personal data in texts with native expressions.

Patterns propose spans, checks on their digits confirm them, and words just
before a span add to the score of the kinds that digits alone can't prove.
Everything runs in the JVM, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds with fixed rules, in the order of the reports. The possessive
# quantifiers and the look-behinds match the same spans as plain ones, in
# linear time and without recursion.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
# Countries by the length of their account numbers, which tells where an
# account ends when more capitals or digits follow it.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "(?:" + "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}+"
                            for length, codes in _ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"
_ACCOUNT_CHARS = 2 * max(_ACCOUNT_LENGTHS)
PATTERNS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Only the first four characters, so that a false start doesn't hide an account that begins inside it.
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?={_ACCOUNT})[A-Z0-9]{{4}}",
    "local_phone": r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
BASE = ("email", "ip", "card", "phone")
# What a text must contain for a pattern to have a chance; cheaper than the pattern.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "iban": "(?i)iban|account|konto|compte|cuenta|bank",
    "local_phone": r"(?i)phone|tel\b|call|mobile|cell|fax|telefon|téléphone|teléfono",
}
# Scores before the context, what a context word adds, and the least score of a reported span.
PRIOR = {"iban": 0.8, "local_phone": 0.4}
CONTEXT_SCORE = 0.4
LEAST_SCORE = 0.7


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data`` to ``docs``: an array of (kind, start, end, score), by kind, then start.

    Positions count code points, the end is exclusive. Matches of one kind
    don't overlap; a match that fails its check is dropped. A null or empty
    text has an empty array. An existing column of that name is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = [_confirmed(kind, _spans(whole, kind), whole) for kind in PATTERNS]
    return docs.withColumn("personal_data", F.concat(*found))


def _spans(text: Column, kind: str) -> Column:
    """All matches with their places.

    A second pass takes each match together with what lies between it and the
    one before; the running sum of those lengths is where the match ends.
    """
    pattern = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("out"))
    placed = F.aggregate(
        F.arrays_zip(matches.alias("found"), F.transform(steps, F.length).alias("step")), start,
        lambda done, x: F.struct(
            (done["end"] + x["step"]).alias("end"),
            F.concat(done["out"], F.array(F.struct((done["end"] + x["step"] - F.length(x["found"])).alias("start"),
                                                   (done["end"] + x["step"]).alias("end"), x["found"].alias("found")))).alias("out")),
        lambda done: done["out"])
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else F.lit(True)
    return F.when(likely & text.rlike(pattern), placed).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def _accounts(starts: Column, text: Column) -> Column:
    """The valid accounts that begin at ``starts``; of two that overlap, the first."""
    found = F.transform(starts, lambda x: F.struct(
        x["start"].alias("start"), F.regexp_extract(F.substring(text, x["start"] + 1, F.lit(_ACCOUNT_CHARS)), _ACCOUNT, 0).alias("found")))
    spans = F.transform(F.filter(found, lambda x: _valid("iban", x["found"])), lambda x: F.struct(
        x["start"].alias("start"), (x["start"] + F.length(x["found"])).alias("end"), x["found"].alias("found")))
    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int,found:string>>"), lambda done, x: F.when(
        F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) <= x["start"], F.concat(done, F.array(x))).otherwise(done))


def _confirmed(kind: str, spans: Column, text: Column) -> Column:
    kept = _accounts(spans, text) if kind == "iban" else F.filter(spans, lambda x: _valid(kind, x["found"]))

    def scored(x: Column) -> Column:
        score = F.lit(1.0)
        if kind in PRIOR:
            before = F.substring(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS)))
            score = F.lit(PRIOR[kind]) + F.when(before.rlike(CONTEXT_WORDS[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), x["start"].cast("long").alias("start"), x["end"].cast("long").alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))

    return F.filter(F.transform(kept, scored), lambda x: x["score"] >= LEAST_SCORE)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod_97(F.regexp_replace(found, " ", ""))
    return F.lit(True)


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum must divide by 10."""
    places = F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1)))

    def add(total: Column, at: Column) -> Column:
        digit = F.coalesce(F.substr(F.reverse(digits), at, F.lit(1)).try_cast("int"), F.lit(0))
        twice = F.when(at % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _mod_97(account: Column) -> Column:
    """With the first four characters moved to the end and A to Z as 10 to 35, the number must leave 1."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    places = F.sequence(F.lit(1), F.greatest(F.length(turned), F.lit(1)))

    def add(rest: Column, at: Column) -> Column:
        code = F.ascii(F.substr(turned, at, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(places, F.lit(0), add) == 1
