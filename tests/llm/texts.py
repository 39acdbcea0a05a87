"""Small invented tables for the tests of the corpus operators, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
VOCABULARY = {
    "en": "the of and to in is that it was for with as his they at be this have from or one had by word but not what all were we".split(),
    "fr": "le la les des est une dans qui que pour pas sur avec son être été même très où après aussi leurs fait tout comme".split(),
    "de": "der die das und ist nicht ein eine für auf mit sich auch über können würde schön müssen dass wird sein nach".split(),
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "", "", "s", "en"]) for _ in range(words))


def documents(spark: SparkSession, copies: int = 30) -> DataFrame:
    """Texts in three languages, groups of near and exact copies, and odd rows at the end."""
    rng, rows = random.Random(5), []
    for at in range(120):
        lang = ("en", "fr", "de")[at % 3]
        rows.append((sentence(rng, lang, rng.choice([3, 8, 40, 90])), lang))
    base = sentence(rng, "en", 80).split(" ")
    for at in range(copies):
        words = list(base)
        for _ in range(at % 4):
            words[rng.randrange(len(words))] = f"changed{at}"
        rows.append((" ".join(words), "en"))
    rows += [("", "en"), (None, "de"), (" \n\t ", None), ("Same Text here", "en"), ("same text HERE", "en"), ("1234 5678", None),
             ("word", "en"), ("ünï çødé \U0001f600 " * 4, "fr"), ("long " * 20_000, "en")]
    table = [(at, text, lang, None if at % 11 == 0 else f"s{at % 5}", None if text is None else len(text)) for at, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(table + [table[3], (None, "a row without an id", "en", "s1", 19)], SCHEMA)


def none(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
