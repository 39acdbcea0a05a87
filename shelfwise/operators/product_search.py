"""Search product names by words, with a word index for each shop."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from shelfwise.operators.ordering import top_k

REPEATS = 1.2  # how soon further occurrences of a word stop to count
LENGTH = 0.75  # how much long names are held back


def words_of(text: str | None) -> list[str]:
    """The words of a text: runs of letters and decimal digits, in lower case and without accents."""
    plain = (c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.category(c).startswith("M"))
    return "".join(c if c.isalpha() or c.isdecimal() else " " for c in plain).split()


@pandas_udf(ArrayType(StringType()))
def name_words(names: pd.Series) -> pd.Series:
    return names.map(words_of)


def word_index(names: DataFrame) -> DataFrame:
    """A row for each word of each of ``names`` (distinct ``shop, product``): how often it occurs, and its weight.

    Rare words of a shop weigh more. ``share`` is what the word adds to the
    score of a search for it.
    """
    split = names.withColumn("words", name_words("product"))
    shops = split.groupBy("shop").agg(F.count("*").alias("names"), F.avg(F.size("words")).alias("mean"))
    held = (split.select("shop", "product", F.size("words").alias("length"), F.explode("words").alias("word"))
            .groupBy("shop", "word", "product", "length").agg(F.count("*").alias("times")))
    known = held.groupBy("shop", "word").agg(F.count("*").alias("holders"))
    weight = F.log(1 + (F.col("names") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damped = F.col("times") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.col("mean"))
    return held.join(known, ["shop", "word"]).join(shops, "shop").select(
        "shop", "word", "product", "times", (weight * (REPEATS + 1) * F.col("times") / damped).alias("share"))


def search_products(index: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best product names of each shop for each of ``searches``, by the sum of the shares of their words.

    Scores have six places; ties go to the first name. Names without any of the words are left out.
    """
    asked = sorted({(text, word) for text in searches for word in words_of(text)})
    words = index.sparkSession.createDataFrame(asked, "search string, word string")
    # The searches are given as arguments, so their words are few.
    scores = (index.join(F.broadcast(words), "word").groupBy("shop", "search", "product")
              .agg(F.round(F.sum("share"), 6).alias("score")).where("score > 0"))
    return top_k(scores, ["shop", "search"], [F.desc("score"), F.asc("product")], k).select("shop", "search", "rank", "product", "score")
