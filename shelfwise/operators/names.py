"""Product name hygiene: spelling variants and near-identical name clusters.

Shops type the same product with different case, spacing or small typos.
Names are first reduced to distinct texts per shop (a small set next to the
rows), so the Python step that normalizes Unicode runs once per name, in
Arrow batches.

Clusters link names within edit distance 2. Candidate pairs come from an
exact blocking rule instead of comparing all pairs: split a name into four
segments; a name within two edits of it must contain two of them unchanged.
Characters inserted in or deleted from the other two shift them, each by one
place, or one of the two by two. So a key covers half of a name, and names that
only share a common word do not meet. Each name emits 6 keys to be found by
names of its length or longer, and 27 to find such that are no longer than it;
only matching pairs are verified with Spark's ``levenshtein``.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from itertools import combinations, product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shelfwise.operators.components import components
from shelfwise.session import stored

MIN_CLUSTER_LENGTH = 8
MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 2


@pandas_udf(StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """NFC form, trimmed, inner white space collapsed to one space, lower-cased."""
    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()).lower())


def by_normal_name(rows: DataFrame) -> DataFrame:
    """``rows`` with the normal form of ``product``; those without a name, or with a blank one, are left out."""
    return rows.where(F.col("product").isNotNull()).withColumn("product", normal_form("product")).where("product != ''")


def product_texts(**tables: DataFrame) -> DataFrame:
    """Distinct (table, source, row_id, shop, product) over raw tables, non-null products."""
    parts = [t.where(F.col("product").isNotNull())
             .select(F.lit(name).alias("table"), "source", "row_id", "shop", "product")
             for name, t in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def name_forms(texts: DataFrame) -> DataFrame:
    """Per shop and raw name: how many rows carry it, and its normal form."""
    per_name = texts.groupBy("shop", "product").agg(F.count(F.lit(1)).alias("lines"))
    return per_name.withColumn("normal", normal_form("product"))


def product_name_variants(texts: DataFrame) -> DataFrame:
    """Normal forms of a shop reached by two or more distinct raw names."""
    forms = name_forms(texts)
    grouped = forms.groupBy("shop", "normal").agg(
        F.array_sort(F.collect_list("product")).alias("variants"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    return grouped.where(F.size("variants") >= 2).select("shop", "normal", "variants", "lines")


def _shifts() -> list[tuple[int, ...]]:
    """``first, second, before, between, after`` for two unchanged segments and the places that edits in the other two add around them.

    Two edits in one segment count as one in each of two that lie on the same
    side, so a change of one place for each segment covers all. The longer of
    two names looks for the other, so no case shortens it.
    """
    found = set()
    for first, second in combinations(range(SEGMENTS), 2):
        others = [i for i in range(SEGMENTS) if i not in (first, second)]
        for changes in product((-1, 0, 1), repeat=MAX_EDITS):
            places = [0, 0, 0]
            for other, change in zip(others, changes):
                places[(other > first) + (other > second)] += change
            if sum(places) >= 0:
                found.add((first, second, *places))
    return sorted(found)


def _segment(length: Column, i: Column) -> tuple[Column, Column]:
    """1-based start and length of segment ``i`` of a name of ``length``; the last ones take the rest."""
    base, longer_from = F.floor(length / SEGMENTS).cast("int"), SEGMENTS - length % SEGMENTS
    return i * base + F.greatest(F.lit(0), i - longer_from) + 1, base + (longer_from <= i).cast("int")


def _with_keys(names: DataFrame, shifts: list[tuple[int, ...]], name: str) -> DataFrame:
    """``shop, key`` and the name for each of ``shifts``, where the two segments are those of the unshifted name."""
    fields = ("first", "second", "before", "between", "after")
    cases = F.array(*(F.struct(*(F.lit(n).alias(field) for n, field in zip(shift, fields))) for shift in shifts))
    first, second, before, between, after = (F.col(f"shift.{field}") for field in fields)
    length = F.length("normal") - before - between - after
    (start, size), (other_start, other_size) = _segment(length, first), _segment(length, second)
    key = F.xxhash64(length, first, second, F.substring("normal", start + before, size),
                     F.substring("normal", other_start + before + between, other_size))
    return names.withColumn("shift", F.explode(cases)).select("shop", key.alias("key"), F.col("normal").alias(name))


def similar_pairs(normals: DataFrame) -> DataFrame:
    """Pairs (a < b) of a shop's normal forms within two edits, both of 8+ characters."""
    names = normals.where(F.length("normal") >= MIN_CLUSTER_LENGTH).select("shop", "normal")
    shifts = _shifts()
    index = _with_keys(names, [shift for shift in shifts if not any(shift[2:])], "other")
    # Names lie compressed on disk and give many keys each: far more than their file's size tells, so neither side is broadcast.
    found = index.hint("merge").join(_with_keys(names, shifts, "name"), ["shop", "key"])
    # Keys are hashes; the distance decides, so a collision adds no pair.
    return (found.where((F.length("other") < F.length("name")) | (F.col("other") < F.col("name")))
            .where(F.levenshtein("other", "name", MAX_EDITS).between(0, MAX_EDITS))
            .select("shop", F.least("other", "name").alias("a"), F.greatest("other", "name").alias("b")).distinct())


def product_name_clusters(texts: DataFrame) -> DataFrame:
    """Clusters of a shop's normal forms linked by up to two edits, chains included."""
    normals = stored(name_forms(texts).select("shop", "normal").distinct(), "names")
    links = similar_pairs(normals).select(F.struct("shop", F.col("a").alias("normal")).alias("a"), F.struct("shop", F.col("b").alias("normal")).alias("b"))
    roots = components(links).select("node.shop", "node.normal", F.col("root.normal").alias("cluster"))
    labels = normals.join(roots, ["shop", "normal"], "left").withColumn("cluster", F.coalesce("cluster", "normal"))
    sizes = labels.groupBy("shop", "cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["shop", "cluster"]).select("shop", "normal", "cluster", "size")
