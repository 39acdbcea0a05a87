"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates as join
from shelfwise.llm import shingles
from shelfwise.llm.prefix_tree import linked_groups
from shelfwise.operators.components import components

from .texts import LOWER, SCHEMA, documents, none


def groups_of_all_pairs(rows, words, percent):
    sets, root = {}, {}
    for at, row in enumerate(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").translate(LOWER))
        sets[at] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        root[at] = at

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and None not in (rows[a]["doc_id"], rows[b]["doc_id"]) and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                root[top(a)] = top(b)
    lowest = {}
    for at, row in enumerate(rows):
        if row["doc_id"] is not None:
            lowest[top(at)] = min(lowest.get(top(at), row["doc_id"]), row["doc_id"])
    return sorted((row["doc_id"] if row["doc_id"] is not None else -1, len(sets[at]), lowest.get(top(at), -1)) for at, row in enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    docs = documents(spark)
    found = join.near_duplicates(docs, words, percent).collect()
    got = sorted((*(-1 if v is None else v for v in (r["doc_id"], r["n_shingles"])), -1 if r["component_id"] is None else r["component_id"]) for r in found)
    assert got == groups_of_all_pairs(docs.collect(), words, percent)


def test_groups_of_several_cells_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(join, "CELL_SETS", 5)
    docs = documents(spark, copies=40)
    got = {r["doc_id"]: r["component_id"] for r in join.near_duplicates(docs, 4, 85).where("doc_id IS NOT NULL").collect()}
    assert got == {i: c for i, _, c in groups_of_all_pairs(docs.collect(), 4, 85) if i >= 0}


@pytest.mark.parametrize("own", [80, 150])
def test_long_texts_around_a_frequent_passage_link(spark, own):
    """What a text adds to a passage that most texts quote must not hide the passage from the search."""
    passage = " ".join(f"w{at}" for at in range(14 * own))
    rows = [(at, f"{passage} " + " ".join(f"d{at}x{i}" for i in range(own)), "en", "s", 0) for at in range(40)]
    found = join.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r["component_id"] for r in found} == {0}


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_sets_that_match_share_a_key(percent):
    """One set lacks, and the other adds, as many elements as a match allows, at the places that cut most paths."""
    rng = np.random.default_rng(1)
    for at in range(4000):
        size = int(rng.integers(3, 600))
        own = rng.integers(2, 2**64, size, np.uint64)
        common = np.sort(np.concatenate((own[:int(size * rng.choice([0, 0.2, 0.5, 0.7, 0.9, 1]))], rng.integers(2, 2**64, 50, np.uint64))))
        late = np.isin(own, common)
        walk = np.concatenate((np.sort(own[~late]), np.sort(own[late])))
        least = -(-percent * size // 100)
        gone = np.arange(int(rng.integers(0, 3)), size, int(rng.integers(1, 5)))[:size - least]
        if at % 4 == 0:
            gone = np.arange(least, size)
        # What one set lacks, the other may have instead, as long as both together stay similar.
        other = np.delete(walk, gone)
        room = (100 * len(other)) // percent - size
        other = np.concatenate((other, rng.integers(2, 2**64, max(0, int(rng.integers(0, room + 1))), np.uint64)))
        assert 100 * np.isin(own, other).sum() >= percent * len(np.union1d(own, other))
        keys = [join.path_keys(np.sort(one), common, percent) for one in (own, other)]
        assert np.isin(*keys).any() or set(own.tolist()) == set(other.tolist())


def test_texts_that_only_quote_one_passage_never_meet(spark):
    """So the work grows with the rows, however many texts quote it."""
    passage = " ".join(f"w{at}" for at in range(90))
    rows = [(at, f"{passage} " + " ".join(f"d{at}x{i}" for i in range(200)), "en", "s", 0) for at in range(3000)]
    texts = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scanned = texts.select("doc_id", "text_hash", "text").mapInArrow(join._scan(5), "doc_id long, text_hash long, n long, set_id long, shingle long")
    assert join._candidates(texts, 5, 80, join._common(scanned)).count() == 0


def test_pieces_of_long_texts_have_the_same_words(monkeypatch):
    text = " ".join(f"Word{at % 700}\t\n" for at in range(5000)).encode()
    whole = shingles.shingle_set(text, 4)
    monkeypatch.setattr(shingles, "PIECE_BYTES", 100)
    assert np.array_equal(shingles.shingle_set(text, 4), whole)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = join.without_near_duplicates(docs, 5, 80)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    expected = {c for i, _, c in groups_of_all_pairs(docs.collect(), 5, 80) if i >= 0}
    assert kept.columns == docs.columns and sorted(i for i in ids if i is not None) == sorted(expected) and ids.count(None) == 1


def test_empty_table(spark):
    assert join.near_duplicates(none(spark)).count() == 0
    assert join.without_near_duplicates(none(spark)).count() == 0


def test_texts_of_a_few_words_alone(spark):
    """Sets this small match only their equals, so none of them needs a path."""
    texts = ["one", "Two words", "two WORDS", "now three words", "these are four words", "and here are five words", "", None]
    docs = spark.createDataFrame([(at, text, None, "s", 0) for at, text in enumerate(texts)], SCHEMA)
    for table in (docs, docs.where("doc_id = 5").coalesce(1)):
        found = join.near_duplicates(table, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
        assert sorted(map(tuple, found)) == groups_of_all_pairs(table.collect(), 4, 85)
    assert sorted(r["doc_id"] for r in join.without_near_duplicates(docs).collect()) == [0, 1, 3, 4, 5, 6, 7]


def test_tree_links_what_all_pairs_link():
    rng = random.Random(3)
    base = rng.sample(range(10_000), 60)
    sets = [np.sort(np.asarray(sorted({*rng.sample(base, 50 + at % 10), *rng.sample(range(10_000), at % 7)}), np.uint64)) for at in range(60)]
    first = linked_groups(sets, 80)
    plain = [set(s.tolist()) for s in sets]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    assert first == label


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (501, 501), (None, 7)], "a long, b long")
    assert {(r["node"], r["root"]) for r in components(chain).collect()} == {(i, 0) for i in range(1, 101)} | {(501, 500)}
