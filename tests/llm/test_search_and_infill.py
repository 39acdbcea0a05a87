"""Ranked search, nearest vectors and fill-in-the-middle texts against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infill, learned_partitions, lexical_search, queries

from .texts import LOWER, documents, none, sentence

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in WORDS.findall(text or "")]


def ranking(docs: list[tuple], searches: list[tuple], k: int) -> set[tuple]:
    """Every document scored for every search."""
    counted = [(doc, Counter(words(text))) for doc, text in docs]
    held = Counter(w for _, c in counted for w in c)
    full, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    out = set()
    for item in {i for i, _ in searches if i is not None}:
        terms, scores = {w for i, text in searches if i == item for w in words(text)}, []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * full // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if c[w])
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, at + 1, doc, -low) for at, (low, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 60)
        monkeypatch.setattr(lexical_search, "FIRST_SEGMENTS", 2)
        monkeypatch.setattr(lexical_search, "PIECE_BYTES", 16)
    rng = random.Random(4)
    searches = [(at, sentence(rng, rng.choice(["en", "fr"]), 12)) for at in range(9)]
    searches += [(20, "Same TEXT"), (20, "here"), (21, ""), (22, None), (23, "unseen-word"), (None, "the of"), searches[0], (24, "çødé \U0001f600")]
    # The extra column has the name of an added one.
    docs = documents(spark).withColumn("score", F.lit("own")).repartition(6)
    found = lexical_search.ranked_documents(docs, spark.createDataFrame(searches, "item_id long, text string"), k=7)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == ranking([(r["doc_id"], r["text"]) for r in docs.collect()], searches, 7)


def test_ranking_of_nothing(spark):
    items = spark.createDataFrame([("a", "the of")], "item_id string, text string")
    assert lexical_search.ranked_documents(none(spark), items).count() == 0
    assert lexical_search.ranked_documents(documents(spark), items.where("false")).count() == 0


def test_pair_bounds_skip_documents_but_no_hit():
    """Two words that never meet add no more than the higher of them."""
    segment = lexical_search.Segment({
        "ids": np.arange(4), "terms": np.asarray([0, 1, 2]), "ends": np.asarray([2, 4, 5]), "places": np.asarray([0, 1, 2, 3, 3]),
        "shares": np.asarray([5, 4, 5, 3, 9]), "most": np.asarray([5, 5, 9]), "left": np.asarray([0]), "right": np.asarray([1]), "joint": np.asarray([0])})
    assert segment.units([0, 1, 2]) == [(5, [0, 1]), (9, [2])]
    ids, scores = segment.search([0, 1, 2], 6)
    assert ids.tolist() == [3] and scores.tolist() == [12]


def rearranged(doc, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, three, four = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [1 << 22, 4096])
def test_infill_cuts_and_restores_every_text(spark, monkeypatch, at_once):
    monkeypatch.setattr(infill, "BYTES_AT_ONCE", at_once)
    odd = ["<P", "S>", "a<P>b", "<<M>>", "<", "><", "<S", "é<", "\r\n\n", "\U0001f600a", "x" * 30_000, "é", "ab12"] * 3
    docs = documents(spark).unionByName(spark.createDataFrame([(1000 + at, t) for at, t in enumerate(odd)], "doc_id long, text string"), True)
    made = infill.with_restored(infill.with_infill(docs.withColumn("form", F.lit(1)).withColumn("one", F.lit("own"))))
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "one", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    rows = made.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == rearranged(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "") and r["one"] == "own"


def test_infill_of_nothing_and_restoring_odd_outputs(spark):
    assert infill.with_restored(infill.with_infill(none(spark))).count() == 0
    rows = [(None, "psm"), ("<P>a<S>b", "psm"), ("<P>a<S>b<M>c", "psm"), ("<P>a<S>b<M>c", None), ("<S>b<P>a<M>c", "spm"), ("", "plain")]
    found = infill.with_restored(spark.createDataFrame(rows, "output string, form string").coalesce(1))
    assert [r["restored"] for r in found.collect()] == [None, "<P>a<S>b", "acb", "<P>a<S>b<M>c", "acb", ""]


def vectors(rng: np.random.Generator) -> list[tuple]:
    centres = rng.normal(size=(12, 8))
    rows = [(at, (centres[at % 12] + 0.3 * rng.normal(size=8)).tolist()) for at in range(1500)]
    same = [(2000 + at, rows[0][1]) for at in range(40)]
    return rows + same + [(3000, None), (3001, [0.0] * 8), (3002, [math.nan] * 8), (3003, [1.0, None] * 4), (None, [1.0] * 8), (3100, [1.0, 2.0]),
                          (3101, [2.0, 1.0]), (3102, []), (3150, [1e200] * 8), (3151, [1e-200] * 8), (100, rows[7][1]), rows[50]]


@pytest.mark.parametrize("tile", [4096, 16])
def test_nearest_vectors_are_found(spark, monkeypatch, tile):
    monkeypatch.setattr(learned_partitions, "SHARD_ROWS", tile)
    monkeypatch.setattr(learned_partitions, "QUERY_ROWS", tile)
    rows = vectors(np.random.default_rng(3))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, part int")
    model = learned_partitions.fit(table)
    got = {}
    for r in learned_partitions.nearest(table, F.col("vec_id") % 50 == 0, model).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    usable = [(i, np.asarray(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: float((a / abs(a).max()) @ (b / abs(b).max()) / np.linalg.norm(a / abs(a).max()) / np.linalg.norm(b / abs(b).max()))
    hits = total = 0
    for query in {i for i, _ in usable if i % 50 == 0}:
        best = {}
        for q, a in usable:
            for i, b in usable if q == query else ():
                if i != query and len(a) == len(b):
                    best[i] = max(best.get(i, -2), round(cosine(a, b), 12))
        want = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5]
        assert all(abs(best[i] - score) < 1e-9 for i, score in got[query]) and len(got[query]) == len(want)
        hits, total = hits + len({i for i, _ in want} & {i for i, _ in got[query]}), total + len(want)
    assert hits >= 0.9 * total and model.probes < model.parts
    assert [i for i, _ in got[0]] == [2000, 2001, 2002, 2003, 2004] and [i for i, _ in got[3100]] == [3101]


def test_no_vectors_and_few(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    search = lambda rows: learned_partitions.nearest(rows, F.col("vec_id") == 0, learned_partitions.fit(rows)).collect()
    assert search(table.where("false")) == [] and search(table.limit(1)) == []
    assert [tuple(r)[:3] for r in search(table)] == [(0, 1, 1)]


def test_parts_are_balanced_and_follow_the_links():
    """Four rings of fifty nodes: each part holds about fifty, and few links are cut."""
    near = np.asarray([[50 * (at // 50) + (at + step) % 50 for step in (1, 2, 3)] for at in range(200)])
    part = learned_partitions.balanced_parts(near, 4)
    assert np.bincount(part, minlength=4).max() <= 53 and (part[near] == part[:, None]).mean() > 0.9


def test_whole_tables(spark, small_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    searches = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert {tuple(r) for r in queries.best_documents(spark, small_dir).collect()} == ranking(list(docs.items()), searches, 50)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = queries.infill_documents(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = rearranged(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r)[1:] == (*want[:4], sha(want[4]), sha(docs[r["doc_id"]] or ""))
