"""Vector search against a full comparison, and archives against an exact round trip."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import vector_search, warc
from shelfwise.session import new_folder


@pytest.mark.parametrize("shard_rows", [2048, 7])
def test_matches_equal_a_full_comparison(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 3)
    rng = random.Random(1)
    rows = [(at, [rng.choice([0.25, -0.5, rng.gauss(0, 1)]) for _ in range(6)]) for at in range(150)]
    rows += [(200, None), (210, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (220, [math.nan] * 6), (230, [math.inf] * 6), (None, [1.0] * 6), (240, [1.0, 2.0]),
             (250, [3e9] * 6), rows[10], (20, [0.9] * 6)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5)
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = {}
    for query in {i for i, _ in usable if i % 10 == 0}:
        best = {}
        for q, a in usable:
            for i, b in usable:
                if q == query != i and len(a) == len(b):
                    score = max(-2**63 + 1, min(2**63 - 1, sum(x * y for x, y in zip(a, b))))
                    best[i] = max(best.get(i, score), score)
        want |= {(query, at + 1): (i, s) for at, (s, i) in enumerate(sorted(((s, i) for i, s in best.items()), key=lambda x: (-x[0], x[1]))[:5])}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()} == want


def test_no_vectors(spark):
    assert vector_search.top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).count() == 0


def test_archives_return_every_page(spark):
    page = "<p>héllo</p>" * 20
    rows = [(1, "http://a/1", page), (2, "http://a/2", page), (3, None, "short"), (4, "http://a/4\r\nX: y", "short"), (5, "http://b/5", None),
            (6, "http://b/6", ""), (-7, "http://b/7", "\r\n\r\nWARC/1.1\r\n" * 30), (8, "http://b/8", "x" * 3_000_000), (None, "http://b/9", page)]
    folder = new_folder(spark, "archives")
    warc.write_archives(warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)), folder)
    found = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        row, data = found[f"urn:page:{'' if page_id is None else page_id}"], (html or "").encode()
        again = html == page and page_id != 1
        assert (row["record_type"], row["refers_to"]) == (("revisit", "urn:page:1") if again else ("response", None))
        assert row["payload"] == (None if again else data) and row["payload_length"] == len(data)
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(data).hexdigest()
        assert row["target_uri"] == (url and url.replace("\r\n", "%0D%0A"))

    heads = warc.read_archives(spark, folder, "record_id string, record_type string, payload_length long").where("record_type = 'revisit'")
    assert heads.count() == 2
    assert warc.read_archives(spark, folder).where(F.col("target_uri").startswith("http://b/")).count() == 5


def test_no_pages(spark):
    folder = new_folder(spark, "archives")
    warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert warc.read_archives(spark, folder).count() == 0
