"""The corpus jobs over whole tables, and the pipeline from documents to shards."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from shelfwise.llm import queries

from .test_near_duplicates import groups_of_all_pairs
from .texts import LOWER

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").collect()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def passages(spark, root: str) -> dict[tuple, set]:
    """Every window of thirteen words of the benchmark, with its items."""
    found = defaultdict(set)
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        own = words(r["text"])
        for at in range(max(1, len(own) - 12) if own else 0):
            found[tuple(own[at:at + 13])].add(str(r["item_id"]))
    return found


def hits(text: str | None, windows: dict[tuple, set]) -> tuple[int, int, set]:
    own, hit, items = words(text), set(), set()
    for size in {len(w) for w in windows}:
        for at in range(len(own) - size + 1):
            if owners := windows.get(tuple(own[at:at + size])):
                hit |= set(range(at, at + size))
                items |= owners
    return len(own), len(hit), items


def test_near_duplicate_groups(spark, small_dir, docs):
    got = sorted(map(tuple, queries.near_duplicate_groups(spark, small_dir).collect()))
    assert got == groups_of_all_pairs(docs, 4, 85)


def test_benchmark_contamination(spark, small_dir, docs):
    windows, texts = passages(spark, small_dir), {r["doc_id"]: r["text"] for r in docs}
    rows = queries.benchmark_contamination(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        size, hit, items = hits(texts[r["doc_id"]], windows)
        assert tuple(r)[1:] == (size, hit, len(items), sha(",".join(sorted(items))), hit > 0 and 20 * hit >= size)


def test_languages_and_quality_tell_held_out_documents(spark, small_dir, docs):
    languages = queries.document_languages(spark, small_dir).collect()
    label = {r["doc_id"]: r["lang"] for r in docs}
    told = [r["lang_pred"] == label[r["doc_id"]] for r in languages if r["held_out"] and label[r["doc_id"]] and r["lang_pred"] != "und"]
    assert len(languages) == len(docs) and sum(told) >= 0.9 * len(told) > 0
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in languages)
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    scores = queries.document_quality(spark, small_dir).collect()
    known = [r["predicted"] == quality[r["doc_id"]] for r in scores if quality.get(r["doc_id"]) is not None]
    assert len(scores) == len(docs) and sum(known) >= 0.9 * len(known)


def test_archives_mixture_and_shards(spark, small_dir, docs):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    for r in queries.page_archives(spark, small_dir).collect():
        data = pages.pop(r["page_id"])
        again = len(data) >= 100 and first[data] != r["page_id"]
        assert tuple(r)[1:] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[data] if again else None)
    assert not pages

    taken, target = Counter(), {}
    source = {r["doc_id"]: r["source"] for r in docs}
    for r in queries.source_mixture(spark, small_dir).collect():
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    longest = max(len((r["text"] or "").split()) for r in docs)
    assert all(abs(taken[s] - target[s]) <= longest for s in target)

    texts, slots = {r["doc_id"]: (r["text"] or "").encode() for r in docs}, defaultdict(list)
    for r in queries.document_shards(spark, small_dir).collect():
        data = texts.pop(r["doc_id"])
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
    assert not texts and sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, small_dir, docs):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == [*docs[0].asDict(), "size", "shard", "slot"]
    kept = {r["doc_id"] for r in found.collect()}
    windows = passages(spark, small_dir)
    readable = [r for r in docs if any(map(str.isalpha, r["text"] or ""))]
    first = {doc for doc, _, component in groups_of_all_pairs(readable, 5, 80) if doc == component}
    clean = {r["doc_id"] for r in readable if r["doc_id"] in first and not (lambda n, hit, _: hit and 20 * hit >= n)(*hits(r["text"], windows))}
    # The mixture may leave out some of them, by source.
    assert kept <= clean and len(kept) > 0.5 * len(clean)
