"""Operators that add columns to documents, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import contamination, infill, language, line_quality, mixture, shards, token_counts
from shelfwise.llm.near_duplicates import without_near_duplicates
from shelfwise.llm.personal_data import with_personal_data

from .texts import LOWER, VOCABULARY, documents, none, sentence

# All invented for the tests; the numbers only satisfy the checksums.
PERSONAL = [
    "write to jo.doe+x@mail.example.org_b@c.de, or a@b", "10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 001.2.3.0004", "4111 1111 1111 1111 and 4111 1111 1111 1112",
    "4111-1111-1111-1111-4111", "+49 (30) 1234.567 +1 +12345678901234567", "IBAN GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33",
    "call 555-010-0199 now", "order 555-010-0199 now", "é\U0001f600 x@y.zz é", "", None, "7" * 30_000, "a" * 30_000 + "@", "1." * 9_000, "+1 " * 9_000]


def test_personal_data_has_the_spans_of_the_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            twice = [int(c) * (1 + at % 2) for at, c in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in twice) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else False, "phone": 8 <= len(digits) <= 15}[kind]

    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["personal_data"]] for r in with_personal_data(rows).collect()}
    for at, text in enumerate(PERSONAL):
        want = [(kind, m.start(), m.end()) for kind, p in patterns.items() if len(text or "") < 20_000 or kind != "email"
                for m in re.finditer(p, text or "") if holds(kind, m.group())]
        assert [x for x in got[at] if x[0] in patterns] == want
    assert [k for k, _, _ in got[5]] == ["iban"] and [k for k, _, _ in got[6]] == ["local_phone"] and not got[7]


def test_accounts_end_where_their_country_says(spark):
    # Example numbers that belong to nobody, in sentences invented for the test.
    british, german, norwegian = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    texts = {f"{british} Please pay": [british], f"{british} BIC NWBKGB2L": [british], f"to {british} 500 EUR": [british],
             f"{british} {german} {norwegian} A1": [british, german, norwegian], f"room BE12 {german} 7": [german],
             f"{norwegian}, {british}": [norwegian, british], f"\U0001f600 {german}\n12": [german],
             "GB82 WEST 1234 5698 7654 33 Please pay": [], "GB82 WEST 1234 5698 7654 321": [], "xGB82 WEST 1234 5698 7654 32": []}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in with_personal_data(rows).collect():
        assert [r["text"][x["start"]:x["end"]] for x in r["personal_data"] if x["kind"] == "iban"] == texts[r["text"]]


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(9)
    items = [(0, sentence(rng, "en", 30)), (1, "Short item"), (2, ""), (3, None), (4, sentence(rng, "de", 13)), (None, "no id")]
    quoted = [items[0][1][:90].upper() + "!", "x, SHORT--item; short", sentence(rng, "en", 40) + " " + items[4][1].replace(" ", "\n"), items[0][1]]
    docs = documents(spark).union(spark.createDataFrame([(900 + at, t, "en", "s", 1) for at, t in enumerate(quoted)], documents(spark).schema))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 12) if words and item is not None else 0):
            windows[tuple(words[at:at + 13])].add(str(item))

    found = contamination.with_contamination(docs.withColumn("n_hit", F.lit("old")), benchmark).collect()
    hits = 0
    for row in found:
        words, hit, owners = pattern.findall((row["text"] or "").translate(LOWER)), set(), set()
        for window, items_of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    owners |= items_of
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(owners))
        assert sum(len(pattern.findall(row["text"][s["start"]:s["end"]].translate(LOWER))) for s in row["spans"]) == len(hit)
        hits += bool(hit)
    assert hits >= 4 and len(found) == docs.count()


def test_contamination_in_blocks_equals_one_scan(spark, monkeypatch):
    docs, rng = documents(spark), random.Random(2)
    texts = [r["text"] for r in docs.where("length(text) BETWEEN 100 AND 500").collect()][:12]
    benchmark = spark.createDataFrame([(at, t[rng.randrange(20):]) for at, t in enumerate(texts)], "item_id long, text string")
    whole = sorted(map(repr, contamination.with_contamination(docs, benchmark, 6).collect()))
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 30)
    assert sorted(map(repr, contamination.with_contamination(docs, benchmark, 6).collect())) == whole
    assert contamination.with_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_language_is_found_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, lang, rng.randint(6, 60)), lang) for lang in VOCABULARY for _ in range(60)]
    seen, new = rows[::2], rows[1::2]
    model = language.fit(spark.createDataFrame([*seen, (None, "en"), ("x", None)], "text string, lang string"))
    odd = [("", None), (None, None), ("12 34 !? ½ ² ①", None), ("long text " * 50_000, "en")]
    found = language.with_language(spark.createDataFrame(new + odd, "text string, lang string"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found[:len(new)]) >= 0.95 * len(new)
    assert [(r["lang_pred"], r["score"]) for r in found[len(new):-1]] == [("und", 0.0)] * 3 and all(0 <= r["score"] <= 1 for r in found)
    assert language.fit(none(spark)) is None and {r["lang_pred"] for r in language.with_language(documents(spark), None).collect()} == {"und"}


def test_quality_is_found_on_held_out_texts(spark):
    rng, rows = random.Random(6), []
    for at in range(240):
        lines = [sentence(rng, "en", rng.randint(5, 25)).capitalize() + "." for _ in range(rng.randint(1, 8))]
        if at % 3 == 0:
            lines[rng.randrange(len(lines)):] = [rng.choice([" ".join(["again"] * 30), "BUY NOW!! " * 12, "a | b | $$$ | ### | " * 6])] * 2
        rows.append((at, "\n".join(lines), int(at % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit(table, table.where("doc_id < 160").select("doc_id", "quality"))
    found = line_quality.with_quality(table.where("doc_id >= 160"), model).collect()
    assert sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in found) >= 0.9 * len(found)
    assert all(0 <= r["score"] <= 1 for r in line_quality.with_quality(documents(spark), model).collect())
    assert line_quality.with_quality(none(spark), line_quality.fit(none(spark), table.select("doc_id", "quality"))).count() == 0


def test_token_counts_equal_those_of_a_unigram_encoder(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    pieces = token_counts.read_pieces()
    encoder = tokenizers.Tokenizer(tokenizers.models.Unigram(pieces, unk_id=0, byte_fallback=True))
    encoder.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [r["text"] for r in documents(spark).collect()] + ["  two  spaces ", "你好, wörld\n\n▁x", " ", "\U0001f600\U0001f600", "internationalization aaaaaaa"]
    got = token_counts.with_token_counts(spark.createDataFrame([(t,) for t in texts], "text string"), pieces).collect()
    assert [r["n_tokens"] for r in got] == [len(encoder.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_mixture_meets_its_targets(spark):
    docs = documents(spark)
    found = mixture.with_copies(docs).collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[at % 3] for at, s in enumerate(order)}
    left, free, want = 1.5 * sum(sizes.values()), set(order), {}
    while full := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]]:
        want |= {s: 2 * sizes[s] for s in full}
        free, left = free - set(full), left - sum(2 * sizes[s] for s in full)
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert target == pytest.approx(want) and all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    assert sorted(map(repr, mixture.with_copies(docs.repartition(7)).collect())) == sorted(map(repr, found))
    assert mixture.mixed(docs).count() == sum(r["copies"] for r in found) and mixture.mixed(none(spark)).count() == 0


def test_columns_of_any_name_are_returned_unchanged(spark):
    """Operators that keep all columns must not confuse them with their own."""
    names = ("row grp spread bytes words number part piece pieces large first id hash src place bucket size_of level weight room full last within ahead "
             "expected edges found key at __text __id __hash __row __one __form __edges score_of").split()
    docs = documents(spark).select("doc_id", "text", "source", *(F.lit(name).alias(name) for name in names))
    rng = random.Random(1)
    model = language.fit(spark.createDataFrame([(sentence(rng, lang, 9), lang) for lang in VOCABULARY for _ in range(5)], "text string, lang string"))
    benchmark = spark.createDataFrame([(1, "the of and")], "item_id long, text string")
    quality = line_quality.LineModel(np.zeros(line_quality.FEATURES), np.zeros((2, 2)))
    for found in (shards.with_shards(docs, 4), mixture.with_copies(docs), mixture.mixed(docs), language.with_language(docs, model), with_personal_data(docs),
                  line_quality.with_quality(docs, quality), contamination.with_contamination(docs, benchmark), infill.with_restored(infill.with_infill(docs)),
                  without_near_duplicates(docs), token_counts.with_token_counts(docs, [("▁", -1.0), ("a", -2.0)])):
        first = found.select(*names).distinct().collect()
        assert len(first) == 1 and list(first[0]) == names


def test_shards_of_few_texts_are_level(spark, small_dir):
    sizes = Counter()
    for r in shards.with_shards(spark.read.parquet(f"{small_dir}/documents.parquet")).select("shard", "size").collect():
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 24 and max(sizes.values()) <= 1.02 * min(sizes.values())


def test_groups_that_fit_in_a_shard_stay_whole(spark):
    rows = [(at, "copy " * 40 if at % 10 == 0 else f"text {at} " * 20) for at in range(1000)]
    found = shards.with_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4)
    assert found.where("text LIKE 'copy%'").select("shard").distinct().count() == 1


def test_shards_are_balanced_and_numbered(spark):
    rng = random.Random(8)
    rows = [(at, None if at % 90 == 0 else "hot copy " * 20 if at % 3 == 0 else sentence(rng, "en", rng.randint(1, 60))) for at in range(3000)]
    found = shards.with_shards(spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("old")), shards=8).collect()
    total, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    assert set(total) == set(range(8)) and max(total.values()) <= 1.02 * min(total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [t for t, home in homes.items() if len(home) > 1] == ["hot copy " * 20]
    assert shards.with_shards(none(spark)).count() == 0


