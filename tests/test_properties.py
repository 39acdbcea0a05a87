"""Checks for jobs without a reference statement: brute force, exact
equivalents and round trips on small tables."""

from __future__ import annotations

import math
import os
import tempfile
import unicodedata

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions.formatting import brl
from shelfwise.functions.parsing import money, quantity, sheet_timestamp
from shelfwise.operators import exports
from shelfwise.operators.cleaning import clean_sales
from shelfwise.operators.ordering import positions, previous_in_order
from shelfwise.plans import checks, ingest, reports
from shelfwise.sources.tables import read_sale_rows
from shelfwise.streaming import jobs


def test_money_rule(spark):
    cases = {"R$ 1.299,90": 1299.9, "12,5": 12.5, "-R$ 5,00": -5.0, ",5": 0.5, "5,": 5.0,
             "1.234.567": 1234567.0, "1,234,567": 1234567.0, "1.234": 1.234, "(12,50)": 12.5,
             "": None, "abc": None, "R$ -": None, "12-": None, "1.2,3,4": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (None if r.v is None else float(r.v)) for r in df.select("t", money("t").alias("v")).collect()}
    assert got == cases


def test_quantity_and_dates(spark):
    df = spark.createDataFrame([("12 un", "2025-03-04"), ("3.0", "03/04/2025"), ("-", "25/03/2025"),
                                ("1-2", "31/02/2025"), (None, "04/03/25")], "q string, d string")
    rows = df.select(quantity("q").alias("q"), sheet_timestamp("d").alias("d")).collect()
    assert [r.q for r in rows] == [12, 30, None, None, None]
    assert [None if r.d is None else r.d.strftime("%Y-%m-%d") for r in rows] == [
        "2025-03-04", "2025-03-04", "2025-03-25", None, "2025-04-03"]


def test_brl_whole_and_cents(spark):
    df = spark.createDataFrame([(1299.9,), (2.5,), (3.5,), (-0.4,), (-1234.5,)], "v double")
    rows = df.select(brl("v", cents=False).alias("w"), brl("v").alias("c")).collect()
    assert [r.w for r in rows] == ["R$ 1.300", "R$ 2", "R$ 4", "R$ -0", "R$ -1.234"]
    assert rows[0].c == "R$ 1.299,90"
    assert rows[4].c == "R$ -1.234,50"


def test_positions_match_window(spark, small_dir):
    sales = clean_sales(read_sale_rows(spark, small_dir))
    order = [F.desc_nulls_last("ts"), F.asc("row_id")]
    got = positions(sales, ["source"], order).select("source", "row_id", "position")
    w = Window.partitionBy("source").orderBy(*order)
    want = sales.select("source", "row_id", F.row_number().over(w).cast("bigint").alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_previous_in_order_matches_lag(spark, small_dir):
    sales = clean_sales(read_sale_rows(spark, small_dir)).where(F.col("product").isNotNull())
    order = [F.asc_nulls_last("ts"), F.asc("row_id")]
    got = previous_in_order(sales, ["source", "product"], order, ["qty"], partitions=7).select(
        "source", "row_id", "previous_qty")
    w = Window.partitionBy("source", "product").orderBy(*order)
    want = sales.select("source", "row_id", F.lag("qty").over(w).alias("previous_qty"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_merge_equals_batch_and_replays(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    batch = exports.current_sales_merge(read_sale_rows(spark, small_dir))
    first = jobs.merged_sales(spark, small_dir, out)
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = jobs.merged_sales(spark, small_dir, out)  # restart: nothing new is read
    assert again.count() == batch.count()


def test_stream_export_changes_equal_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    got = jobs.export_changes(spark, small_dir, out)
    want = reports.export_changes(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_workbooks_equal_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-")
    got = jobs.incremental_workbooks(spark, small_dir, out)["sales"]
    want = ingest.workbook_sales_table(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _normal(s: str) -> str:
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_name_clusters_brute_force(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    got = {(r.shop, r.normal): (r.cluster, r.size) for r in checks.product_name_clusters(spark, root).collect()}
    texts = checks._texts(spark, root).select("shop", "product").distinct().collect()
    by_shop: dict[str, set[str]] = {}
    for r in texts:
        by_shop.setdefault(r.shop, set()).add(_normal(r.product))
    want = {}
    for shop, names in by_shop.items():
        parent = {n: n for n in names}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        long = sorted(n for n in names if len(n) >= 8)
        for i, a in enumerate(long):
            for b in long[i + 1:]:
                if abs(len(a) - len(b)) <= 2 and _levenshtein(a, b) <= 2:
                    ra, rb = find(a), find(b)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
        groups: dict[str, list[str]] = {}
        for n in names:
            groups.setdefault(find(n), []).append(n)
        for members in groups.values():
            for n in members:
                want[(shop, n)] = (min(members), len(members))
    assert got == want


def test_approximate_answers_within_bounds(spark, small_dir):
    merged = exports.current_sales_merge(read_sale_rows(spark, small_dir),
                                         ["customer"])
    est = {(r.shop, r.month_key): r.customers_estimate
           for r in checks.approx_distinct_customers(spark, small_dir).collect()}
    exact = (merged.where(F.col("month_key").isNotNull())
             .withColumn("customer", F.trim("customer"))
             .where(F.col("customer").isNotNull() & (F.col("customer") != ""))
             .groupBy("shop", "month_key").agg(F.count_distinct("customer").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r.shop, r.month_key)] - r.n) <= 0.05 * r.n

    heavy = {r.product for r in checks.approx_chain_heavy_products(spark, small_dir).collect()}
    latest = exports.latest_lines(clean_sales(read_sale_rows(spark, small_dir)))
    units = {r.product: r.u for r in latest.where(F.col("product").isNotNull())
             .groupBy("product").agg(F.sum("qty").alias("u")).collect()}
    total = sum(units.values())
    assert {p for p, u in units.items() if u >= 0.001 * total} <= heavy
    assert all(units[p] >= 0.0009 * total for p in heavy)


def test_price_quantiles_are_near_the_exact_rank(spark, small_dir):
    prices: dict = {}
    for r in checks._merged(spark, small_dir).where("product IS NOT NULL AND unit_price IS NOT NULL").collect():
        prices.setdefault((r.shop, r["product"]), []).append(float(r.unit_price))
    got = {(r.shop, r["product"]): (r.p50, r.p90) for r in checks.approx_price_quantiles(spark, small_dir).collect()}
    assert got.keys() == prices.keys()
    for key, values in prices.items():
        values.sort()
        for found, share in zip(got[key], (0.5, 0.9)):
            assert abs(found - values[math.ceil(share * len(values)) - 1]) <= 0.05 * abs(found)


def test_sample_is_a_subset_of_merged_lines(spark, small_dir):
    sample = checks.sample_sales_audit(spark, small_dir)
    merged = checks._merged(spark, small_dir).select(*sample.columns)
    assert sample.exceptAll(merged).count() == 0
    assert sample.select("shop", "row_id").distinct().count() == sample.count()


def test_library_has_no_test_paths():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for folder, _, files in os.walk(os.path.join(root, "shelfwise")):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    assert "/root/testdata" not in fh.read(), name
