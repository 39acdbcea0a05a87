"""Jobs that look ahead or across customers, against plain versions of the same rules on small invented rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import baskets, demand_shifts, exports, stale_risk
from shelfwise.plans import catalog_sql, insights, insights_sql, reports_sql
from shelfwise.plans.common import load_store
from shelfwise.session import stored
from shelfwise.sources.tables import read_purchase_rows, read_sale_rows, read_stock_rows
from tests.compare import duck

DAY = dt.datetime(2025, 3, 3)


def test_sets_bought_together_are_the_common_parts_of_baskets(spark):
    rng, lines, held = random.Random(2), [], []
    for at in range(60):
        # Some customers buy one large basket again and again.
        products = {f"item {i}" for i in range(12)} if at % 20 == 0 else {f"item {min(int(rng.expovariate(0.25)), 15)}" for _ in range(rng.randint(1, 7))}
        shop, customer, day = f"s{at % 3}", f" customer {at % 7}", DAY + dt.timedelta(days=at // 7)
        held.append((shop, products))
        lines += [(shop, customer, day + dt.timedelta(hours=rng.randrange(24)), rng.choice(["{}", " {} ", "{}"]).format(p).upper() if rng.random() < 0.3 else p, 1)
                  for p in products for _ in range(rng.randint(1, 2))]
    lines += [("s0", None, DAY, "item 1", 1), ("s0", " ", DAY, "item 2", 1), ("s0", "x", None, "item 1", 1), ("s0", "x", DAY, None, 1), ("s0", "x", DAY, " ", 1),
              ("s0", "x", DAY, "returned", -1), ("s0", "x", DAY, "item 1", 1)]
    held.append(("s0", {"item 1"}))
    table = spark.createDataFrame(lines, "shop string, customer string, ts timestamp_ntz, product string, qty long")
    got = {tuple(r["products"]): (r["baskets"], r["shops"]) for r in baskets.bought_together(table).collect()}

    # Every set that no larger one equals in baskets is what some baskets have in common.
    common = {frozenset(p) for _, p in held}
    while True:
        more = common | {a & b for a, b in combinations(common, 2)}
        if more == common:
            break
        common = more
    want = {}
    for products in common:
        shops = [shop for shop, basket in held if products <= basket]
        if len(products) > 1 and len(shops) > 1 and products == reduce(frozenset.__and__, (frozenset(b) for _, b in held if products <= b)):
            want[tuple(sorted(products))] = (len(shops), len(set(shops)))
    assert got == want and any(len(products) == 12 for products in want)


def best_split(counts: list[int]) -> list[int]:
    """The best of all ways to cut a series."""
    n = len(counts)
    ways = [[n]] if n < 8 else []
    for parts in range(1, n // 4 + 1) if n >= 8 else ():
        for cuts in combinations(range(4, n - 3), parts - 1):
            sizes = np.diff([0, *cuts, n]).tolist()
            if min(sizes) >= 4:
                ways.append(sizes)
    def cost(sizes: list[int]) -> float:
        total, at = 0.0, 0
        for m in sizes:
            k = sum(counts[at:at + m])
            total, at = total + 3 * math.log(n) - (2 * k * math.log(k / m) if k else 0), at + m
        return total
    low = min(map(cost, ways))
    return min((w for w in ways if cost(w) <= low + 1e-6), key=lambda w: (len(w), [-m for m in w]))


def test_series_are_split_as_trying_all_ways():
    rng = np.random.default_rng(5)
    series = [rng.poisson(np.repeat(rng.choice([0, 1, 4, 12], 4), 5))[:n] for n in [1, 3, 4, 7, 8, 9, *rng.integers(10, 20, 40)]]
    series += [np.asarray(s) for s in ([5] * 16, [0] * 4 + [9] * 4 + [0] * 4 + [9] * 4, [1] + [0] * 15)]
    assert demand_shifts.split_series(series) == [best_split(s.tolist()) for s in series]


def test_demand_series_have_every_week_up_to_the_newest_export(spark):
    lines = [("a", " Cable", DAY + dt.timedelta(days=7 * week, hours=5), 1) for week in range(8) for _ in range(20 if week >= 4 else 1)]
    lines += [("a", "cable", DAY + dt.timedelta(days=90), 1), ("a", "late", DAY + dt.timedelta(days=90), 1), ("a", "once", DAY + dt.timedelta(days=6), 1),
              ("a", "returned", DAY, -1), ("a", None, DAY, 1), ("a", "undated", None, 1)]
    merged = spark.createDataFrame(lines, "shop string, product string, ts timestamp_ntz, qty long")
    latest = spark.createDataFrame([("a", DAY + dt.timedelta(days=55))], "shop string, exported_at timestamp_ntz")
    first = DAY.date()
    assert sorted(map(tuple, demand_shifts.demand_shifts(merged, latest).collect())) == [
        ("a", "cable", first, 4, 4, 1.0), ("a", "cable", first + dt.timedelta(days=28), 4, 80, 20.0), ("a", "once", first, 8, 1, 0.125)]


def test_customer_reach_is_close_to_the_exact_count(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        want = {row[:3]: row[3] for row in duck(root).execute(insights_sql.CUSTOMER_REACH_SQL).fetchall()}
        got = {tuple(r)[:3]: r["customers_estimate"] for r in insights.customer_reach(spark, root).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def alerts_of(lines: list[tuple], exported: list[tuple]) -> set[tuple]:
    """Every alert, going through the exports one by one."""
    found, last, told = set(), {}, {}
    for shop, at in sorted(set(exported), key=lambda e: e[1]):
        for own, when, product, ts in lines:
            if own == shop and when == at and ts is not None and product is not None and ts <= at:
                last[shop, product] = max(last.get((shop, product), ts), ts)
        for (own, product), ts in last.items():
            if own == shop and at - ts >= dt.timedelta(days=60) and told.get((own, product)) != ts:
                told[own, product] = ts
                found.add((shop, product, ts, at, (at - ts).days))
    return found


def area(chance: list[float], stale: list[float]) -> float:
    """How often a stale product has a higher chance than one that sold."""
    good, bad = ([c for c, s in zip(chance, stale) if s == kind] for kind in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_risk_tells_more_than_idle_days_about_later_exports(spark, medium_dir):
    raw = read_sale_rows(spark, medium_dir)
    latest = exports.latest_export_per_shop(raw, read_stock_rows(spark, medium_dir), read_purchase_rows(spark, medium_dir))
    shown = stored(stale_risk.with_outcome(stale_risk.stock_snapshots(load_store(spark, medium_dir)), exports.current_sales_merge(raw), latest), "examples")
    times = sorted(r[0] for r in shown.select("exported_at").collect())
    cut = F.lit(times[int(0.6 * len(times))])
    later = stale_risk.with_risk(shown.where(F.col("exported_at") > cut), stale_risk.fit(shown.where(F.col("exported_at") <= cut))).collect()
    stale = [r["stale"] for r in later]
    assert area([r["risk"] for r in later], stale) > area([r["idle"] for r in later], stale) > 0.7
    assert stale_risk.fit(shown.where("stale = 1")) is None


def test_every_product_in_stock_has_a_risk(spark, small_dir):
    rows = insights.stale_risk_model(spark, small_dir).collect()
    assert rows and all(0 <= r["risk"] <= 1 and r["on_hand"] > 0 for r in rows)


def money(amount, places: int = 2) -> str:
    return "R$ " + f"{float(amount or 0):,.{places}f}".translate(str.maketrans(",.", ".,"))


def test_printed_lines_show_the_reports(spark, small_dir, odd_dir):
    date = lambda ts: ts.strftime("%d/%m/%Y") if ts else "—"
    for root in (small_dir, odd_dir):
        con, want = duck(root), set()
        ask = lambda sql: con.execute(sql).fetchall()
        for source, _, at, product, units, cost, price, held, worth in ask(reports_sql.STOCK_REPORT_SQL):
            want.add((source, "stock", at, (product, str(units), money(cost), money(price), money(held, 0), money(worth, 0))))
        for source, at, product, units in ask(reports_sql.BEST_SELLERS_SQL):
            want.add((source, "best", at, (product, str(units))))
        for source, at, _, product, units, sold, bought, idle in ask(reports_sql.STALE_STOCK_SQL):
            want.add((source, "stale", at, (product, str(units), date(sold), date(bought), str(idle))))
        for source, _, at, ts, product, units, *amounts, margin, makeup, share, status, customer, note in ask(catalog_sql.SALES_LEDGER_SQL):
            want.add((source, "sales", at, (date(ts), product, str(units), *map(money, amounts), makeup, share, status, customer, note, money(margin))))
        weeks = Counter()
        for source, year, week, revenue, label in sorted(ask(reports_sql.WEEKLY_REVENUE_SQL), key=lambda r: (r[0], r[1] or 9999, r[2] or 99)):
            weeks[source] += 1
            want.add((source, "weeks", weeks[source], (label, money(revenue))))
        got = {(r["source"], r["section"], r["position"], tuple(r["cells"])) for r in insights.printed_dashboard(spark, root).collect()}
        assert {r for r in got if r[1] != "figures"} == want
        assert {r[0] for r in got if r[1] == "figures" and all(text is None or isinstance(text, str) for text in r[3])} >= {r[0] for r in want}


def test_suggestions_are_the_same_whichever_way_is_shorter(spark, monkeypatch):
    """Shop ``few`` has few customers who buy much, shop ``many`` the reverse; small tiles split both."""
    for name in ("CUSTOMERS_AT_ONCE", "PRODUCTS_AT_ONCE"):
        monkeypatch.setattr(baskets, name, 7)
    pick = random.Random(5)
    bought = {(shop, f"n{c:02}", f"n{p:02}") for shop, customers, products in (("few", 4, 40), ("many", 40, 4))
              for c in range(customers) for p in range(products) if pick.random() < 0.6}
    merged = spark.createDataFrame([(*row, 1) for row in bought], "shop string, customer string, product string, qty long")
    holders, owned = defaultdict(set), defaultdict(set)
    for shop, customer, product in bought:
        holders[shop, product].add(customer)
        owned[shop, customer].add(product)
    want = set()
    for (shop, customer), own in owned.items():
        scores = {p: round(sum(len(holders[shop, p] & holders[shop, q]) / (len(holders[shop, p]) * len(holders[shop, q])) ** 0.5 for q in own), 6)
                  for s, p in holders if s == shop and p not in own}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:10]
        want |= {(shop, customer, rank, p, -score) for rank, (score, p) in enumerate(best, 1)}
    assert {tuple(r) for r in baskets.customer_suggestions(merged).collect()} == want


def test_suggestions_of_customers_who_buy_much_make_few_rows(spark, monkeypatch):
    """Two customers share 1,000 products: they make four pairs of customers, but a million of products."""
    sizes, shared = [], baskets._shared

    def counted(*args):
        rows = shared(*args)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(baskets, "_shared", counted)
    bought = spark.range(2001).selectExpr("'s' AS shop", "concat('c', id % 2) AS customer", "concat('p', id DIV 2) AS product", "1L AS qty")
    assert [tuple(r)[:4] for r in baskets.customer_suggestions(bought).collect()] == [("s", "c1", 1, "p1000")]
    assert sum(sizes) == 4
