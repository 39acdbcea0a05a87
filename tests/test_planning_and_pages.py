"""Forecasts, segments, catalog pages, monthly pages and streams over several files, on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import catalog, dashboard, exports, planning
from shelfwise.operators.cleaning import clean_sales
from shelfwise.plans import checks, loads, reports
from shelfwise.session import new_folder, stored
from shelfwise.sources.tables import read_sale_rows, read_sheet_cells
from shelfwise.streaming import jobs

AS_OF = dt.datetime(2025, 6, 30)
LINES = ("shop string, product string, ts timestamp_ntz, qty bigint, line_total decimal(18,6), unit_cost decimal(18,6), "
         "unit_price decimal(18,6), unit_profit decimal(18,6)")


def lines(spark, rows):
    return spark.createDataFrame([(s, p, AS_OF - dt.timedelta(days=d), q, *map(Decimal, (q * 10, 4, 10, 6))) for s, p, d, q in rows], LINES)


def latest(spark, *shops):
    return spark.createDataFrame([(s, AS_OF) for s in shops], "shop string, exported_at timestamp_ntz")


def test_every_product_has_a_forecast(spark):
    steady = [("a", "steady", 7 * week + 3, 6) for week in range(40)]
    sold = lines(spark, [*steady, ("a", "old", 270, 9), ("a", "returned", 3, -5), ("new", "first", 10, 6), ("new", "first", 1, 2), ("a", "later", -5, 3)])
    got = {(r["shop"], r["product"]): r["forecast_units"] for r in planning.demand_forecast(sold, latest(spark, "a", "new")).where("week = 4").collect()}
    assert abs(got["a", "steady"] - 6) < 1e-9 and 0 < got["a", "old"] < 9 / 40 and got["a", "returned"] == got["a", "later"] == 0
    assert abs(got["new", "first"] - 4) < 0.1 and len(got) == 5


def test_forecast_follows_the_season(spark):
    """December sells three times as much every year; the forecast for July must not, that for December must."""
    days = range(0, 1500, 7)
    sold = lines(spark, [("a", "toy", d, 30 if (AS_OF - dt.timedelta(days=d)).month == 12 else 10) for d in days])
    units = {}
    for month in (6, 11):
        asof = spark.createDataFrame([("a", dt.datetime(2024, month, 30))], "shop string, exported_at timestamp_ntz")
        units[month] = planning.demand_forecast(sold, asof).where("week = 2").first()["forecast_units"]
    assert 8 < units[6] < 14 and 22 < units[11] < 40


def test_forecast_is_closer_than_the_average_of_twelve_weeks(spark, medium_dir):
    sold = stored(exports.current_sales_merge(read_sale_rows(spark, medium_dir)), "sold")
    newest = exports.latest_export_per_shop(read_sale_rows(spark, medium_dir))
    error = {"forecast": 0.0, "average": 0.0}
    # What was sold in the four weeks after an earlier day, three times.
    for back in (28, 56, 84):
        cut = newest.withColumn("exported_at", F.col("exported_at") - F.expr(f"INTERVAL {back} DAYS"))
        lines_at = sold.where("product IS NOT NULL").join(cut.select("shop", F.col("exported_at").alias("cut")), "shop")
        known = sold.join(lines_at.where("ts <= cut").select("shop", "row_id"), ["shop", "row_id"], "left_semi")
        days = F.timestamp_diff("DAY", F.col("cut"), F.col("ts"))
        real = lines_at.groupBy("shop", "product").agg(
            F.sum(F.when((F.col("ts") > F.col("cut")) & (days < 28), F.col("qty"))).alias("real"),
            F.sum(F.when((F.col("ts") <= F.col("cut")) & (days > -84), F.col("qty"))).alias("before"))
        told = planning.demand_forecast(known, cut).groupBy("shop", "product").agg(F.sum("forecast_units").alias("told"))
        for r in told.join(real, ["shop", "product"]).collect():
            error["forecast"] += (r["told"] - (r["real"] or 0)) ** 2
            error["average"] += (max(r["before"] or 0, 0) / 3 - (r["real"] or 0)) ** 2
    assert error["forecast"] < error["average"]


def test_segments_of_small_shops_and_ties(spark):
    sold = lines(spark, [("one", "only", 2, 5), *(("ties", f"p{i}", 2, 5) for i in range(6)), *(("many", f"p{i}", 2 + 40 * i, 50 - 6 * i) for i in range(8))])
    got = {(r["shop"], r["product"]): r["segment"] for r in planning.product_segments(sold, latest(spark, "one", "ties", "many")).collect()}
    assert got["one", "only"] == "champion" and {got["ties", f"p{i}"] for i in range(6)} == {"champion"}
    assert got["many", "p0"] == "champion" and got["many", "p7"] == "dormant"


def test_products_are_in_the_segment_with_the_nearest_mean(spark, small_dir):
    first, again = ({(r["shop"], r["product"]): r for r in checks.product_segments(spark, small_dir).collect()} for _ in range(2))
    assert first == again
    shops = {}
    for r in first.values():
        days = 10_000 if r["recency_days"] is None else r["recency_days"]
        shops.setdefault(r["shop"], []).append([r["cluster"], *(np.sign(v) * np.log1p(abs(v)) for v in (*map(float, (r["revenue"], r["units"], r["margin"])), -days))])
    moved = total = 0
    for rows in map(np.asarray, shops.values()):
        x = (rows[:, 1:] - rows[:, 1:].mean(axis=0)) / np.maximum(rows[:, 1:].std(axis=0), 1e-12)
        means = {c: x[rows[:, 0] == c].mean(axis=0) for c in set(rows[:, 0])}
        for own, point in zip(rows[:, 0], x):
            gap = {c: ((point - mean) ** 2).sum() for c, mean in means.items()}
            moved, total = moved + (gap[own] > min(gap.values()) + 1e-6), total + 1
    assert moved <= 0.02 * total


def test_catalog_orders_filters_and_pages(spark):
    rows = [("s", i, name, on_hand, units, price, None if i % 3 else AS_OF - dt.timedelta(days=i))
            for i, (name, on_hand, units, price) in enumerate([("b", 1, 0, 5), ("a", 30, 4, None), (None, 2, 0, 7), ("c", 3, 2, 5), ("a", 25, 0, 1), ("d", 9, 9, 9)])]
    cards = spark.createDataFrame(rows, "source string, row_id long, product string, on_hand long, units_sold long, suggested_price long, last_purchase timestamp_ntz")

    def ids(*args, **more):
        return [r["row_id"] for r in catalog.browse(cards, *args, **more).orderBy("position").collect()]

    assert ids() == [1, 4, 0, 3, 5, 2] and ids("name_desc") == [5, 3, 0, 1, 4, 2]
    assert ids("price_asc") == [4, 0, 3, 2, 5, 1] and ids("price_desc") == [5, 2, 0, 3, 4, 1]
    assert ids("units_desc") == [5, 1, 3, 4, 0, 2] and ids("on_hand_desc") == [1, 4, 5, 3, 2, 0]
    assert ids("purchase_asc") == [3, 0, 1, 4, 5, 2] and ids("purchase_desc") == [0, 3, 1, 4, 5, 2]
    assert ids(filters=("low", "unsold")) == [0, 2] and ids(filters=("high",), term="A") == [1, 4] and ids(page=2, size=4) == [5, 2]
    assert ids(page=99, size=4) == [5, 2] and ids(page=0, size=4) == [1, 4, 0, 3] and ids(page=3, term="no such name") == []


def test_months_cut_weeks_at_their_edge(spark, small_dir):
    sales = clean_sales(read_sale_rows(spark, small_dir))
    page = dashboard.month_dashboard(sales)
    weeks = page.where("section = 'week'").groupBy("source", "month_key").agg(F.sum("amount").alias("a"), F.sum("units").alias("u"))
    plain = sales.where("month_key IS NOT NULL").groupBy("source", "month_key").agg(
        F.sum(F.coalesce("line_total", F.lit(0))).alias("a"), F.sum(F.coalesce("qty", F.lit(0))).alias("u"), F.count("*").alias("n"))
    assert sorted(weeks.collect()) == sorted(plain.drop("n").collect())
    assert page.where("section = 'ledger'").count() == plain.agg(F.sum("n")).first()[0]
    assert page.where("section LIKE 'top%'").agg(F.max("position")).first()[0] <= 10


def test_retention_starts_at_one(spark, small_dir):
    rows = reports.customer_retention(spark, small_dir).collect()
    assert rows and all(r["retention"] == 1 for r in rows if r["months_later"] == 0)
    assert all(0 < r["customers"] <= r["cohort_size"] and r["months_later"] >= 0 for r in rows)


def test_streams_read_folders_and_resume(spark, small_dir):
    root, out = new_folder(spark, "exports"), new_folder(spark, "stream")
    raw = read_sale_rows(spark, small_dir)
    cut = raw.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    path = f"{root}/sale_rows.parquet"
    raw.where(F.col("exported_at") <= cut).repartition(3).write.parquet(path)
    jobs.merged_sales(spark, root, out).count()
    raw.where(F.col("exported_at") > cut).repartition(2).write.mode("append").parquet(path)
    raw.where(F.col("exported_at") <= cut).limit(50).write.mode("append").parquet(path)
    got = jobs.merged_sales(spark, root, out)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, reports.current_sales_merge(spark, small_dir).select(got.columns).collect()))


def test_a_new_upload_replaces_the_rows_of_the_old_one(spark, small_dir):
    out, cells = new_folder(spark, "uploads"), read_sheet_cells(spark, small_dir)
    loads.ingest_workbooks(spark, cells, out)
    newer = cells.withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 900 DAYS"))
    loads.ingest_workbooks(spark, cells.unionByName(newer), out)
    for name in ("stock", "sales", "purchases"):
        table = spark.read.parquet(f"{out}/{name}")
        assert table.count() == table.select("source", "row_id").distinct().count()
