"""Jobs that look ahead or across customers: what to reorder, what sells together, what stops selling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx, baskets, demand_shifts as shifts, exports, printing, product_search as search, restocking, stale_risk, stockouts
from shelfwise.operators.cleaning import BY_LINE, SALES_TEXT_COLUMNS, Store, clean_purchases, clean_sales, clean_stock
from shelfwise.plans.common import load_store, written
from shelfwise.session import stored
from shelfwise.sources.tables import read_purchase_rows, read_sale_rows, read_stock_rows

SEARCHES = ("capa silicone preto", "cabo usb-c 2m", "fone sem fio", "pelicula", "carregador turbo veicular")


def _merged(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    return exports.current_sales_merge(read_sale_rows(spark, root), extra)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's newest export; a small table that several steps read."""
    return stored(exports.latest_export_per_shop(read_stock_rows(spark, root), read_sale_rows(spark, root), read_purchase_rows(spark, root)), "latest-exports")


def stale_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """The products in stock of each shop's newest export, with the chance that none is sold for sixty days."""
    latest = _latest(spark, root)
    snapshots = stored(stale_risk.stock_snapshots(load_store(spark, root)), "snapshots")
    model = stale_risk.fit(stored(stale_risk.with_outcome(snapshots, _merged(spark, root), latest), "examples"))
    current = snapshots.join(latest.select(F.col("latest_source").alias("source")), "source", "left_semi")
    return stale_risk.with_risk(current, model).select("shop", "source", "product", "on_hand", "idle_days", "risk")


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of products that two or more customers bought on one day, over all shops."""
    return baskets.bought_together(_merged(spark, root, ["customer"]))


def customer_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer, by what customers with shared purchases bought."""
    return baskets.customer_suggestions(_merged(spark, root, ["customer"]))


def stockout_losses(spark: SparkSession, root: str) -> DataFrame:
    """Periods without stock and the revenue that each cost."""
    return stockouts.stockout_losses(clean_stock(read_stock_rows(spark, root)), stored(_merged(spark, root), "merged-sales"))


def product_search(spark: SparkSession, root: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The ten best product names of each shop for each search text; the word index is written first."""
    newest = _latest(spark, root).select(F.col("latest_source").alias("source"))
    names = (read_stock_rows(spark, root).join(newest, "source", "left_semi").where("product IS NOT NULL").select("shop", "product").distinct())
    return search.search_products(written(search.word_index(names), root, "word_index"), searches)


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated customers of each shop over every span of months, from one written summary for each month."""
    return approx.customer_reach(written(approx.monthly_customers(_merged(spark, root, ["customer"])), root, "monthly_customers"))


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The levels of weekly demand for each product of a shop, and when they changed."""
    return shifts.demand_shifts(_merged(spark, root), _latest(spark, root))


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """What each shop should buy next to cover thirty days of sales."""
    latest = _latest(spark, root)
    newest = latest.select(F.col("latest_source").alias("source"))
    stock, sold, bought = (read(spark, root).join(newest, "source", "left_semi") for read in (read_stock_rows, read_sale_rows, read_purchase_rows))
    return restocking.reorder_plan(latest, Store(stock=clean_stock(stock), sales=clean_sales(sold), purchases=clean_purchases(bought)))


def stock_age(spark: SparkSession, root: str) -> DataFrame:
    """Which purchases the stock of each export came from, how old it is and what it is worth."""
    return restocking.stock_age(clean_stock(read_stock_rows(spark, root)), clean_purchases(read_purchase_rows(spark, root)))


def printed_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Every report of each export as written lines of Brazilian display text."""
    # Several sections read each table, whose texts are parsed once.
    store = Store(stock=stored(clean_stock(read_stock_rows(spark, root)), "typed-stock"),
                  sales=stored(clean_sales(read_sale_rows(spark, root), SALES_TEXT_COLUMNS, BY_LINE), "typed-sales"),
                  purchases=stored(clean_purchases(read_purchase_rows(spark, root)), "typed-purchases"))
    return written(printing.printed_dashboard(store), root, "printed_dashboard")
