"""Report jobs over the raw sheet tables of many exports.

Each job cleans what it needs (stock, sales, purchases) and returns one
report table; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as cat
from shelfwise.operators import assortment, costing, dashboard, exports, kpis, rankings, sales
from shelfwise.operators.cleaning import (BY_LINE, SALES_TEXT_COLUMNS, clean_purchases, clean_sales,
                                          clean_stock)
from shelfwise.operators.history import SalesHistory, StockHistory
from shelfwise.plans.common import load_store, written
from shelfwise.session import stored, table_tag, work_dir
from shelfwise.sources.tables import read_purchase_rows, read_sale_rows, read_stock_rows

CATALOG_SEARCH_TERM = "película|fone"
CATALOG_BROWSE_TERM = "cabo"
CATALOG_PAGE = 2
CATALOG_PAGE_SIZE = 12
SUMMARY_REQUESTED_PAGE = 5


def _sales(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return clean_sales(read_sale_rows(spark, root), keep)


def _stock(spark: SparkSession, root: str) -> DataFrame:
    return clean_stock(read_stock_rows(spark, root))


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return clean_purchases(read_purchase_rows(spark, root))


# ------------------------------------------------------------- cleaning


def clean_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines of every export, kept as a table in the shared folder."""
    return written(_sales(spark, root), root, "clean_sale_rows")


def clean_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase lines of every export, kept as a table in the shared folder."""
    return written(_purchases(spark, root), root, "clean_purchase_rows")


def clean_stock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed stock rows of every export, kept as a table in the shared folder."""
    return written(_stock(spark, root), root, "clean_stock_rows")


# ------------------------------------------------------------- figures


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """All-time headline figures of each export."""
    return kpis.kpi_summary(load_store(spark, root))


def kpi_summary_formatted(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures as Brazilian display text."""
    return kpis.kpi_summary_formatted(kpis.kpi_summary(load_store(spark, root)))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Figures of every month of every export."""
    return kpis.monthly_kpis(load_store(spark, root))


def default_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Opening figures of each export: its own month if it has sales, else all time."""
    return kpis.default_month_kpis(load_store(spark, root))


def available_months(spark: SparkSession, root: str) -> DataFrame:
    """Months with sales of each export, newest first."""
    return kpis.available_months(_sales(spark, root))


def sale_profit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Recorded profit against price minus cost, per export."""
    return kpis.sale_profit_mismatch(_sales(spark, root))


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar year and ISO week of each export."""
    return sales.weekly_revenue(_sales(spark, root), "calendar")


def weekly_revenue_iso(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ISO week-year and week of each export."""
    return sales.weekly_revenue(_sales(spark, root), "iso")


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line, newest first, with its margin and free-text columns."""
    return sales.sales_ledger(_sales(spark, root, SALES_TEXT_COLUMNS))


# ------------------------------------------------------------- rankings


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Five best-selling products of each export."""
    return rankings.best_sellers(_sales(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-revenue products of each export."""
    return rankings.top_products_by_revenue(_sales(spark, root))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    """Ten products of each export with most units sold."""
    return rankings.top_products_by_units(_sales(spark, root))


def top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-profit products of each export."""
    return rankings.top_products_by_profit(_sales(spark, root))


def monthly_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Three highest-revenue products of every month of every export."""
    return rankings.monthly_top_products(clean_sales(read_sale_rows(spark, root), deal_by=BY_LINE))


def fifo_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every sales line by what its units were bought for, first in, first out."""
    return costing.fifo_profit(_sales(spark, root), _purchases(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit, margin, units and lines per product of each export."""
    return sales.product_performance(_sales(spark, root))


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C class of each product by cumulative revenue share."""
    return sales.abc_classification(_sales(spark, root))


def products_missing_from_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products sold in an export but absent from its stock sheet."""
    return sales.products_missing_from_stock(_sales(spark, root), _stock(spark, root))


def stock_sheet_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units sold typed in the stock sheet against the sales sheet."""
    raw_stock = read_stock_rows(spark, root)
    return sales.stock_sheet_reconciliation(raw_stock, clean_stock(raw_stock), _sales(spark, root))


def stock_movement_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily units bought and sold per product with the running balance."""
    return sales.stock_movement_balance(_sales(spark, root), _purchases(spark, root))


def late_sale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines entered long after later-dated lines above them."""
    return sales.late_sale_rows(_sales(spark, root))


# ------------------------------------------------------------- catalog


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_catalog(load_store(spark, root))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog card per stock row of each export."""
    return cat.catalog_cards(_catalog(spark, root))


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalog cards whose name matches the search pattern, ignoring case."""
    return cat.catalog_cards(cat.search_products(_catalog(spark, root), CATALOG_SEARCH_TERM))


def catalog_low_stock_selling(spark: SparkSession, root: str) -> DataFrame:
    """Cards nearly out of stock but still selling."""
    return cat.low_stock_selling(_catalog(spark, root)).select(
        "source", "row_id", "product", "on_hand", "units_sold", "days_since_sale", "recency")


def catalog_overstock_unsold(spark: SparkSession, root: str) -> DataFrame:
    """Cards with twenty or more in stock and no net units sold."""
    return cat.overstock_unsold(_catalog(spark, root)).select(
        "source", "row_id", "product", "on_hand", "suggested_price", "last_purchase", "badges")


def catalog_page(spark: SparkSession, root: str) -> DataFrame:
    """Page two of each export's catalog by name, twelve cards per page."""
    return cat.catalog_page(_catalog(spark, root), _stock(spark, root), CATALOG_PAGE, CATALOG_PAGE_SIZE)


def catalog_browse(spark: SparkSession, root: str) -> DataFrame:
    """Every sort order of the catalog with the filters shops combine most, all pages."""
    requests = {"name_asc": ("low", "unsold"), "name_desc": ("high", "sold"), "price_asc": ("low",), "price_desc": ("high",),
                "units_desc": ("sold",), "on_hand_desc": ("unsold",), "purchase_desc": ("low", "sold"), "purchase_asc": ("high", "unsold")}
    # Eight requests read the cards, which are computed once.
    cards = stored(_catalog(spark, root), "catalog")
    pages = [cat.browse(cards, order, CATALOG_BROWSE_TERM if order.startswith("purchase") else None, filters).withColumn("request", F.lit(order))
             for order, filters in requests.items()]
    return reduce(DataFrame.unionByName, pages).select(
        "source", "request", "position", "page", "row_id", "product", "on_hand", "units_sold", "suggested_price", "last_purchase", "badges", "highlight")


def catalog_page_summary(spark: SparkSession, root: str) -> DataFrame:
    """Result count, page count and clamped page for a requested page."""
    return cat.page_summary(_stock(spark, root), SUMMARY_REQUESTED_PAGE, CATALOG_PAGE_SIZE)


def catalog_by_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each export's catalog ordered by last purchase, oldest first."""
    return cat.catalog_by_last_purchase(load_store(spark, root))


def bought_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows bought at least once and never sold."""
    return cat.bought_never_sold(load_store(spark, root))


def sale_recency_bands(spark: SparkSession, root: str) -> DataFrame:
    """In-stock catalog rows per sales recency band."""
    return cat.sale_recency_bands(_catalog(spark, root))


# ------------------------------------------------------------- exports over time


def latest_export_per_shop(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's most recent export."""
    return exports.latest_export_per_shop(
        read_stock_rows(spark, root), read_sale_rows(spark, root), read_purchase_rows(spark, root))


def current_sales_merge(spark: SparkSession, root: str) -> DataFrame:
    """One sales line per (shop, row_id), later exports correcting earlier ones.

    New exports are merged into a table that is kept in the shared folder.
    """
    history = SalesHistory(f"{work_dir(spark)}/merged/sales/{table_tag(root)}")
    history.add_new(read_sale_rows(spark, root))
    return history.read(spark)


def current_stock_merge(spark: SparkSession, root: str) -> DataFrame:
    """One stock row per (shop, product), newer exports overriding older ones.

    New snapshots are merged into a table that is kept in the shared folder.
    """
    history = StockHistory(f"{work_dir(spark)}/merged/stock/{table_tag(root)}")
    history.add_new(read_stock_rows(spark, root))
    history.add_exports(read_sale_rows(spark, root), "sale_rows")
    history.add_exports(read_purchase_rows(spark, root), "purchase_rows")
    return history.read(spark)


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sales sheet rows added, removed or changed since the shop's previous export."""
    return exports.export_changes(read_sale_rows(spark, root))


def repeated_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows loaded more than once."""
    return exports.repeated_load_rows(
        sale_rows=read_sale_rows(spark, root),
        purchase_rows=read_purchase_rows(spark, root),
        stock_rows=read_stock_rows(spark, root),
    )


def _latest_sales(spark: SparkSession, root: str) -> DataFrame:
    return clean_sales(exports.latest_lines(read_sale_rows(spark, root)))


def shop_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines per month of each shop's latest export."""
    return kpis.shop_monthly_revenue(_latest_sales(spark, root))


def chain_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Twenty best-selling product names across shops, each from its latest export."""
    return rankings.chain_best_sellers(_latest_sales(spark, root))


def assortment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each shop that sell in the most other shops and that it does not carry."""
    latest = stored(latest_export_per_shop(spark, root), "latest-exports")
    sources = latest.select(F.col("latest_source").alias("source"))
    return assortment.assortment_gaps(latest, clean_sales(read_sale_rows(spark, root).join(sources, "source", "left_semi")),
                                      clean_stock(read_stock_rows(spark, root).join(sources, "source", "left_semi")))


def _merged_with_customer(spark: SparkSession, root: str) -> DataFrame:
    return exports.current_sales_merge(read_sale_rows(spark, root), ["customer"])


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Ten customers of each shop bringing the most revenue."""
    return sales.top_customers(_merged_with_customer(spark, root))


def month_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The sales page of every export for each month that has sales."""
    # Five sections read the lines, whose texts are parsed once.
    return dashboard.month_dashboard(stored(clean_sales(read_sale_rows(spark, root), deal_by=BY_LINE), "typed-sales"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each shop's new customers of a month come back, and what they spend."""
    return dashboard.customer_retention(_merged_with_customer(spark, root))
