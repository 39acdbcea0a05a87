"""Jobs over the store derived from the shared part and line item tables.

The derived store is looked at a fixed moment (see :mod:`shelfwise.sources.shared`)
and reported as one export; the export tag is dropped from the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog as cat
from shelfwise.operators import inventory, kpis, rankings, sales
from shelfwise.sources.shared import SHARED_MONTH, shared_store


def shared_stock_view(spark: SparkSession, root: str) -> DataFrame:
    """One stock row per part."""
    return shared_store(spark, root).stock.drop("source", "shop", "exported_at")


def shared_sales_view(spark: SparkSession, root: str) -> DataFrame:
    """Unreturned line items as sales lines."""
    return shared_store(spark, root).sales.drop("source", "shop", "exported_at")


def shared_purchases_view(spark: SparkSession, root: str) -> DataFrame:
    """Returned line items as purchase lines."""
    return shared_store(spark, root).purchases.drop("source", "shop", "exported_at")


def shared_stale_stock(spark: SparkSession, root: str) -> DataFrame:
    """The ten in-stock parts idle the longest at the fixed moment."""
    return inventory.stale_stock(shared_store(spark, root)).drop("source")


def shared_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    """June 2001 figures on the shared store."""
    return kpis.month_kpis(shared_store(spark, root), SHARED_MONTH)


def shared_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling parts of all time."""
    return rankings.best_sellers(shared_store(spark, root).sales).drop("source")


def shared_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue on the shared store, calendar year with ISO week."""
    return sales.weekly_revenue(shared_store(spark, root).sales).drop("source")


def shared_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The full product catalog of the shared store at the fixed moment."""
    return cat.catalog_cards(cat.product_catalog(shared_store(spark, root))).drop("source")


def shared_stock_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock, high-stock, unsold and never-active counts on the shared store."""
    catalog = cat.product_catalog(shared_store(spark, root))
    return cat.stock_filter_counts(catalog).drop("source")
