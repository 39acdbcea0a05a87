"""Stock jobs: stale stock, idle days, stock value and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import inventory
from shelfwise.operators.cleaning import clean_stock
from shelfwise.plans.common import load_store
from shelfwise.sources.tables import read_stock_rows


def stale_stock(spark: SparkSession, root: str) -> DataFrame:
    """The ten in-stock rows of each export idle the longest."""
    return inventory.stale_stock(load_store(spark, root))


def stale_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Stale stock of each export as display text."""
    return inventory.stale_stock_report(inventory.stale_stock(load_store(spark, root)))


def product_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """Last sale, last purchase and idle days of every stock row."""
    return inventory.product_idle_days(load_store(spark, root))


def top_stock(spark: SparkSession, root: str) -> DataFrame:
    """The ten stock rows of each export holding the most units."""
    return inventory.top_stock(clean_stock(read_stock_rows(spark, root)))


def stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with its value at cost and price, largest stock first."""
    return inventory.stock_report(clean_stock(read_stock_rows(spark, root)))


def duplicate_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once in the same stock snapshot."""
    return inventory.duplicate_stock_products(clean_stock(read_stock_rows(spark, root)))
