"""Product rankings: best sellers and top products by revenue, units or profit.

Lines are first reduced to one row per (export, product) with map-side
aggregation; only then are the top rows per export kept, with a group limit
applied before the shuffle. Ties always break on the product text in
code-point order, so rankings are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.measures import known_products, product_sales, zsum
from shelfwise.operators.ordering import top_k


def _by(measure: str) -> list[F.Column]:
    return [F.desc(measure), F.asc("product")]


def best_sellers(sales: DataFrame, k: int = 5, group: tuple[str, ...] = ("source",)) -> DataFrame:
    """The ``k`` products with most units sold over all time, undated lines included."""
    units = known_products(sales).groupBy(*group, "product").agg(zsum("qty", "bigint").alias("units"))
    return top_k(units, list(group), _by("units"), k).select(*group, "rank", "product", "units")


def top_products_by_units(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each export with most units sold."""
    return best_sellers(sales, k)


def top_products_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each export with the highest revenue, with units."""
    perf = product_sales(sales)
    return top_k(perf, ["source"], _by("revenue"), k).select(
        "source", "rank", "product", "revenue", "units")


def top_products_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each export with the highest recorded profit, with units."""
    perf = product_sales(sales)
    return top_k(perf, ["source"], _by("profit"), k).select(
        "source", "rank", "product", "profit", "units")


def monthly_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of every month of every export."""
    dated = sales.where(F.col("month_key").isNotNull())
    perf = known_products(dated).groupBy("source", "month_key", "product").agg(
        zsum(F.coalesce("line_total", F.lit(0))).alias("revenue"),
        zsum("qty", "bigint").alias("units"),
    )
    return top_k(perf, ["source", "month_key"], _by("revenue"), k).select(
        "source", "month_key", "rank", "product", "revenue", "units")


def chain_best_sellers(latest_sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names selling most units across shops.

    ``latest_sales`` holds the typed sales of each shop's latest export.
    Names are compared as exact text.
    """
    per_shop = known_products(latest_sales).groupBy("product", "shop").agg(
        zsum("qty", "bigint").alias("units"))
    per_product = per_shop.groupBy("product").agg(
        zsum("units", "bigint").alias("units"),
        F.count(F.lit(1)).alias("shops"),
    )
    return top_k(per_product, [], _by("units"), k).select("rank", "product", "units", "shops")
