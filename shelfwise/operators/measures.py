"""Per-product and per-export measures over typed sales and purchases.

All aggregates group by ``source`` first: every report describes one export.
Sums use Spark's partial (map-side) aggregation, so a popular product or a
large export is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import z

SUM = "decimal(38,6)"


def zsum(c: Column | str, dtype: str = SUM) -> Column:
    """Sum that gives 0, not null, when there is nothing to sum."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def line_profit() -> Column:
    """Recorded unit profit times quantity (the headline profit figure)."""
    return z("unit_profit") * F.col("qty")


def line_margin() -> Column:
    """(Price - cost) times quantity, ignoring the recorded profit."""
    return (z("unit_price") - z("unit_cost")) * F.col("qty")


def revenue_measures() -> list[Column]:
    """Revenue, profit and margin of a set of sales lines."""
    return [
        zsum(z("line_total")).alias("revenue"),
        zsum(line_profit()).alias("profit"),
        zsum(line_margin()).alias("margin"),
    ]


def known_products(df: DataFrame) -> DataFrame:
    """Drop lines without a product name (they count in totals, not per product)."""
    return df.where(F.col("product").isNotNull())


def product_sales(sales: DataFrame, group: tuple[str, ...] = ("source",)) -> DataFrame:
    """Per product: revenue, profit, margin, units, lines and last sale time."""
    return known_products(sales).groupBy(*group, "product").agg(
        *revenue_measures(),
        zsum("qty", "bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.max("ts").alias("last_sale"),
    )


def product_units(sales: DataFrame, group: tuple[str, ...] = ("source",)) -> DataFrame:
    """Per product: units sold over all time and last sale time."""
    return known_products(sales).groupBy(*group, "product").agg(
        zsum("qty", "bigint").alias("units"),
        F.max("ts").alias("last_sale"),
    )


def product_purchases(purchases: DataFrame, group: tuple[str, ...] = ("source",)) -> DataFrame:
    """Per product: last purchase time (null when no line is dated)."""
    return known_products(purchases).groupBy(*group, "product").agg(
        F.max("ts").alias("last_purchase"),
    )
