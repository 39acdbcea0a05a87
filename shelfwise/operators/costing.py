"""Profit of sales lines by what the sold units were bought for, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import z
from shelfwise.operators.measures import SUM, known_products, zsum

_PRODUCT = ["source", "product"]


def _numbered_units(lines: DataFrame) -> DataFrame:
    """Dated lines that move units in, each with the running number of its last unit."""
    so_far = (Window.partitionBy(*_PRODUCT).orderBy("ts", "row_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (known_products(lines).where("ts IS NOT NULL AND qty > 0")
            .withColumn("last_unit", F.sum("qty").over(so_far)))


def fifo_profit(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Cost and profit of every sales line; the nth unit sold is the nth unit bought.

    Units beyond all units bought cost the sales line's own unit cost. Returns,
    undated lines and lines without a product take no part.

    The ends of all lines, sales and purchases together, cut a product's units
    into spans that belong to one sale and one purchase. So each line is read
    once, and no sale is paired with every purchase of its product. A window
    holds one product of one workbook.
    """
    sold = _numbered_units(sales).select(
        *_PRODUCT, "last_unit",
        F.struct("row_id", "ts", "qty", z("line_total").alias("total"), z("unit_cost").alias("cost")).alias("sale"))
    bought = _numbered_units(purchases).select(*_PRODUCT, "last_unit", F.struct(z("unit_cost").alias("cost")).alias("purchase"))
    # From the last unit back, the line met most recently is the one that holds the span.
    back = Window.partitionBy(*_PRODUCT).orderBy(F.desc("last_unit"))
    met = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = sold.unionByName(bought, allowMissingColumns=True).select(
        *_PRODUCT,
        F.last("sale", ignorenulls=True).over(met).alias("sale"),
        F.last("purchase", ignorenulls=True).over(met).alias("purchase"),
        (F.col("last_unit") - F.coalesce(F.lead("last_unit").over(back), F.lit(0))).alias("units"),
    ).where("sale IS NOT NULL")
    lines = spans.groupBy(*_PRODUCT, "sale").agg(
        zsum(F.when(F.col("purchase").isNull(), F.col("units")), "bigint").alias("unmatched_units"),
        zsum(F.coalesce("purchase.cost", "sale.cost") * F.col("units")).alias("fifo_cost"))
    return lines.select("source", "sale.row_id", "product", "sale.ts", "sale.qty", "unmatched_units", "fifo_cost",
                        (F.col("sale.total") - F.col("fifo_cost")).cast(SUM).alias("fifo_profit"))
