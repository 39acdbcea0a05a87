"""What to buy next, and how old the stock is that lies on the shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import whole_days
from shelfwise.operators.cleaning import Store
from shelfwise.operators.measures import SUM, known_products
from shelfwise.operators.names import by_normal_name

BASIS_DAYS = 90
_PRODUCT = ["source", "product"]


def reorder_plan(latest: DataFrame, store: Store) -> DataFrame:
    """Products that each shop should reorder to cover thirty days of sales, with units and cost.

    ``latest`` is ``latest_export_per_shop``, and ``store`` holds those
    exports. The need is a third of what was sold in the ``BASIS_DAYS`` days
    up to the export, less what is in stock. A unit costs what it cost last
    time; without a priced purchase, the highest average cost in the stock
    sheet. Names are compared in normal form; a product that the stock sheet
    lacks has no stock.
    """
    shops = latest.select("shop", F.col("latest_source").alias("source"), F.col("exported_at").alias("as_of"))

    def lines(table: DataFrame) -> DataFrame:
        return by_normal_name(table.drop("shop").join(shops, "source"))

    recent = F.col("ts") > F.col("as_of") - F.expr(f"INTERVAL {BASIS_DAYS} DAYS")
    sold = lines(store.sales).where((F.col("ts") <= F.col("as_of")) & recent).groupBy("shop", "product").agg(F.sum("qty").alias("units_sold"))
    held = lines(store.stock).groupBy("shop", "product").agg(
        F.greatest(F.sum("on_hand"), F.lit(0)).alias("on_hand"), F.max(F.when(F.col("avg_unit_cost") > 0, F.col("avg_unit_cost"))).alias("usual_cost"))
    paid = lines(store.purchases).where("ts <= as_of AND unit_cost > 0").groupBy("shop", "product").agg(
        F.max_by("unit_cost", F.struct("ts", "row_id")).alias("last_cost"))
    needed = sold.where("units_sold > 0").join(held, ["shop", "product"], "left").select(
        "shop", "product", "units_sold", F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"),
        F.expr("(units_sold + 2) div 3 - coalesce(on_hand, 0)").cast("bigint").alias("order_units"), "usual_cost")
    cost = F.coalesce("last_cost", "usual_cost")
    return needed.where("order_units > 0").join(paid, ["shop", "product"], "left").select(
        "shop", "product", "units_sold", "on_hand", "order_units", cost.alias("unit_cost"), (F.col("order_units") * cost).cast(SUM).alias("order_cost"))


def stock_age(stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """The purchases that the units in stock came from, with their age and value.

    Older units are sold first, so the units on hand are those bought last.
    Units beyond all purchases have a row without one, at the highest average
    cost in the stock sheet. A window holds the purchases of one product of
    one workbook.
    """
    held = known_products(stock).groupBy(*_PRODUCT, "exported_at").agg(
        F.sum("on_hand").alias("on_hand"), F.max("avg_unit_cost").alias("usual_cost")).where("on_hand > 0")
    bought = known_products(purchases).where("qty > 0 AND ts IS NOT NULL").select(*_PRODUCT, "row_id", "ts", "qty", "unit_cost")
    newer = Window.partitionBy(*_PRODUCT).orderBy(F.desc("ts"), F.desc("row_id")).rowsBetween(Window.unboundedPreceding, -1)
    lines = (held.join(bought, _PRODUCT).where("ts <= exported_at").withColumn("newer", F.coalesce(F.sum("qty").over(newer), F.lit(0)))
             .where("newer < on_hand").withColumn("units", F.least(F.col("qty"), F.col("on_hand") - F.col("newer"))))
    known = lines.groupBy(*_PRODUCT).agg(F.sum("units").alias("known"))
    rest = held.join(known, _PRODUCT, "left").withColumn("units", F.col("on_hand") - F.coalesce("known", F.lit(0))).where("units > 0")

    def value(cost: str) -> F.Column:
        return (F.col("units") * F.col(cost)).cast(SUM).alias("value")

    return lines.select(*_PRODUCT, "row_id", F.col("ts").alias("bought_at"), whole_days("ts", "exported_at").alias("age_days"),
                        F.col("units").cast("bigint").alias("units"), value("unit_cost")).unionByName(
        rest.select(*_PRODUCT, F.lit(None).cast("bigint").alias("row_id"), F.lit(None).cast("timestamp_ntz").alias("bought_at"),
                    F.lit(None).cast("bigint").alias("age_days"), F.col("units").cast("bigint").alias("units"), value("usual_cost")))
