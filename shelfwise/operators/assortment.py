"""What a shop could add to its range: products that sell in many other shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.measures import known_products, zsum
from shelfwise.operators.names import normal_form
from shelfwise.operators.ordering import numbered
from shelfwise.session import stored


def carried_products(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Per shop and normal product name: units sold, and whether any sales line names it."""
    sold = known_products(sales).groupBy("shop", "product").agg(F.sum("qty").alias("units"), F.lit(True).alias("sold"))
    listed = known_products(stock).select("shop", "product", F.lit(0).cast("bigint").alias("units"), F.lit(False).alias("sold")).distinct()
    return (sold.unionByName(listed).withColumn("product", normal_form("product")).where("product != ''")
            .groupBy("shop", "product").agg(zsum("units", "bigint").alias("units"), F.bool_or("sold").alias("sold")))


def assortment_gaps(shops: DataFrame, sales: DataFrame, stock: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``shops``, the ``k`` products selling in the most shops that it does not carry.

    ``sales`` and ``stock`` hold each shop's latest export. Products are placed
    in one order for all shops (most shops, most units, name), so a shop's gaps
    are the first places that its own products leave free: the jth free place
    is j plus the number of its products with fewer than j free places before
    them. No shop is paired with products other than its own and its gaps.
    """
    carried = stored(carried_products(sales, stock), "assortment")
    ranking = carried.where("sold").groupBy("product").agg(F.count("*").alias("shops"), zsum("units", "bigint").alias("units"))
    placed = numbered(ranking, [F.desc("shops"), F.desc("units"), F.asc("product")], "place")
    own = carried.join(placed.select("product", "place"), "product").select(
        "shop", (F.col("place") - F.row_number().over(Window.partitionBy("shop").orderBy("place"))).alias("free_before"))
    skipped = own.groupBy("shop").agg(*(F.count_if(F.col("free_before") < j).alias(f"_{j}") for j in range(1, k + 1)))
    gaps = shops.select("shop").join(skipped, "shop", "left").select(
        "shop", F.posexplode(F.array(*(F.coalesce(f"_{j}", F.lit(0)) + j for j in range(1, k + 1)))).alias("rank", "place"))
    return gaps.join(placed, "place").select("shop", (F.col("rank") + 1).alias("rank"), "product", "shops", "units")
