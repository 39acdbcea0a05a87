"""A store derived from the shared ``part`` and ``lineitem`` tables.

The shared tables carry no stock or purchases, so one store is derived from
them: every part is a stocked product, unreturned line items are sales and
returned ones are purchases. Parts divisible by 23 (29) never sell (are never
bought), which gives the catalog unsold and never-bought products. Used to
check the reports on data of known size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import Store

# Moment at which the shared store is looked at (its line items end in late 2001).
SHARED_AS_OF = "2001-11-05 12:00:00"
SHARED_MONTH = "2001-06"


def _items(part: DataFrame) -> DataFrame:
    return part.selectExpr(
        "p_partkey",
        "p_size",
        "p_name || ' ' || CAST(p_partkey AS STRING) AS product",
        "CAST(p_retailprice AS DECIMAL(10,2)) AS price",
        "CAST(p_retailprice AS DECIMAL(10,2)) * CAST(40 + p_partkey % 60 AS DECIMAL(2,0)) * 0.01 AS cost",
    )


def shared_stock(part: DataFrame) -> DataFrame:
    """One stock row per part: on hand is its size minus two."""
    return _items(part).selectExpr(
        "p_partkey AS row_id",
        "product",
        "CAST(p_size - 2 AS BIGINT) AS on_hand",
        "CAST(cost AS DECIMAL(18,6)) AS avg_unit_cost",
        "CAST(price AS DECIMAL(18,6)) AS suggested_price",
    )


def _movements(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    items = _items(part)
    return lineitem.join(items, lineitem["l_partkey"] == items["p_partkey"]).selectExpr(
        "((l_orderkey * 10 + l_linenumber) * 100000 + l_partkey) * 1000000"
        " + (year(l_shipdate) - 1990) * 10000 + month(l_shipdate) * 100 + day(l_shipdate) AS row_id",
        "l_shipdate AS ts",
        "product",
        "p_partkey",
        "l_returnflag",
        "cost",
        "1 + CAST(l_quantity AS BIGINT) % 2 AS qty",
        "price * (1 - CAST(l_discount AS DECIMAL(3,2))) AS paid",
    )


def shared_sales(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Unreturned line items of parts not divisible by 23, as sales lines."""
    return _movements(lineitem, part).where("l_returnflag <> 'R' AND p_partkey % 23 <> 0").selectExpr(
        "row_id",
        "ts",
        "substr(CAST(ts AS STRING), 1, 7) AS month_key",
        "product",
        "qty",
        "CAST(paid AS DECIMAL(18,6)) AS unit_price",
        "CAST(paid * qty AS DECIMAL(18,6)) AS line_total",
        "CAST(cost AS DECIMAL(18,6)) AS unit_cost",
        "CAST(paid - cost AS DECIMAL(18,6)) AS unit_profit",
    )


def shared_purchases(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Returned line items of parts not divisible by 29, as purchase lines."""
    return _movements(lineitem, part).where("l_returnflag = 'R' AND p_partkey % 29 <> 0").selectExpr(
        "row_id",
        "ts",
        "substr(CAST(ts AS STRING), 1, 7) AS month_key",
        "product",
        "qty",
        "CAST(cost AS DECIMAL(18,6)) AS unit_cost",
        "CAST(cost * qty AS DECIMAL(18,6)) AS line_cost",
    )


SHARED_SOURCE = "shared"


def shared_store(spark: SparkSession, root: str) -> Store:
    """The shared views as one store, tagged as a single export.

    The single export is named ``shared`` and exported at the fixed moment
    :data:`SHARED_AS_OF`, so the per-export reports apply unchanged.
    """
    part = spark.read.parquet(f"{root.rstrip('/')}/part.parquet")
    lineitem = spark.read.parquet(f"{root.rstrip('/')}/lineitem.parquet")
    tag = [F.lit(SHARED_SOURCE).alias("source"), F.lit(SHARED_SOURCE).alias("shop"),
           F.lit(SHARED_AS_OF).cast("timestamp_ntz").alias("exported_at")]
    return Store(
        stock=shared_stock(part).select(*tag, "*"),
        sales=shared_sales(lineitem, part).select(*tag, "*"),
        purchases=shared_purchases(lineitem, part).select(*tag, "*"),
    )
