"""Headline figures of each export: revenue, profit, margin, purchases, stock value.

The three tables are summarized per export separately and stacked with
``unionByName`` before one final ``groupBy``; no outer joins are needed to
list exports that appear in only some of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.formatting import brl
from shelfwise.operators.cleaning import Store, z
from shelfwise.operators.measures import SUM, line_margin, line_profit, revenue_measures, zsum

MONEY_FIGURES = ["revenue", "profit", "margin", "purchases", "stock_at_cost", "stock_at_price"]


def _stack(parts: list[DataFrame], keys: list[str], figures: dict[str, str]) -> DataFrame:
    """Union partial figure rows and add them up per key."""
    filled = []
    for part in parts:
        cols = [F.col(k) for k in keys]
        for name, dtype in figures.items():
            cols.append((F.col(name) if name in part.columns else F.lit(0)).cast(dtype).alias(name))
        filled.append(part.select(*cols))
    stacked = reduce(lambda a, b: a.unionByName(b), filled)
    return stacked.groupBy(*keys).agg(*[zsum(n, t).alias(n) for n, t in figures.items()])


def _stock_figures(stock: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    return stock.groupBy(*keys).agg(
        zsum(F.col("avg_unit_cost") * F.col("on_hand")).alias("stock_at_cost"),
        zsum(F.col("suggested_price") * F.col("on_hand")).alias("stock_at_price"),
        zsum("on_hand", "bigint").alias("stock_units"), *more,
    )


KPI_FIGURES = {"revenue": SUM, "profit": SUM, "margin": SUM, "purchases": SUM,
               "stock_at_cost": SUM, "stock_at_price": SUM, "stock_units": "bigint"}


def sized_kpi_summary(store: Store) -> DataFrame:
    """:func:`kpi_summary` with ``rows``, the number of sheet rows that the figures come from."""
    rows = F.count(F.lit(1)).alias("rows")
    sales = store.sales.groupBy("source").agg(*revenue_measures(), rows)
    purchases = store.purchases.groupBy("source").agg(zsum("line_cost").alias("purchases"), rows)
    stock = _stock_figures(store.stock, ["source"], rows)
    return _stack([sales, purchases, stock], ["source"], KPI_FIGURES | {"rows": "bigint"})


def kpi_summary(store: Store) -> DataFrame:
    """All-time figures of every export found in any of the three tables.

    Sales include undated lines and lines without a product; stock includes
    blank, duplicate and footer rows, and negative stock subtracts.
    """
    return sized_kpi_summary(store).select("source", *KPI_FIGURES)


def kpi_summary_formatted(kpis: DataFrame) -> DataFrame:
    """KPI figures as Brazilian display text in whole reais."""
    money = ["revenue", "profit", "purchases", "stock_at_cost", "stock_at_price"]
    return kpis.select(
        "source",
        *[brl(c, cents=False).alias(c) for c in money],
        F.col("stock_units").cast("string").alias("stock_units"),
    )


def monthly_kpis(store: Store) -> DataFrame:
    """Revenue, profit, margin, purchases and sale lines of every month of every export.

    Undated lines belong to no month.
    """
    sales = store.sales.where(F.col("month_key").isNotNull()).groupBy("source", "month_key").agg(
        *revenue_measures(), F.count(F.lit(1)).alias("sale_lines"))
    purchases = (store.purchases.where(F.col("month_key").isNotNull())
                 .groupBy("source", "month_key").agg(zsum("line_cost").alias("purchases")))
    figures = {"revenue": SUM, "profit": SUM, "margin": SUM, "purchases": SUM,
               "sale_lines": "bigint"}
    return _stack([sales, purchases], ["source", "month_key"], figures).select(
        "source", "month_key", *figures)


def _export_month() -> Column:
    return F.date_format("exported_at", "yyyy-MM")


def default_month_kpis(store: Store) -> DataFrame:
    """Opening figures of an export: its own month if it has sales, else all time.

    There is no fallback to the latest month with sales.
    """
    in_month = F.col("month_key") == _export_month()

    def both(name: str, value: Column) -> list[Column]:
        return [zsum(value).alias(f"{name}_all"), zsum(F.when(in_month, value)).alias(f"{name}_month")]

    sales = store.sales.groupBy("source").agg(
        *both("revenue", z("line_total")), *both("profit", line_profit()),
        F.count(F.when(in_month, F.lit(1))).alias("month_lines"),
    )
    purchases = store.purchases.groupBy("source").agg(*both("purchases", F.col("line_cost")))
    stock = _stock_figures(store.stock, ["source"])
    months = store.sales.groupBy("source").agg(F.first(_export_month()).alias("_m"))
    figures = {"revenue_all": SUM, "revenue_month": SUM, "profit_all": SUM, "profit_month": SUM,
               "purchases_all": SUM, "purchases_month": SUM, "month_lines": "bigint",
               "stock_at_cost": SUM, "stock_at_price": SUM, "stock_units": "bigint"}
    stacked = _stack([sales, purchases, stock], ["source"], figures).join(months, "source", "left")
    has_month = F.col("month_lines") > 0

    def pick(name: str) -> Column:
        return F.when(has_month, F.col(f"{name}_month")).otherwise(F.col(f"{name}_all")).alias(name)

    return stacked.select(
        "source",
        F.when(has_month, F.col("_m")).alias("month"),
        pick("revenue"), pick("profit"), pick("purchases"),
        "stock_at_cost", "stock_at_price", "stock_units",
    )


def available_months(sales: DataFrame) -> DataFrame:
    """Months with sales of each export, newest first (rank 1 is the newest).

    One row per (export, month) after aggregation, so the window holds at
    most one row per calendar month of an export.
    """
    months = sales.where(F.col("month_key").isNotNull()).select("source", "month_key").distinct()
    w = Window.partitionBy("source").orderBy(F.desc("month_key"))
    return months.withColumn("rank", F.row_number().over(w)).select("source", "month_key", "rank")


def sale_profit_mismatch(sales: DataFrame) -> DataFrame:
    """Per export: lines whose recorded profit is off price - cost, and both profit totals."""
    off = (F.col("unit_profit") - (F.col("unit_price") - F.col("unit_cost"))).cast("decimal(38,6)")
    return sales.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.abs(off) > F.lit(0.01), F.lit(1))).alias("differing"),
        zsum(line_profit()).alias("profit"),
        zsum(line_margin()).alias("margin"),
    )


def shop_monthly_revenue(latest_sales: DataFrame) -> DataFrame:
    """Revenue, units and lines per month of each shop's latest export."""
    return (latest_sales.where(F.col("month_key").isNotNull())
            .groupBy("shop", "month_key").agg(
                zsum(z("line_total")).alias("revenue"),
                zsum("qty", "bigint").alias("units"),
                F.count(F.lit(1)).alias("lines")))


def in_month(month: str) -> Column:
    """Lines dated in ``month`` (``yyyy-MM``), as a time range on ``ts``.

    Equivalent to ``month_key == month`` but written as a range so that, on
    tables whose ``ts`` is a stored column, the filter reaches the scan.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return (F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 MONTH"))


def month_kpis(store: Store, month: str) -> DataFrame:
    """One row: revenue, profit and purchases of ``month``; stock figures over all rows."""
    one = [F.lit(1).alias("_one")]
    sales = store.sales.where(in_month(month)).groupBy(*one).agg(
        zsum(z("line_total")).alias("revenue"), zsum(line_profit()).alias("profit"))
    purchases = store.purchases.where(in_month(month)).groupBy(*one).agg(
        zsum("line_cost").alias("purchases"))
    stock = _stock_figures(store.stock.withColumn("_one", F.lit(1)), ["_one"])
    figures = {"revenue": SUM, "profit": SUM, "purchases": SUM,
               "stock_at_cost": SUM, "stock_at_price": SUM, "stock_units": "bigint"}
    base = store.stock.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return _stack([base, sales, purchases, stock], ["_one"], figures).select(*figures)
