"""The sales page for every month that a user can choose, and how customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import z
from shelfwise.operators.measures import zsum
from shelfwise.operators.ordering import positions
from shelfwise.operators.rankings import top_products_by_profit, top_products_by_revenue, top_products_by_units
from shelfwise.operators.sales import weekly_figures


def month_dashboard(sales: DataFrame) -> DataFrame:
    """Weekly revenue, three top-ten lists and the ledger of every month of every export.

    Only the month's own lines count, so a week that the month's edge cuts
    holds that month's days. ``section`` is ``week``, ``top_revenue``,
    ``top_units``, ``top_profit`` or ``ledger``; ``position`` numbers its
    entries from 1.
    """
    # The reports work per source; here a source is one month of an export.
    lines = sales.where("month_key IS NOT NULL").withColumn("source", F.struct("source", "month_key"))
    weeks = positions(weekly_figures(lines), ["source"], ["year", "week"])
    ledger = positions(lines, ["source"], [F.desc("ts"), F.asc("row_id")])

    def section(rows: DataFrame, name: str, position: str, label: str, amount: Column) -> DataFrame:
        row = F.col("row_id") if name == "ledger" else F.lit(None)
        units = F.coalesce("qty", F.lit(0)) if name == "ledger" else F.col("units")
        return rows.select("source.source", "source.month_key", F.lit(name).alias("section"), F.col(position).cast("bigint").alias("position"),
                           F.col(label).alias("name"), amount.cast("decimal(38,6)").alias("amount"), units.cast("bigint").alias("units"),
                           row.cast("bigint").alias("row_id"))

    return (section(weeks, "week", "position", "label", F.col("revenue"))
            .unionByName(section(top_products_by_revenue(lines), "top_revenue", "rank", "product", F.col("revenue")))
            .unionByName(section(top_products_by_units(lines), "top_units", "rank", "product", F.lit(None)))
            .unionByName(section(top_products_by_profit(lines), "top_profit", "rank", "product", F.col("profit")))
            .unionByName(section(ledger, "ledger", "position", "product", F.col("line_total"))))


def customer_retention(merged_with_customer: DataFrame) -> DataFrame:
    """How many new customers of each shop and month buy again in later months.

    A customer belongs to one shop and starts in the month of the earliest
    dated line. Lines are reduced to one row per customer and month first.
    """
    named = (merged_with_customer.where("ts IS NOT NULL").withColumn("customer", F.trim("customer")).where("customer != ''"))
    months = named.groupBy("shop", "customer", "month_key").agg(zsum(z("line_total")).alias("revenue"))
    starts = months.groupBy("shop", "customer").agg(F.min("month_key").alias("cohort"))
    sizes = starts.groupBy("shop", "cohort").agg(F.count("*").alias("cohort_size"))

    def number(month: str) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, -2, 2).cast("int")

    later = months.join(starts, ["shop", "customer"]).groupBy("shop", "cohort", (number("month_key") - number("cohort")).alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
    return later.join(sizes, ["shop", "cohort"]).select(
        "shop", "cohort", "months_later", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")
