"""Sales reports: weekly revenue, the ledger and per-product analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import quantity, whole_days
from shelfwise.operators.cleaning import SALES_TEXT_COLUMNS, z
from shelfwise.operators.measures import known_products, line_margin, product_sales, zsum
from shelfwise.operators.ordering import positions, previous_in_order, top_k

# ----------------------------------------------------------------- weeks


def iso_week_label(year: Column, week: Column) -> Column:
    """``dd/MM → dd/MM``: Monday and Sunday of ISO week ``week`` of ISO year ``year``.

    ``N/A`` when the year is null or that ISO year has no such week.
    """
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(F.date_trunc("week", jan4).cast("date"), (week - 1) * 7)
    sunday = F.date_add(monday, 6)
    valid = F.extract(F.lit("YEAROFWEEK"), monday) == year
    label = F.concat(F.date_format(monday, "dd/MM"), F.lit(" → "), F.date_format(sunday, "dd/MM"))
    return F.coalesce(F.when(valid, label), F.lit("N/A"))


def weekly_revenue(sales: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Revenue per (year, ISO week) of each export, with a Monday-to-Sunday label.

    ``week_year="calendar"`` pairs the calendar year with the ISO week, as
    the shop reports do (2024-12-31 is week 1 of 2024); ``"iso"`` uses the ISO
    week-year. Undated lines form one group with null year and week.
    """
    return weekly_figures(sales, week_year).select("source", "year", "week", "revenue", "label")


def weekly_figures(sales: DataFrame, week_year: str = "calendar") -> DataFrame:
    """:func:`weekly_revenue` with the units sold."""
    year = F.year("ts") if week_year == "calendar" else F.extract(F.lit("YEAROFWEEK"), F.col("ts"))
    weeks = sales.groupBy("source", year.cast("int").alias("year"), F.weekofyear("ts").cast("int").alias("week")).agg(
        zsum(z("line_total")).alias("revenue"), zsum("qty", "bigint").alias("units"))
    return weeks.withColumn("label", iso_week_label(F.col("year"), F.col("week")))


# ----------------------------------------------------------------- ledger


def sales_ledger(sales_with_text: DataFrame, text: list[str] = SALES_TEXT_COLUMNS) -> DataFrame:
    """Every sales line of each export, newest first, with its computed margin and the ``text`` columns."""
    lines = sales_with_text.withColumn("line_margin", line_margin().cast("decimal(38,6)"))
    order = [F.desc_nulls_last("ts"), F.asc("row_id")]
    return positions(lines, ["source"], order).select(
        "source", "row_id", "position", "ts", "product", "qty", "unit_price", "line_total",
        "unit_cost", "unit_profit", "line_margin", *text)


# ----------------------------------------------------------------- products


def product_performance(sales: DataFrame) -> DataFrame:
    """Revenue, profit, margin, units and line count of every product of every export."""
    return product_sales(sales).select(
        "source", "product", "revenue", "profit", "margin", "units", "lines")


def products_missing_from_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Products sold in an export that have no row in that export's stock sheet."""
    sold = known_products(sales).groupBy("source", "product").agg(
        zsum("qty", "bigint").alias("units"), zsum(z("line_total")).alias("revenue"))
    stocked = stock.select("source", "product").where(F.col("product").isNotNull())
    return sold.join(stocked, ["source", "product"], "left_anti")


def stock_sheet_reconciliation(raw_stock: DataFrame, stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold as typed in each stock snapshot against the export's sales sheet.

    For a product listed twice, the row with the smallest ``row_id`` counts.
    """
    recorded = (raw_stock.where(F.col("product").isNotNull())
                .groupBy("source", "product")
                .agg(F.min_by("sold", "row_id").alias("_sold")))
    sold = known_products(sales).groupBy("source", "product").agg(
        zsum("qty", "bigint").alias("units_sold"))
    joined = recorded.join(sold, ["source", "product"], "left")
    sold_recorded = quantity("_sold")
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint"))
    return joined.select(
        "source", "product",
        sold_recorded.alias("sold_recorded"),
        units.alias("units_sold"),
        F.coalesce(sold_recorded == units, F.lit(False)).alias("matches"),
    )


def abc_classification(sales: DataFrame) -> DataFrame:
    """Class A, B or C per product by cumulative share of the export's revenue.

    A up to 80% of revenue, B up to 95%, C beyond. The running sum is a
    window over the products of one export, one row per product.
    """
    perf = product_sales(sales).select("source", "product", "revenue")
    ordered = Window.partitionBy("source").orderBy(F.desc("revenue"), F.asc("product"))
    running = F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("revenue").over(Window.partitionBy("source"))
    share = F.when(total > 0, running.cast("double") / total.cast("double"))
    out = perf.withColumn("cumulative_share", share)
    cls = (F.when(F.col("cumulative_share") <= 0.8, "A")
           .when(F.col("cumulative_share") <= 0.95, "B").otherwise("C"))
    return out.withColumn("class", cls).select(
        "source", "product", "revenue", "cumulative_share", "class")


def stock_movement_balance(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Daily units bought and sold per product, with the running net movement.

    Lines are summed per (export, product, day) first, so the running window
    holds one row per active day of a product.
    """
    def daily(df: DataFrame, name: str) -> DataFrame:
        dated = known_products(df).where(F.col("ts").isNotNull())
        return dated.groupBy("source", "product", F.to_date("ts").alias("day")).agg(
            zsum("qty", "bigint").alias(name))

    bought = daily(purchases, "bought").withColumn("sold", F.lit(0).cast("bigint"))
    sold = daily(sales, "sold").withColumn("bought", F.lit(0).cast("bigint"))
    days = bought.unionByName(sold).groupBy("source", "product", "day").agg(
        zsum("bought", "bigint").alias("bought"), zsum("sold", "bigint").alias("sold"))
    w = (Window.partitionBy("source", "product").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("balance", F.sum(F.col("bought") - F.col("sold")).over(w))


# ----------------------------------------------------------------- late lines

LATE_CHUNK_ROWS = 100_000


def late_sale_rows(sales: DataFrame, late_days: int = 30, chunk_rows: int = LATE_CHUNK_ROWS) -> DataFrame:
    """Lines typed long after later-dated lines above them in the sheet.

    ``previous_max`` is the latest date among the lines above (smaller
    ``row_id``). It is a prefix maximum computed in two levels so a long sheet
    is never scanned by one task: a window inside fixed-size row chunks, and
    a running maximum over the per-chunk maxima.
    """
    dated = sales.where(F.col("ts").isNotNull()).select(
        "source", "row_id", "ts", F.floor(F.col("row_id") / chunk_rows).alias("_chunk"))
    inside = (Window.partitionBy("source", "_chunk").orderBy("row_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = dated.withColumn("_local_max", F.max("ts").over(inside))
    chunks = dated.groupBy("source", "_chunk").agg(F.max("ts").alias("_chunk_max"))
    before = (Window.partitionBy("source").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = chunks.select("source", "_chunk", F.max("_chunk_max").over(before).alias("_earlier_max"))
    joined = local.join(earlier, ["source", "_chunk"], "left")
    prev = F.greatest("_local_max", "_earlier_max")
    flagged = joined.withColumn("previous_max", prev).where(
        F.col("ts") < F.col("previous_max") - F.expr(f"INTERVAL {int(late_days)} DAYS"))
    return flagged.select(
        "source", "row_id", "ts", "previous_max",
        whole_days("ts", "previous_max").alias("days_late"))


# ----------------------------------------------------------------- customers


def by_customer(lines: DataFrame) -> DataFrame:
    """The ``lines`` that name a customer, with the name trimmed."""
    return lines.withColumn("customer", F.trim("customer")).where("customer != ''")


def top_customers(merged_with_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers of each shop bringing the most revenue."""
    named = by_customer(merged_with_customer)
    per = named.groupBy("shop", "customer").agg(
        zsum(z("line_total")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return top_k(per, ["shop"], [F.desc("revenue"), F.asc("customer")], k).select(
        "shop", "rank", "customer", "revenue", "lines")


# ----------------------------------------------------------------- prices


def price_outliers(merged: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced more than ``factor`` times above or below the product's median.

    The exact median per (shop, product) is a map-side mergeable aggregate
    of value counts, so a popular product is not gathered in one task.
    """
    priced = known_products(merged).where(F.col("unit_price") > 0)
    medians = priced.groupBy("shop", "product").agg(
        F.median(F.col("unit_price").cast("double")).alias("median"))
    price = F.col("unit_price").cast("double")
    return (priced.join(medians, ["shop", "product"])
            .where((price > F.col("median") * factor) | (price < F.col("median") / factor))
            .select("shop", "row_id", "product", "unit_price", "median",
                    (price / F.col("median")).alias("ratio")))


def product_price_history(merged: DataFrame) -> DataFrame:
    """Every change of a product's selling price within a shop, in time order.

    The predecessor of each line comes from a distributed sort (see
    :func:`previous_in_order`), so a best-selling product is not ordered in
    a single task.
    """
    lines = known_products(merged).where(F.col("ts").isNotNull() & F.col("unit_price").isNotNull())
    lines = lines.select("shop", "product", "row_id", "ts", "unit_price")
    with_prev = previous_in_order(lines, ["shop", "product"], [F.asc("ts"), F.asc("row_id")],
                                  ["unit_price"])
    changed = F.col("previous_unit_price").isNull() | (F.col("unit_price") != F.col("previous_unit_price"))
    return with_prev.where(changed).select(
        "shop", "product", "row_id", "ts", "unit_price",
        F.col("previous_unit_price").alias("previous_price"))
