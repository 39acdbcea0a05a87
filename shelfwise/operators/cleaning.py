"""Cleaning jobs: raw sheet text in, typed tables out.

A sheet row is identified by ``(source, row_id)``. Loading the same file
twice leaves identical copies, so each job keeps one row per key. Values
that fail to parse stay as nulls; rows are never dropped for bad values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import MONEY, has_text, money, month_key, quantity, sheet_timestamp

SALES_COLUMNS = ["source", "row_id", "shop", "exported_at", "ts", "month_key", "product", "qty",
                 "unit_price", "line_total", "unit_cost", "unit_profit"]
PURCHASE_COLUMNS = ["source", "row_id", "shop", "exported_at", "ts", "month_key", "product", "qty",
                    "unit_cost", "line_cost"]
STOCK_COLUMNS = ["source", "row_id", "shop", "exported_at", "product", "on_hand",
                 "avg_unit_cost", "suggested_price"]

# Raw sales columns that the typed lines are read from.
SALES_INPUT = ["source", "row_id", "shop", "exported_at", "sold_on", "product", "qty", "unit_price",
               "line_total", "unit_cost", "unit_profit"]

# Raw purchase and stock columns that the typed rows are read from.
PURCHASE_INPUT = ["source", "row_id", "shop", "exported_at", "bought_on", "product", "quantity", "unit_cost"]
STOCK_INPUT = ["source", "row_id", "shop", "exported_at", "product", "on_hand", "avg_unit_cost", "suggested_price"]

# Free-text sales columns that feed no measure but are shown in the ledger.
SALES_TEXT_COLUMNS = ["makeup", "profit_pct", "status", "customer", "note"]


def z(c) -> F.Column:
    """``c`` with null read as 0 (the sheets leave unknown amounts blank)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


# Deals the lines of one workbook out to many tasks.
BY_LINE = ("source", "row_id")


def one_copy(raw: DataFrame, columns: list[str] | None = None, deal_by: tuple[str, ...] = ("source",)) -> DataFrame:
    """Keep one row per ``(source, row_id)``, with only ``columns`` (default: all).

    Repeated loads of a file leave identical copies, so ``distinct`` over the
    needed columns is enough: it plans as a hash aggregate, and long free-text
    columns a job does not use are never hashed. Rows are dealt by ``source``
    first, as reports group, join and order them by it next; so this is the
    only shuffle of the lines. A source is one workbook, whose size is bounded.
    Jobs that sum lines up or store them first can ``deal_by`` ``source, row_id``
    instead, so that no task holds a whole workbook.
    """
    return (raw.select(*columns) if columns else raw).repartition(*deal_by).distinct()


def sales_column_presence(raw_sales: DataFrame) -> DataFrame:
    """Per source, whether its total and profit columns hold any text at all.

    A sheet without a total (or profit) column leaves it blank for every row;
    only then is the value derived from price, cost and quantity. The result
    has one small row per source and is computed with map-side aggregation.
    """
    return raw_sales.groupBy("source").agg(
        F.bool_or(has_text("line_total")).alias("_has_total"),
        F.bool_or(has_text("unit_profit")).alias("_has_profit"),
    )


def clean_sales(raw_sales: DataFrame, keep: list[str] | None = None, deal_by: tuple[str, ...] = ("source",)) -> DataFrame:
    """Typed sales lines, one per sheet row.

    ``ts`` is read by :func:`sheet_timestamp`, ``qty`` by :func:`quantity`
    with 0 for nothing readable, money columns by :func:`money`. When a
    source leaves every total (profit) blank, total is price x quantity
    (profit is price - cost). ``keep`` lists raw columns to carry along;
    ``deal_by`` is that of :func:`one_copy`.
    """
    rows = one_copy(raw_sales, SALES_INPUT + (keep or []), deal_by)
    return typed_sales(rows, sales_column_presence(raw_sales), keep)


def typed_sales(raw_lines: DataFrame, presence: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`clean_sales` for lines without copies, by the column presence of their sources."""
    keep = keep or []
    # Each text is read once, before the figures that several of them make up.
    read = raw_lines.join(presence, "source", "left").select(
        "source", "row_id", "shop", "exported_at", "product", "_has_total", "_has_profit",
        sheet_timestamp("sold_on").alias("ts"), F.coalesce(quantity("qty"), F.lit(0)).alias("qty"),
        *(money(c).alias(c) for c in ("unit_price", "line_total", "unit_cost", "unit_profit")), *keep)
    total = (z("unit_price") * F.col("qty")).try_cast(MONEY)
    profit = (z("unit_price") - z("unit_cost")).try_cast(MONEY)
    return read.select(
        "source", "row_id", "shop", "exported_at", "ts", month_key("ts").alias("month_key"), "product", "qty", "unit_price",
        F.when(F.col("_has_total"), F.col("line_total")).otherwise(total).alias("line_total"), "unit_cost",
        F.when(F.col("_has_profit"), F.col("unit_profit")).otherwise(profit).alias("unit_profit"), *keep)


def clean_purchases(raw_purchases: DataFrame) -> DataFrame:
    """Typed purchase lines; ``line_cost`` is recomputed as quantity x unit cost.

    The sheet's own total is ignored because shops often type it wrong.
    """
    qty = F.coalesce(quantity("quantity"), F.lit(0))
    cost = F.coalesce(money("unit_cost"), F.lit(0).cast(MONEY))
    typed = one_copy(raw_purchases, PURCHASE_INPUT).select(
        "source", "row_id", "shop", "exported_at",
        sheet_timestamp("bought_on").alias("ts"),
        "product",
        qty.alias("qty"),
        cost.alias("unit_cost"),
    )
    return (typed.withColumn("month_key", month_key("ts"))
            .withColumn("line_cost", (F.col("qty") * F.col("unit_cost")).cast("decimal(38,6)"))
            .select(*PURCHASE_COLUMNS))


def clean_stock(raw_stock: DataFrame) -> DataFrame:
    """Typed stock rows with zero-filled quantity and amounts.

    Blank rows, footer rows such as ``TOTAL`` and products listed twice are
    kept as the sheet has them.
    """
    zero = F.lit(0).cast(MONEY)
    return one_copy(raw_stock, STOCK_INPUT).select(
        "source", "row_id", "shop", "exported_at", "product",
        F.coalesce(quantity("on_hand"), F.lit(0)).alias("on_hand"),
        F.coalesce(money("avg_unit_cost"), zero).alias("avg_unit_cost"),
        F.coalesce(money("suggested_price"), zero).alias("suggested_price"),
    )


@dataclass(frozen=True)
class Store:
    """The typed stock, sales and purchases of one or many exports.

    Every table carries ``source``; per-export reports group by it.
    """

    stock: DataFrame
    sales: DataFrame
    purchases: DataFrame


def clean_store(raw) -> Store:
    """Clean the three raw sheet tables of :class:`RawSheets`."""
    return Store(
        stock=clean_stock(raw.stock),
        sales=clean_sales(raw.sales),
        purchases=clean_purchases(raw.purchases),
    )
